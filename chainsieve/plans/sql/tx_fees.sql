, per AS (
  SELECT t.txid, t.height, t.tx_index, t.size,
         (SELECT count(*) FROM ins i WHERE i.height = t.height AND i.tx_index = t.tx_index AND NOT i.is_coinbase) AS n_spending,
         (SELECT count(*) FROM spends s WHERE s.height = t.height AND s.tx_index = t.tx_index) AS n_resolved,
         (SELECT coalesce(sum(value), 0) FROM spends s WHERE s.height = t.height AND s.tx_index = t.tx_index) AS vin,
         (SELECT coalesce(sum(value), 0) FROM outs o WHERE o.height = t.height AND o.tx_index = t.tx_index) AS vout
  FROM txs t WHERE NOT EXISTS (SELECT 1 FROM coinbase_pos c WHERE c.height = t.height AND c.tx_index = t.tx_index)
)
SELECT lower(hex(txid)) AS txid, height, tx_index,
       CASE WHEN n_spending = n_resolved THEN vin END::BIGINT AS value_in, vout::BIGINT AS value_out,
       CASE WHEN n_spending = n_resolved THEN vin - vout END::BIGINT AS fee, size,
       CASE WHEN n_spending = n_resolved THEN (vin - vout)::DOUBLE / nullif(size, 0) END AS fee_per_byte
FROM per

, ids AS (SELECT DISTINCT unhex(lower(substr(line, 1, 64))) AS txid FROM txid_lists
          WHERE list_id = (SELECT min(list_id) FROM txid_lists) AND regexp_matches(line, '^[0-9a-fA-F]{64}')),
per AS (
  SELECT t.txid, t.height, t.tx_index, t.block_time, t.version, t.size, t.lock_time,
         (SELECT count(*) FROM ins i WHERE i.height = t.height AND i.tx_index = t.tx_index) AS n_inputs,
         (SELECT count(*) FROM outs o WHERE o.height = t.height AND o.tx_index = t.tx_index) AS n_outputs,
         (SELECT count(*) FROM ins i WHERE i.height = t.height AND i.tx_index = t.tx_index AND NOT i.is_coinbase) AS n_spending,
         (SELECT count(*) FROM spends s WHERE s.height = t.height AND s.tx_index = t.tx_index) AS n_resolved,
         (SELECT coalesce(sum(value), 0) FROM spends s WHERE s.height = t.height AND s.tx_index = t.tx_index) AS vin,
         (SELECT coalesce(sum(value), 0) FROM outs o WHERE o.height = t.height AND o.tx_index = t.tx_index) AS vout,
         EXISTS (SELECT 1 FROM coinbase_pos c WHERE c.height = t.height AND c.tx_index = t.tx_index) AS cb
  FROM txs t JOIN ids USING (txid))
SELECT lower(hex(txid)) AS txid, height, tx_index, block_time, version, size, lock_time, n_inputs, n_outputs,
       CASE WHEN cb THEN (CASE WHEN height // 210000 >= 64 THEN 0 ELSE 5000000000 >> (height // 210000) END)
            WHEN n_spending = n_resolved THEN vin END::BIGINT AS value_in,
       vout::BIGINT AS value_out,
       CASE WHEN NOT cb AND n_spending = n_resolved THEN vin - vout END::BIGINT AS fee
FROM per

SELECT t.height, t.block_time, lower(hex(t.txid)) AS txid, coalesce(v.value_out, 0)::BIGINT AS value_out
FROM coinbase_pos c JOIN txs t USING (height, tx_index)
LEFT JOIN (SELECT height, tx_index, sum(value) AS value_out FROM outs GROUP BY height, tx_index) v USING (height, tx_index)
WHERE NOT EXISTS (SELECT 1 FROM spends s WHERE s.prev_height = c.height AND s.prev_tx_index = c.tx_index)

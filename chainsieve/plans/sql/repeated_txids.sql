SELECT lower(hex(txid)) AS txid, count(*) AS n_positions,
       arg_min(height, (height, tx_index)) AS first_height, arg_min(tx_index, (height, tx_index)) AS first_tx_index,
       arg_max(height, (height, tx_index)) AS last_height, arg_max(tx_index, (height, tx_index)) AS last_tx_index
FROM txs GROUP BY txid HAVING count(*) >= 2

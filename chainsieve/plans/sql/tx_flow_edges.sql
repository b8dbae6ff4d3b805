SELECT prev_height, prev_tx_index, height, tx_index, lower(hex(any_value(prev_txid))) AS prev_txid,
       lower(hex(any_value(txid))) AS txid, sum(value)::BIGINT AS value, count(*) AS n_inputs
FROM spends GROUP BY prev_height, prev_tx_index, height, tx_index

SELECT lower(hex(prev_txid)) AS prev_txid, prev_vout, prev_height, count(*) AS n_spends,
       lower(hex(arg_min(txid, (height, tx_index, vin)))) AS first_spender,
       lower(hex(arg_max(txid, (height, tx_index, vin)))) AS last_spender, max(value) AS value
FROM spends GROUP BY prev_height, prev_tx_index, prev_vout, prev_txid HAVING count(*) >= 2

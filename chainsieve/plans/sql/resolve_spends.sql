-- needs: hash160
SELECT lower(hex(txid)) AS txid, vin, height, tx_index, lower(hex(prev_txid)) AS prev_txid, prev_vout,
       prev_height, prev_tx_index, value, script_type, lower(hex(address)) AS address
FROM spends_a

-- needs: hash160
SELECT height, tx_index, side, io_index, block_time, lower(hex(txid)) AS txid, lower(hex(address)) AS address,
       delta, lower(hex(source_txid)) AS source_txid, source_vout
FROM moves

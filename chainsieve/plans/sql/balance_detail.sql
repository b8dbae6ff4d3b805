-- needs: hash160
SELECT lower(hex(address)) AS address,
       row_number() OVER (PARTITION BY address ORDER BY height, tx_index, side, io_index) AS seq,
       height, tx_index, side, io_index, lower(hex(txid)) AS txid, lower(hex(source_txid)) AS source_txid,
       source_vout, delta,
       sum(delta) OVER (PARTITION BY address ORDER BY height, tx_index, side, io_index
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS balance_after
FROM moves

-- needs: hash160
SELECT lower(hex(txid)) AS txid, vout, height, tx_index, value, script_type, lower(hex(address)) AS address
FROM outs_a o
WHERE NOT EXISTS (SELECT 1 FROM spends s WHERE s.prev_height = o.height AND s.prev_tx_index = o.tx_index
                  AND s.prev_vout = o.vout)

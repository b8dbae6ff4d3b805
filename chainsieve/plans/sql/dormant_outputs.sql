-- needs: hash160
SELECT lower(hex(txid)) AS txid, vout, height, value, lower(hex(address)) AS address,
       (SELECT height FROM tip) - height AS age
FROM outs_a o
WHERE NOT EXISTS (SELECT 1 FROM spends s WHERE s.prev_height = o.height AND s.prev_tx_index = o.tx_index
                  AND s.prev_vout = o.vout)
  AND (SELECT height FROM tip) - height >= (SELECT height FROM tip) // 2 AND value > 0

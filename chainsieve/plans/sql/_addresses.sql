-- Receiving addresses and address movements; hash160 is RIPEMD-160 of SHA-256.
, outs_a AS (SELECT *, CASE script_type
                 WHEN 0 THEN unhex(substr(hx, 7, 40)) WHEN 3 THEN unhex(substr(hx, 5, 40))
                 WHEN 1 THEN hash160(unhex(substr(hx, 3, 130))) WHEN 2 THEN hash160(unhex(substr(hx, 3, 66)))
               END AS address FROM outs),
spends_a AS (SELECT s.*, o.address FROM spends s JOIN outs_a o
             ON o.height = s.prev_height AND o.tx_index = s.prev_tx_index AND o.vout = s.prev_vout),
moves AS (
  SELECT height, tx_index, 1 AS side, vout AS io_index, block_time, txid, address, value AS delta,
         txid AS source_txid, vout AS source_vout FROM outs_a WHERE address IS NOT NULL
  UNION ALL
  SELECT height, tx_index, 0, vin, block_time, txid, address, -value, prev_txid, prev_vout
  FROM spends_a WHERE address IS NOT NULL)

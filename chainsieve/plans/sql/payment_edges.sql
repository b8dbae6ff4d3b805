-- needs: hash160
, i AS (SELECT height, tx_index, address AS src, min(vin) AS vin FROM spends_a WHERE address IS NOT NULL GROUP BY ALL),
o AS (SELECT height, tx_index, address AS dst, min(vout) AS vout FROM outs_a WHERE address IS NOT NULL GROUP BY ALL),
p AS (SELECT * FROM i JOIN o USING (height, tx_index) WHERE src <> dst)
SELECT lower(hex(src)) AS src, lower(hex(dst)) AS dst,
       arg_min(height, (height, tx_index, vin, vout)) AS first_height
       , arg_min(tx_index, (height, tx_index, vin, vout)) AS first_tx_index
       , arg_min(vin, (height, tx_index, vin, vout)) AS first_vin
       , arg_min(vout, (height, tx_index, vin, vout)) AS first_vout
       , count(*) AS n_txs
FROM p GROUP BY src, dst

-- needs: hash160
, i AS (SELECT height, tx_index, address AS src, min(vin) AS vin FROM spends_a WHERE address IS NOT NULL GROUP BY ALL),
o AS (SELECT height, tx_index, address AS dst, min(vout) AS vout FROM outs_a WHERE address IS NOT NULL GROUP BY ALL),
e AS (SELECT src, dst, min((height, tx_index, vin, vout)) AS f FROM i JOIN o USING (height, tx_index)
      WHERE src <> dst GROUP BY src, dst),
r AS (SELECT src, dst, f, row_number() OVER (ORDER BY f) AS seq FROM e)
SELECT seq, lower(hex(src)) AS src, lower(hex(dst)) AS dst, f[1] AS first_height, f[2] AS first_tx_index
FROM r WHERE seq <= 1000

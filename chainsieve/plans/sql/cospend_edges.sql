-- needs: hash160
, a AS (SELECT DISTINCT height, tx_index, address FROM spends_a WHERE address IS NOT NULL),
c AS (SELECT height, tx_index, min(address) AS centre FROM a GROUP BY ALL)
SELECT lower(hex(a.address)) AS address, lower(hex(c.centre)) AS centre, count(*) AS n_txs
FROM a JOIN c USING (height, tx_index) WHERE a.address <> c.centre GROUP BY a.address, c.centre

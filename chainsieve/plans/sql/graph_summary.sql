-- needs: hash160
, stx AS (SELECT DISTINCT height, tx_index FROM spends),
oa AS (SELECT o.height, o.tx_index, o.address FROM outs_a o JOIN stx USING (height, tx_index) WHERE o.address IS NOT NULL),
ia AS (SELECT height, tx_index, address FROM spends_a WHERE address IS NOT NULL),
e AS (SELECT DISTINCT i.address AS src, o.address AS dst FROM ia i JOIN oa o USING (height, tx_index)
      WHERE i.address <> o.address)
SELECT (SELECT count(DISTINCT address) FROM (SELECT address FROM ia UNION ALL SELECT address FROM oa)) AS addresses_seen,
       (SELECT count(DISTINCT address) FROM ia WHERE (height, tx_index) IN (SELECT (height, tx_index) FROM oa)) AS sending_addresses,
       (SELECT count(*) FROM e) AS edges,
       (SELECT count(*) FROM (SELECT src FROM e UNION SELECT dst FROM e)) AS vertices

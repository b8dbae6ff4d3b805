-- needs: hash160
, i AS (SELECT DISTINCT height, tx_index, address AS src FROM spends_a WHERE address IS NOT NULL),
o AS (SELECT DISTINCT height, tx_index, address AS dst FROM outs_a WHERE address IS NOT NULL)
SELECT DISTINCT lower(hex(src)) AS src, lower(hex(dst)) AS dst FROM i JOIN o USING (height, tx_index) WHERE src <> dst

-- needs: hash160
, u AS (SELECT o.*, (SELECT height FROM tip) - o.height AS age FROM outs_a o
        WHERE NOT EXISTS (SELECT 1 FROM spends s WHERE s.prev_height = o.height AND s.prev_tx_index = o.tx_index
                          AND s.prev_vout = o.vout)),
names(bucket, lo, hi) AS (VALUES ('0-5', 0, 5), ('6-143', 6, 143), ('144-1007', 144, 1007),
                                 ('1008-4319', 1008, 4319), ('4320-52559', 4320, 52559), ('52560+', 52560, NULL))
SELECT n.bucket, count(u.vout) AS n_outputs, coalesce(sum(u.value), 0)::DECIMAL(38,0) AS value,
       count(DISTINCT u.address) AS n_addresses
FROM names n LEFT JOIN u ON u.age >= n.lo AND (n.hi IS NULL OR u.age <= n.hi)
GROUP BY n.bucket

-- needs: hash160
, per AS (SELECT address, count(*) AS n, sum(delta) AS received FROM moves WHERE side = 1 GROUP BY address),
bk AS (SELECT *, CASE WHEN n = 1 THEN '1' WHEN n = 2 THEN '2' WHEN n <= 9 THEN '3-9' WHEN n <= 99 THEN '10-99'
                      ELSE '100+' END AS bucket FROM per),
names(bucket) AS (VALUES ('1'), ('2'), ('3-9'), ('10-99'), ('100+'))
SELECT names.bucket, count(bk.address) AS n_addresses, coalesce(sum(bk.received), 0)::DECIMAL(38,0) AS value_received,
       lower(hex(arg_min(bk.address, (-bk.n, bk.address)))) AS top_address
FROM names LEFT JOIN bk USING (bucket) GROUP BY names.bucket

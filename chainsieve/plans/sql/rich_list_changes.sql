-- needs: hash160
, now AS (SELECT address, sum(delta) AS balance FROM moves GROUP BY address),
thn AS (SELECT address, sum(delta) AS balance FROM moves WHERE height < (SELECT height FROM tip) // 2 GROUP BY address),
tn AS (SELECT address, row_number() OVER (ORDER BY balance DESC, address) AS r FROM now QUALIFY r <= 100),
tt AS (SELECT address, row_number() OVER (ORDER BY balance DESC, address) AS r FROM thn QUALIFY r <= 100),
a AS (SELECT address FROM tn UNION SELECT address FROM tt)
SELECT lower(hex(a.address)) AS address, tn.r::INT AS rank_now, tt.r::INT AS rank_then,
       coalesce(now.balance, 0)::BIGINT AS balance_now, coalesce(thn.balance, 0)::BIGINT AS balance_then,
       (coalesce(now.balance, 0) - coalesce(thn.balance, 0))::BIGINT AS change
FROM a LEFT JOIN tn USING (address) LEFT JOIN tt USING (address) LEFT JOIN now USING (address)
LEFT JOIN thn USING (address)

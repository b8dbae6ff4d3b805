-- needs: hash160
, b AS (SELECT address, sum(delta) AS balance FROM moves GROUP BY address)
SELECT count(*) AS n_addresses, count(*) FILTER (WHERE balance > 0) AS n_positive,
       coalesce(sum(balance), 0)::DECIMAL(38,0) AS total_balance, count(*) FILTER (WHERE balance < 0) AS n_negative
FROM b

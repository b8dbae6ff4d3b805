-- needs: hash160
, hub AS (SELECT address FROM moves WHERE side = 1 GROUP BY address ORDER BY count(*) DESC, address LIMIT 1),
hm AS (SELECT m.*, (to_timestamp(block_time) AT TIME ZONE 'UTC')::DATE AS day FROM moves m
       WHERE m.address = (SELECT address FROM hub)),
cp AS (
  SELECT h.day, s.address FROM (SELECT DISTINCT height, tx_index, day FROM hm WHERE side = 1) h
  JOIN spends_a s USING (height, tx_index)
  UNION ALL
  SELECT h.day, o.address FROM (SELECT DISTINCT height, tx_index, day FROM hm WHERE side = 0) h
  JOIN outs_a o USING (height, tx_index))
SELECT day, count(*) FILTER (WHERE side = 1) AS n_in, coalesce(sum(delta) FILTER (WHERE side = 1), 0)::BIGINT AS value_in,
       count(*) FILTER (WHERE side = 0) AS n_out, coalesce(-sum(delta) FILTER (WHERE side = 0), 0)::BIGINT AS value_out,
       (coalesce(sum(delta) FILTER (WHERE side = 1), 0) + coalesce(sum(delta) FILTER (WHERE side = 0), 0))::BIGINT AS net,
       (SELECT count(DISTINCT c.address) FROM cp c WHERE c.day = hm.day AND c.address IS NOT NULL
          AND c.address <> (SELECT address FROM hub)) AS n_counterparties
FROM hm GROUP BY day

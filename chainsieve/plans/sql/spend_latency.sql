, s AS (SELECT *, height - prev_height AS lat,
               date_trunc('month', to_timestamp(block_time) AT TIME ZONE 'UTC')::DATE AS month FROM spends),
ranked AS (SELECT month, lat, row_number() OVER (PARTITION BY month ORDER BY lat) AS rn,
                  count(*) OVER (PARTITION BY month) AS n FROM s)
SELECT s.month, count(*) AS n_spends, count(*) FILTER (WHERE lat = 0) AS same_block,
       count(*) FILTER (WHERE lat BETWEEN 1 AND 143) AS within_day,
       (SELECT min(lat) FROM ranked r WHERE r.month = s.month AND r.rn * 2 >= r.n) AS median_latency,
       max(lat) AS max_latency,
       sum(value::DOUBLE * lat) / nullif(sum(value::DOUBLE), 0) AS value_weighted_mean
FROM s GROUP BY s.month

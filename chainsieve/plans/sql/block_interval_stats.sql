, iv AS (SELECT m.height, m.bits, m.block_time - p.block_time AS interval
         FROM main_blocks m LEFT JOIN main_blocks p ON p.block_hash = m.prev_hash AND m.height >= 1)
SELECT height // 2016 AS period, min(height) AS first_height, max(height) AS last_height, count(*) AS n_blocks,
       arg_min(bits, height) AS bits, avg(interval) AS mean_interval, min(interval) AS min_interval,
       max(interval) AS max_interval, count(*) FILTER (WHERE interval < 0) AS n_backwards
FROM iv GROUP BY ALL

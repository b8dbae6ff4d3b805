SELECT (to_timestamp(block_time) AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_spends,
       sum(value)::DECIMAL(38,0) AS value_spent,
       sum(value::DOUBLE / 1e8 * greatest(block_time - prev_block_time, 0)::DOUBLE / 86400.0) AS coin_days_destroyed
FROM spends GROUP BY ALL

SELECT date_trunc('month', to_timestamp(o.block_time) AT TIME ZONE 'UTC')::DATE AS month, o.script_type,
       count(*) AS n_outputs, sum(o.value)::DECIMAL(38,0) AS value, count(*) FILTER (WHERE o.value = 0) AS n_zero_value,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM spends s WHERE s.prev_height = o.height
                                      AND s.prev_tx_index = o.tx_index AND s.prev_vout = o.vout)) AS n_spent
FROM outs o GROUP BY ALL

-- needs: hash160
, d AS (SELECT (to_timestamp(block_time) AT TIME ZONE 'UTC')::DATE AS day, height FROM main_blocks),
m AS (SELECT *, (to_timestamp(block_time) AT TIME ZONE 'UTC')::DATE AS day FROM moves),
f AS (SELECT address, arg_min(day, (height, tx_index, side, io_index)) AS day FROM m GROUP BY address)
SELECT day, count(*) AS n_blocks,
       coalesce((SELECT count(*) FROM txs t WHERE (to_timestamp(t.block_time) AT TIME ZONE 'UTC')::DATE = d.day), 0) AS n_txs,
       coalesce((SELECT count(*) FROM outs o WHERE (to_timestamp(o.block_time) AT TIME ZONE 'UTC')::DATE = d.day), 0) AS n_outputs,
       coalesce((SELECT sum(value) FROM outs o WHERE (to_timestamp(o.block_time) AT TIME ZONE 'UTC')::DATE = d.day), 0)::DECIMAL(38,0) AS volume,
       (SELECT count(DISTINCT address) FROM m WHERE m.day = d.day) AS n_active_addresses,
       (SELECT count(*) FROM f WHERE f.day = d.day) AS n_new_addresses
FROM d GROUP BY day

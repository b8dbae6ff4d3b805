SELECT (SELECT count(DISTINCT file) FROM block_headers) AS n_files,
       (SELECT count(*) FROM blocks) AS n_blocks,
       (SELECT count(*) FROM main_blocks) AS n_main,
       (SELECT count(*) FROM blocks) - (SELECT count(*) FROM main_blocks) AS n_off_main,
       (SELECT count(*) FROM txs) AS n_txs,
       (SELECT count(*) FROM ins) AS n_inputs,
       (SELECT count(*) FROM outs) AS n_outputs,
       (SELECT coalesce(sum(value), 0)::DECIMAL(38,0) FROM outs) AS volume,
       (SELECT count(*) FROM txs)::DOUBLE / nullif((SELECT count(*) FROM main_blocks), 0) AS avg_txs_per_block,
       (SELECT count(*) FROM ins)::DOUBLE / nullif((SELECT count(*) FROM txs), 0) AS avg_inputs_per_tx,
       (SELECT count(*) FROM outs)::DOUBLE / nullif((SELECT count(*) FROM txs), 0) AS avg_outputs_per_tx,
       (SELECT sum(value)::DOUBLE FROM outs) / nullif((SELECT count(*) FROM outs), 0) AS avg_output_value

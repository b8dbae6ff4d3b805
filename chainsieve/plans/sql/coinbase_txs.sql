SELECT lower(hex(t.txid)) AS txid, t.height, t.tx_index, c.n_inputs::INT AS n_inputs, c.n_inputs > 1 AS multi_input,
       coalesce(v.value_out, 0)::BIGINT AS value_out, lower(hex(c.script)) AS coinbase_script
FROM (SELECT height, tx_index, count(*) AS n_inputs, arg_min(script, vin) FILTER (WHERE is_coinbase) AS script
      FROM ins GROUP BY height, tx_index HAVING bool_or(is_coinbase)) c
JOIN txs t USING (height, tx_index)
LEFT JOIN (SELECT height, tx_index, sum(value) AS value_out FROM outs GROUP BY height, tx_index) v USING (height, tx_index)

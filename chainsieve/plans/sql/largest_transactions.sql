-- needs: hash160
, v AS (SELECT t.txid, t.height, t.tx_index,
               (SELECT coalesce(sum(value), 0) FROM outs o WHERE o.height = t.height AND o.tx_index = t.tx_index) AS value_out,
               (SELECT count(*) FROM ins i WHERE i.height = t.height AND i.tx_index = t.tx_index) AS n_inputs,
               (SELECT count(*) FROM outs o WHERE o.height = t.height AND o.tx_index = t.tx_index) AS n_outputs,
               (SELECT count(DISTINCT address) FROM outs_a o WHERE o.height = t.height AND o.tx_index = t.tx_index) AS n_addresses_paid
        FROM txs t WHERE (t.height, t.tx_index) NOT IN (SELECT (height, tx_index) FROM coinbase_pos))
SELECT row_number() OVER (ORDER BY value_out DESC, height, tx_index)::INT AS rank, lower(hex(txid)) AS txid, height,
       tx_index, value_out::BIGINT AS value_out, n_inputs, n_outputs, n_addresses_paid
FROM v ORDER BY value_out DESC, height, tx_index LIMIT 100

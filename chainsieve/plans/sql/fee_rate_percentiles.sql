, per AS (
  SELECT t.height, t.size,
         (SELECT count(*) FROM ins i WHERE i.height = t.height AND i.tx_index = t.tx_index AND NOT i.is_coinbase) AS n_spending,
         (SELECT count(*) FROM spends s WHERE s.height = t.height AND s.tx_index = t.tx_index) AS n_resolved,
         (SELECT coalesce(sum(value), 0) FROM spends s WHERE s.height = t.height AND s.tx_index = t.tx_index)
           - (SELECT coalesce(sum(value), 0) FROM outs o WHERE o.height = t.height AND o.tx_index = t.tx_index) AS fee
  FROM txs t WHERE (t.height, t.tx_index) NOT IN (SELECT (height, tx_index) FROM coinbase_pos)),
r AS (SELECT height, fee::DOUBLE / size AS rate FROM per WHERE n_spending = n_resolved AND size > 0)
SELECT height, count(*) AS n_txs, quantile_cont(rate, 0.1) AS p10, quantile_cont(rate, 0.5) AS p50,
       quantile_cont(rate, 0.9) AS p90
FROM r GROUP BY height

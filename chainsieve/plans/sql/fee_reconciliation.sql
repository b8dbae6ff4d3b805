, fees AS (
  SELECT t.height, t.tx_index,
         CASE WHEN (SELECT count(*) FROM ins i WHERE i.height = t.height AND i.tx_index = t.tx_index AND NOT i.is_coinbase)
                 = (SELECT count(*) FROM spends s WHERE s.height = t.height AND s.tx_index = t.tx_index)
              THEN (SELECT coalesce(sum(value), 0) FROM spends s WHERE s.height = t.height AND s.tx_index = t.tx_index)
                 - (SELECT coalesce(sum(value), 0) FROM outs o WHERE o.height = t.height AND o.tx_index = t.tx_index)
         END AS fee
  FROM txs t WHERE (t.height, t.tx_index) NOT IN (SELECT (height, tx_index) FROM coinbase_pos)),
tot AS (SELECT o.height, sum(CASE WHEN o.script_type <> -2 THEN o.value ELSE 0 END) AS total
        FROM outs o JOIN coinbase_pos c USING (height, tx_index) GROUP BY o.height),
f AS (SELECT height, coalesce(sum(fee), 0) AS s, count(*) FILTER (WHERE fee IS NULL) AS n FROM fees GROUP BY height),
b AS (SELECT m.height, CASE WHEN m.height // 210000 >= 64 THEN 0 ELSE 5000000000 >> (m.height // 210000) END AS subsidy,
             coalesce(tot.total, 0) AS total, coalesce(f.s, 0) AS tx_fees_sum, coalesce(f.n, 0) AS n_unknown
      FROM main_blocks m LEFT JOIN tot USING (height) LEFT JOIN f USING (height))
SELECT height, subsidy::BIGINT AS subsidy, total::BIGINT AS total, tx_fees_sum::BIGINT AS tx_fees_sum,
       n_unknown::BIGINT AS n_unknown, (total - subsidy - tx_fees_sum)::BIGINT AS difference
FROM b

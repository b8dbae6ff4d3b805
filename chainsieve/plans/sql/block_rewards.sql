SELECT m.height, lower(hex(m.block_hash)) AS block_hash,
       CASE WHEN m.height // 210000 >= 64 THEN 0 ELSE 5000000000 >> (m.height // 210000) END::BIGINT AS subsidy,
       coalesce(r.total, 0)::BIGINT AS total,
       (coalesce(r.total, 0) - CASE WHEN m.height // 210000 >= 64 THEN 0 ELSE 5000000000 >> (m.height // 210000) END)::BIGINT AS fees
FROM main_blocks m
JOIN (SELECT DISTINCT height FROM coinbase_pos) c USING (height)
LEFT JOIN (SELECT o.height, sum(CASE WHEN o.script_type <> -2 THEN o.value ELSE 0 END) AS total
           FROM outs o JOIN coinbase_pos c USING (height, tx_index) GROUP BY o.height) r USING (height)

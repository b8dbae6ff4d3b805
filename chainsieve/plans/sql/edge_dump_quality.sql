WITH v AS (SELECT src AS vertex FROM edge_dump UNION SELECT dst FROM edge_dump),
ind AS (SELECT dst, count(*) AS n FROM edge_dump GROUP BY dst)
SELECT (SELECT count(*) FROM edge_dump) AS n_records,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edge_dump)) AS n_distinct,
       (SELECT count(*) FROM edge_dump) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edge_dump)) AS n_repeated,
       (SELECT count(*) FROM edge_dump WHERE src = dst) AS n_self_loops,
       (SELECT count(*) FROM v) AS n_vertices,
       (SELECT count(*) FROM v WHERE vertex NOT IN (SELECT src FROM edge_dump)) AS n_dangling,
       (SELECT max(n) FROM ind) AS max_in_degree,
       (SELECT lower(hex(dst)) FROM ind ORDER BY n DESC, dst LIMIT 1) AS top_dst

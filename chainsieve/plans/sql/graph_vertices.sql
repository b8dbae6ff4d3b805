WITH v AS (SELECT src AS vertex FROM edge_dump UNION SELECT dst FROM edge_dump)
SELECT lower(hex(v.vertex)) AS vertex,
       coalesce(o.n, 0) AS out_degree, coalesce(i.n, 0) AS in_degree, coalesce(o.d, 0) AS n_out_neighbours,
       coalesce(o.n, 0) = 0 AS dangling
FROM v LEFT JOIN (SELECT src, count(*) AS n, count(DISTINCT dst) AS d FROM edge_dump GROUP BY src) o ON o.src = v.vertex
LEFT JOIN (SELECT dst, count(*) AS n FROM edge_dump GROUP BY dst) i ON i.dst = v.vertex

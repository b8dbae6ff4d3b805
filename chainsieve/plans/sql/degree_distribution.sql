WITH v AS (SELECT src AS vertex FROM edge_dump UNION SELECT dst FROM edge_dump),
d AS (SELECT v.vertex, coalesce(o.n, 0) AS out_degree, coalesce(i.n, 0) AS in_degree
      FROM v LEFT JOIN (SELECT src, count(*) AS n FROM edge_dump GROUP BY src) o ON o.src = v.vertex
      LEFT JOIN (SELECT dst, count(*) AS n FROM edge_dump GROUP BY dst) i ON i.dst = v.vertex)
SELECT 'out' AS direction, out_degree AS degree, count(*) AS n_vertices FROM d GROUP BY out_degree
UNION ALL
SELECT 'in', in_degree, count(*) FROM d GROUP BY in_degree

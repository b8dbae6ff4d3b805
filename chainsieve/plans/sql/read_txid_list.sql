SELECT list_id, lower(substr(line, 1, 64)) AS txid, min(line_no) AS first_line, count(*) AS n_lines
FROM txid_lists WHERE regexp_matches(line, '^[0-9a-fA-F]{64}') GROUP BY ALL

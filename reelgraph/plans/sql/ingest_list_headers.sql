WITH ok_d AS (SELECT DISTINCT ON (seq) * FROM landing WHERE kind = 'list' AND resource = 'details' AND page = 1 ORDER BY seq),
ok_j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM ok_d),
ok AS (SELECT * FROM ok_j WHERE id > 0 AND json_type(jb) = 'OBJECT'
    AND coalesce(TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) <= 1, true)),
v AS (SELECT id, seq, CASE WHEN list_contains(json_keys(jb), 'name') THEN json_extract_string(jb, '$.name') ELSE '' END AS name, CASE WHEN list_contains(json_keys(jb), 'created_by') THEN json_extract_string(jb, '$.created_by') ELSE '' END AS created_by, CASE WHEN list_contains(json_keys(jb), 'description') THEN json_extract_string(jb, '$.description') ELSE '' END AS description, CASE WHEN list_contains(json_keys(jb), 'poster_path') THEN json_extract_string(jb, '$.poster_path') ELSE '' END AS poster_path FROM ok)
SELECT id AS id_list, first(name ORDER BY seq DESC) FILTER (WHERE name IS DISTINCT FROM '') AS name, first(created_by ORDER BY seq DESC) FILTER (WHERE created_by IS DISTINCT FROM '') AS created_by,
  first(description ORDER BY seq DESC) AS description, first(poster_path ORDER BY seq DESC) AS poster_path, TIMESTAMP '2024-02-01 12:00:00' AS tim_updated, 0 AS deleted FROM v GROUP BY id

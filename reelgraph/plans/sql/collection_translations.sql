WITH ok_d AS (SELECT DISTINCT ON (seq) * FROM landing WHERE kind = 'collection' AND resource = 'translation' AND lang IS NOT NULL ORDER BY seq),
ok_j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM ok_d),
ok AS (SELECT * FROM ok_j WHERE id > 0 AND json_type(jb) = 'OBJECT'
    AND coalesce(TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) <= 1, true)),
v AS (SELECT id, lang, seq, substr(CASE WHEN list_contains(json_keys(jb), 'name') THEN json_extract_string(jb, '$.name') ELSE '' END, 1, 250) AS name, CASE WHEN list_contains(json_keys(jb), 'overview') THEN json_extract_string(jb, '$.overview') ELSE '' END AS overview, CASE WHEN list_contains(json_keys(jb), 'poster_path') THEN json_extract_string(jb, '$.poster_path') ELSE '' END AS poster_path,
  CASE WHEN list_contains(json_keys(jb), 'backdrop_path') THEN json_extract_string(jb, '$.backdrop_path') ELSE '' END AS backdrop_path FROM ok)
SELECT id AS id_collection, lang, first(name ORDER BY seq DESC) FILTER (WHERE name IS DISTINCT FROM '') AS name, first(overview ORDER BY seq DESC) AS overview, first(poster_path ORDER BY seq DESC) AS poster_path,
  first(backdrop_path ORDER BY seq DESC) AS backdrop_path, TIMESTAMP '2024-02-01 12:00:00' AS tim_updated, 0 AS deleted FROM v GROUP BY id, lang

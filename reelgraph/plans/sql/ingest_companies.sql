WITH ok_d AS (SELECT DISTINCT ON (seq) * FROM landing WHERE kind = 'company' AND resource = 'details' ORDER BY seq),
ok_j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM ok_d),
ok AS (SELECT * FROM ok_j WHERE id > 0 AND json_type(jb) = 'OBJECT'
    AND coalesce(TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) <= 1, true)),
v AS (SELECT id, seq, CASE WHEN list_contains(json_keys(jb), 'name') THEN json_extract_string(jb, '$.name') ELSE '' END AS name, CASE WHEN list_contains(json_keys(jb), 'description') THEN json_extract_string(jb, '$.description') ELSE '' END AS description, CASE WHEN list_contains(json_keys(jb), 'logo_path') THEN json_extract_string(jb, '$.logo_path') ELSE '' END AS logo_path,
  substr(CASE WHEN list_contains(json_keys(jb), 'headquarters') THEN json_extract_string(jb, '$.headquarters') ELSE '' END, 1, 200) AS headquarters, substr(CASE WHEN list_contains(json_keys(jb), 'homepage') THEN json_extract_string(jb, '$.homepage') ELSE '' END, 1, 500) AS homepage_url,
  CASE WHEN list_contains(json_keys(jb), 'origin_country') THEN json_extract_string(jb, '$.origin_country') ELSE '' END AS origin_country, coalesce(CASE WHEN json_type(jb, '$.parent_company.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(jb, '$.parent_company.id') AS BIGINT) END, 0) AS id_parent FROM ok)
SELECT id AS id_company, first(name ORDER BY seq DESC) FILTER (WHERE name IS DISTINCT FROM '') AS name, first(description ORDER BY seq DESC) FILTER (WHERE description IS DISTINCT FROM '') AS description,
  first(logo_path ORDER BY seq DESC) FILTER (WHERE logo_path IS DISTINCT FROM '') AS logo_path, first(headquarters ORDER BY seq DESC) FILTER (WHERE headquarters IS DISTINCT FROM '') AS headquarters,
  first(homepage_url ORDER BY seq DESC) FILTER (WHERE homepage_url IS DISTINCT FROM '') AS homepage_url, first(origin_country ORDER BY seq DESC) FILTER (WHERE origin_country IS DISTINCT FROM '') AS origin_country,
  first(id_parent ORDER BY seq DESC) AS id_parent, TIMESTAMP '2024-02-01 12:00:00' AS tim_updated, 0 AS deleted FROM v GROUP BY id

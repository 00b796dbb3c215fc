WITH ok_d AS (SELECT DISTINCT ON (seq) * FROM landing WHERE kind IN ('movie', 'series') AND resource = 'videos' ORDER BY seq),
ok_j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM ok_d),
ok AS (SELECT * FROM ok_j WHERE id > 0 AND json_type(jb) = 'OBJECT'
    AND coalesce(TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) <= 1, true)),
e AS (SELECT seq, kind, id, lang AS requested_lang, pos, e FROM (SELECT seq, kind, id, lang, u.pos, json_extract(jb, '$.results[' || (u.pos - 1) || ']') AS e FROM ok, LATERAL (SELECT unnest(range(1, coalesce(CASE WHEN json_type(jb, '$.results') = 'ARRAY' THEN CAST(json_array_length(jb, '$.results') AS BIGINT) END, 0) + 1)) AS pos) u))
SELECT seq, kind, id AS id_owner, requested_lang, CAST(pos AS INTEGER) AS display_order, json_extract_string(e, '$.id') AS id_credit,
  json_extract_string(e, '$.iso_639_1') AS lang, json_extract_string(e, '$.iso_3166_1') AS country_code,
  CASE WHEN regexp_full_match(json_extract_string(e, '$.published_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN date_trunc('second', timezone('Europe/Paris', TRY_CAST(json_extract_string(e, '$.published_at') || CASE WHEN regexp_matches(json_extract_string(e, '$.published_at'), '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ))) END AS dat_published,
  json_extract_string(e, '$.type') AS video_type, json_extract_string(e, '$.key') AS video_key, json_extract_string(e, '$.name') AS video_name,
  json_extract_string(e, '$.site') AS video_site, CAST(CASE WHEN json_type(e, '$.size') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.size') AS BIGINT) END AS INTEGER) AS quality,
  CAST(CASE WHEN json_type(e, '$.size') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.size') AS BIGINT) END AS VARCHAR) || 'p' AS quality_text,
  CASE WHEN json_type(e, '$.official') = 'BOOLEAN' AND CAST(json_extract(e, '$.official') AS BOOLEAN) THEN 1 ELSE 0 END AS official
FROM e WHERE json_extract_string(e, '$.id') IS NOT NULL AND json_extract_string(e, '$.id') <> ''

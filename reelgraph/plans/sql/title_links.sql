WITH ok_d AS (SELECT DISTINCT ON (seq) * FROM landing WHERE kind IN ('movie', 'series') AND resource = 'details' ORDER BY seq),
ok_j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM ok_d),
ok AS (SELECT * FROM ok_j WHERE id > 0 AND json_type(jb) = 'OBJECT'
    AND coalesce(TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) <= 1, true)),
e AS (SELECT seq, kind, id, 'genre' AS relation, pos, CAST(CASE WHEN json_type(e, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.id') AS BIGINT) END AS VARCHAR) AS child FROM (SELECT seq, kind, id, u.pos, json_extract(jb, '$.genres[' || (u.pos - 1) || ']') AS e FROM (SELECT * FROM ok), LATERAL (SELECT unnest(range(1, coalesce(CASE WHEN json_type(jb, '$.genres') = 'ARRAY' THEN CAST(json_array_length(jb, '$.genres') AS BIGINT) END, 0) + 1)) AS pos) u) UNION ALL SELECT seq, kind, id, 'country' AS relation, pos, json_extract_string(e, '$.iso_3166_1') AS child FROM (SELECT seq, kind, id, u.pos, json_extract(jb, '$.production_countries[' || (u.pos - 1) || ']') AS e FROM (SELECT * FROM ok), LATERAL (SELECT unnest(range(1, coalesce(CASE WHEN json_type(jb, '$.production_countries') = 'ARRAY' THEN CAST(json_array_length(jb, '$.production_countries') AS BIGINT) END, 0) + 1)) AS pos) u) UNION ALL SELECT seq, kind, id, 'spoken_language' AS relation, pos, json_extract_string(e, '$.iso_639_1') AS child FROM (SELECT seq, kind, id, u.pos, json_extract(jb, '$.spoken_languages[' || (u.pos - 1) || ']') AS e FROM (SELECT * FROM ok), LATERAL (SELECT unnest(range(1, coalesce(CASE WHEN json_type(jb, '$.spoken_languages') = 'ARRAY' THEN CAST(json_array_length(jb, '$.spoken_languages') AS BIGINT) END, 0) + 1)) AS pos) u) UNION ALL SELECT seq, kind, id, 'company' AS relation, pos, CAST(CASE WHEN json_type(e, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.id') AS BIGINT) END AS VARCHAR) AS child FROM (SELECT seq, kind, id, u.pos, json_extract(jb, '$.production_companies[' || (u.pos - 1) || ']') AS e FROM (SELECT * FROM ok), LATERAL (SELECT unnest(range(1, coalesce(CASE WHEN json_type(jb, '$.production_companies') = 'ARRAY' THEN CAST(json_array_length(jb, '$.production_companies') AS BIGINT) END, 0) + 1)) AS pos) u) UNION ALL SELECT seq, kind, id, 'network' AS relation, pos, CAST(CASE WHEN json_type(e, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.id') AS BIGINT) END AS VARCHAR) AS child FROM (SELECT seq, kind, id, u.pos, json_extract(jb, '$.networks[' || (u.pos - 1) || ']') AS e FROM (SELECT * FROM ok WHERE kind = 'series'), LATERAL (SELECT unnest(range(1, coalesce(CASE WHEN json_type(jb, '$.networks') = 'ARRAY' THEN CAST(json_array_length(jb, '$.networks') AS BIGINT) END, 0) + 1)) AS pos) u))
SELECT seq, kind, id AS id_title, relation, child, CAST(max(pos) AS INTEGER) AS display_order FROM e WHERE child IS NOT NULL GROUP BY seq, kind, id, relation, child

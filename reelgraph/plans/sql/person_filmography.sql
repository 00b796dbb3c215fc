WITH ok_d AS (SELECT DISTINCT ON (seq) * FROM landing WHERE kind = 'person' AND resource = 'details' ORDER BY seq),
ok_j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM ok_d),
ok AS (SELECT * FROM ok_j WHERE id > 0 AND json_type(jb) = 'OBJECT'
    AND coalesce(TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) <= 1, true)),
c AS (SELECT seq, kind, id, 'cast' AS credit_type, CAST(pos - 1 AS INTEGER) AS pos, json_extract_string(e, '$.credit_id') AS id_credit,
  CASE WHEN json_type(e, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.id') AS BIGINT) END AS id_person, json_extract_string(e, '$.character') AS cast_character,
  '' AS crew_department, '' AS crew_job,
  json_extract_string(e, '$.media_type') AS media_type FROM (SELECT seq, kind, id, u.pos, json_extract(jb, '$.combined_credits.cast[' || (u.pos - 1) || ']') AS e FROM ok, LATERAL (SELECT unnest(range(1, coalesce(CASE WHEN json_type(jb, '$.combined_credits.cast') = 'ARRAY' THEN CAST(json_array_length(jb, '$.combined_credits.cast') AS BIGINT) END, 0) + 1)) AS pos) u) UNION ALL SELECT seq, kind, id, 'crew' AS credit_type, CAST(pos - 1 AS INTEGER) AS pos, json_extract_string(e, '$.credit_id') AS id_credit,
  CASE WHEN json_type(e, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.id') AS BIGINT) END AS id_person, '' AS cast_character,
  json_extract_string(e, '$.department') AS crew_department, json_extract_string(e, '$.job') AS crew_job,
  json_extract_string(e, '$.media_type') AS media_type FROM (SELECT seq, kind, id, u.pos, json_extract(jb, '$.combined_credits.crew[' || (u.pos - 1) || ']') AS e FROM ok, LATERAL (SELECT unnest(range(1, coalesce(CASE WHEN json_type(jb, '$.combined_credits.crew') = 'ARRAY' THEN CAST(json_array_length(jb, '$.combined_credits.crew') AS BIGINT) END, 0) + 1)) AS pos) u))
SELECT seq, id AS id_person, credit_type, pos, CASE media_type WHEN 'movie' THEN 'movie' ELSE 'series' END AS media, id_person AS id_title,
  id_credit, cast_character, crew_department, crew_job FROM c WHERE media_type IN ('movie', 'tv')

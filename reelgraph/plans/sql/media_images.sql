WITH ok_d AS (SELECT DISTINCT ON (seq) * FROM landing WHERE resource = 'images' ORDER BY seq),
ok_j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM ok_d),
ok AS (SELECT * FROM ok_j WHERE id > 0 AND json_type(jb) = 'OBJECT'
    AND coalesce(TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) <= 1, true)),
rows AS (SELECT seq, kind, id, 'backdrop' AS type_image, pos, json_extract_string(e, '$.file_path') AS image_path, json_extract_string(e, '$.iso_639_1') AS lang,
  CASE WHEN json_type(e, '$.aspect_ratio') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.aspect_ratio') AS DOUBLE) END AS aspect_ratio,
  CAST(CASE WHEN json_type(e, '$.width') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.width') AS BIGINT) END AS INTEGER) AS width, CAST(CASE WHEN json_type(e, '$.height') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.height') AS BIGINT) END AS INTEGER) AS height,
  CASE WHEN json_type(e, '$.vote_average') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.vote_average') AS DOUBLE) END AS vote_average,
  CAST(CASE WHEN json_type(e, '$.vote_count') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.vote_count') AS BIGINT) END AS INTEGER) AS vote_count FROM (SELECT seq, kind, id, u.pos, json_extract(jb, '$.backdrops[' || (u.pos - 1) || ']') AS e FROM ok, LATERAL (SELECT unnest(range(1, coalesce(CASE WHEN json_type(jb, '$.backdrops') = 'ARRAY' THEN CAST(json_array_length(jb, '$.backdrops') AS BIGINT) END, 0) + 1)) AS pos) u) UNION ALL SELECT seq, kind, id, 'poster' AS type_image, pos, json_extract_string(e, '$.file_path') AS image_path, json_extract_string(e, '$.iso_639_1') AS lang,
  CASE WHEN json_type(e, '$.aspect_ratio') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.aspect_ratio') AS DOUBLE) END AS aspect_ratio,
  CAST(CASE WHEN json_type(e, '$.width') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.width') AS BIGINT) END AS INTEGER) AS width, CAST(CASE WHEN json_type(e, '$.height') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.height') AS BIGINT) END AS INTEGER) AS height,
  CASE WHEN json_type(e, '$.vote_average') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.vote_average') AS DOUBLE) END AS vote_average,
  CAST(CASE WHEN json_type(e, '$.vote_count') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.vote_count') AS BIGINT) END AS INTEGER) AS vote_count FROM (SELECT seq, kind, id, u.pos, json_extract(jb, '$.posters[' || (u.pos - 1) || ']') AS e FROM ok, LATERAL (SELECT unnest(range(1, coalesce(CASE WHEN json_type(jb, '$.posters') = 'ARRAY' THEN CAST(json_array_length(jb, '$.posters') AS BIGINT) END, 0) + 1)) AS pos) u) UNION ALL SELECT seq, kind, id, 'logo' AS type_image, pos, json_extract_string(e, '$.file_path') AS image_path, json_extract_string(e, '$.iso_639_1') AS lang,
  CASE WHEN json_type(e, '$.aspect_ratio') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.aspect_ratio') AS DOUBLE) END AS aspect_ratio,
  CAST(CASE WHEN json_type(e, '$.width') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.width') AS BIGINT) END AS INTEGER) AS width, CAST(CASE WHEN json_type(e, '$.height') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.height') AS BIGINT) END AS INTEGER) AS height,
  CASE WHEN json_type(e, '$.vote_average') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.vote_average') AS DOUBLE) END AS vote_average,
  CAST(CASE WHEN json_type(e, '$.vote_count') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.vote_count') AS BIGINT) END AS INTEGER) AS vote_count FROM (SELECT seq, kind, id, u.pos, json_extract(jb, '$.logos[' || (u.pos - 1) || ']') AS e FROM ok, LATERAL (SELECT unnest(range(1, coalesce(CASE WHEN json_type(jb, '$.logos') = 'ARRAY' THEN CAST(json_array_length(jb, '$.logos') AS BIGINT) END, 0) + 1)) AS pos) u) UNION ALL SELECT seq, kind, id, 'profile' AS type_image, pos, json_extract_string(e, '$.file_path') AS image_path, json_extract_string(e, '$.iso_639_1') AS lang,
  CASE WHEN json_type(e, '$.aspect_ratio') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.aspect_ratio') AS DOUBLE) END AS aspect_ratio,
  CAST(CASE WHEN json_type(e, '$.width') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.width') AS BIGINT) END AS INTEGER) AS width, CAST(CASE WHEN json_type(e, '$.height') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.height') AS BIGINT) END AS INTEGER) AS height,
  CASE WHEN json_type(e, '$.vote_average') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.vote_average') AS DOUBLE) END AS vote_average,
  CAST(CASE WHEN json_type(e, '$.vote_count') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.vote_count') AS BIGINT) END AS INTEGER) AS vote_count FROM (SELECT seq, kind, id, u.pos, json_extract(jb, '$.profiles[' || (u.pos - 1) || ']') AS e FROM ok, LATERAL (SELECT unnest(range(1, coalesce(CASE WHEN json_type(jb, '$.profiles') = 'ARRAY' THEN CAST(json_array_length(jb, '$.profiles') AS BIGINT) END, 0) + 1)) AS pos) u))
SELECT seq, kind, id AS id_owner, type_image, CAST(pos AS INTEGER) AS display_order, image_path, lang, aspect_ratio, width, height, vote_average, vote_count
FROM rows WHERE image_path IS NOT NULL AND image_path <> ''

WITH ok_d AS (SELECT DISTINCT ON (seq) * FROM landing WHERE kind = 'movie' AND resource = 'details' ORDER BY seq),
ok_j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM ok_d),
ok AS (SELECT * FROM ok_j WHERE id > 0 AND json_type(jb) = 'OBJECT'
    AND coalesce(TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) <= 1, true))
SELECT seq, id AS id_movie, CASE WHEN CASE WHEN json_type(jb, '$.runtime') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(jb, '$.runtime') AS BIGINT) END BETWEEN 1 AND 58 THEN 1 ELSE 0 END AS is_short_film,
  CASE WHEN coalesce(CASE WHEN json_type(jb, '$.genres') = 'ARRAY' THEN list_contains(list_transform(CAST(json_extract(jb, '$.genres') AS JSON[]), lambda x: json_extract_string(x, '$.name')), 'Documentary') END, false) THEN 1 ELSE 0 END AS is_documentary, CASE WHEN coalesce(CASE WHEN json_type(jb, '$.genres') = 'ARRAY' THEN list_contains(list_transform(CAST(json_extract(jb, '$.genres') AS JSON[]), lambda x: json_extract_string(x, '$.name')), 'Documentary') END, false) THEN 0 ELSE 1 END AS is_movie,
  CASE WHEN json_type(jb, '$.adult') = 'BOOLEAN' AND CAST(json_extract(jb, '$.adult') AS BOOLEAN) THEN 1 ELSE 0 END AS adult, CASE WHEN json_type(jb, '$.video') = 'BOOLEAN' AND CAST(json_extract(jb, '$.video') AS BOOLEAN) THEN 1 ELSE 0 END AS video FROM ok

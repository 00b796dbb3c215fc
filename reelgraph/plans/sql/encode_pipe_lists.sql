WITH ok_d AS (SELECT DISTINCT ON (seq) * FROM landing WHERE kind = 'movie' AND resource = 'details' ORDER BY seq),
ok_j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM ok_d),
ok AS (SELECT * FROM ok_j WHERE id > 0 AND json_type(jb) = 'OBJECT'
    AND coalesce(TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) <= 1, true))
SELECT seq, id AS id_movie, CASE WHEN json_type(jb, '$.genres') = 'ARRAY' THEN '|' || array_to_string(list_transform(CAST(json_extract(jb, '$.genres') AS JSON[]), lambda x: coalesce(json_extract_string(x, '$.name'), '') || '|'), '') ELSE '' END AS genres, CASE WHEN json_type(jb, '$.production_countries') = 'ARRAY' THEN '|' || array_to_string(list_transform(CAST(json_extract(jb, '$.production_countries') AS JSON[]), lambda x: coalesce(json_extract_string(x, '$.iso_3166_1'), '') || '|'), '') ELSE '' END AS countries,
  CASE WHEN json_type(jb, '$.spoken_languages') = 'ARRAY' THEN '|' || array_to_string(list_transform(CAST(json_extract(jb, '$.spoken_languages') AS JSON[]), lambda x: coalesce(json_extract_string(x, '$.iso_639_1'), '') || '|'), '') ELSE '' END AS spoken_languages FROM ok

WITH ok_d AS (SELECT DISTINCT ON (seq) * FROM landing WHERE kind = 'movie' AND resource = 'details' ORDER BY seq),
ok_j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM ok_d),
ok AS (SELECT * FROM ok_j WHERE id > 0 AND json_type(jb) = 'OBJECT'
    AND coalesce(TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) <= 1, true))
SELECT id_movie, CASE WHEN id_movie IN (SELECT id FROM ok) THEN TIMESTAMP '2024-02-01 12:00:00' ELSE tim_credits_completed END AS tim_credits_completed,
  CASE WHEN id_movie IN (SELECT id FROM ok) THEN TIMESTAMP '2024-02-01 12:00:00' ELSE tim_updated END AS tim_updated FROM movies

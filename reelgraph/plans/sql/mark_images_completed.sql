WITH ok_d AS (SELECT DISTINCT ON (seq) * FROM landing WHERE resource = 'images' ORDER BY seq),
ok_j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM ok_d),
ok AS (SELECT * FROM ok_j WHERE id > 0 AND json_type(jb) = 'OBJECT'
    AND coalesce(TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) <= 1, true))
SELECT 'movie' AS entity, id_movie AS id, CASE WHEN id_movie IN (SELECT id FROM ok WHERE kind = 'movie') THEN TIMESTAMP '2024-02-01 12:00:00' ELSE tim_images_completed END AS tim_images_completed, tim_updated FROM movies
UNION ALL SELECT 'series', id_serie, CASE WHEN id_serie IN (SELECT id FROM ok WHERE kind = 'series') THEN TIMESTAMP '2024-02-01 12:00:00' ELSE tim_images_completed END, tim_updated FROM series
UNION ALL SELECT 'person', id_person, CASE WHEN id_person IN (SELECT id FROM ok WHERE kind = 'person') THEN TIMESTAMP '2024-02-01 12:00:00' ELSE tim_images_completed END, tim_updated FROM people

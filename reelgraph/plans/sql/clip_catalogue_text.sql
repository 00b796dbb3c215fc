SELECT 'movie' AS entity, id_movie AS id, substr(title, 1, 250) AS text_1, substr(original_title, 1, 250) AS text_2 FROM movies
UNION ALL SELECT 'series', id_serie, substr(title, 1, 250), substr(original_title, 1, 250) FROM series
UNION ALL SELECT 'person', id_person, substr(name, 1, 250), substr(regexp_replace(place_of_birth, '^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$', '', 'g'), 1, 200) FROM people

WITH ok_d AS (SELECT DISTINCT ON (seq) * FROM landing WHERE kind IN ('movie', 'series') AND resource = 'keywords' ORDER BY seq),
ok_j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM ok_d),
ok AS (SELECT * FROM ok_j WHERE id > 0 AND json_type(jb) = 'OBJECT'
    AND coalesce(TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) <= 1, true)),
e AS (SELECT seq, kind, id, pos, CASE WHEN json_type(e, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.id') AS BIGINT) END AS id_keyword FROM (SELECT seq, kind, id, u.pos, json_extract(jb, '$.keywords[' || (u.pos - 1) || ']') AS e FROM (SELECT * FROM ok WHERE kind = 'movie'), LATERAL (SELECT unnest(range(1, coalesce(CASE WHEN json_type(jb, '$.keywords') = 'ARRAY' THEN CAST(json_array_length(jb, '$.keywords') AS BIGINT) END, 0) + 1)) AS pos) u)
  UNION ALL SELECT seq, kind, id, pos, CASE WHEN json_type(e, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.id') AS BIGINT) END FROM (SELECT seq, kind, id, u.pos, json_extract(jb, '$.results[' || (u.pos - 1) || ']') AS e FROM (SELECT * FROM ok WHERE kind = 'series'), LATERAL (SELECT unnest(range(1, coalesce(CASE WHEN json_type(jb, '$.results') = 'ARRAY' THEN CAST(json_array_length(jb, '$.results') AS BIGINT) END, 0) + 1)) AS pos) u)),
links AS (SELECT seq, kind, id AS id_title, id_keyword, CAST(max(pos) AS INTEGER) AS display_order FROM e WHERE id_keyword > 0 GROUP BY ALL) SELECT kind, id_title, id_keyword, first(display_order ORDER BY seq DESC) AS display_order FROM links GROUP BY ALL

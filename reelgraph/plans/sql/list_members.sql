WITH ok_d AS (SELECT * FROM landing WHERE kind = 'list' AND resource = 'details'),
ok_j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM ok_d),
ok AS (SELECT * FROM ok_j WHERE id > 0 AND json_type(jb) = 'OBJECT'
    AND coalesce(TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) <= 1, true)),
latest AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY id, page ORDER BY seq DESC) = 1),
tot AS (SELECT id, coalesce(CAST(CASE WHEN json_type(jb, '$.total_pages') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(jb, '$.total_pages') AS BIGINT) END AS INTEGER), 1) AS total FROM latest WHERE page = 1),
complete AS (SELECT t.id, t.total FROM tot t WHERE (SELECT count(DISTINCT page) FROM latest l WHERE l.id = t.id AND l.page BETWEEN 1 AND t.total) = t.total),
items AS (SELECT i.id, i.page, i.pos, i.e FROM (SELECT id, page, u.pos, json_extract(jb, '$.items[' || (u.pos - 1) || ']') AS e FROM (SELECT l.* FROM latest l JOIN complete c ON c.id = l.id WHERE l.page BETWEEN 1 AND c.total), LATERAL (SELECT unnest(range(1, coalesce(CASE WHEN json_type(jb, '$.items') = 'ARRAY' THEN CAST(json_array_length(jb, '$.items') AS BIGINT) END, 0) + 1)) AS pos) u) i),
ordered AS (SELECT id, e, row_number() OVER (PARTITION BY id ORDER BY page, pos) AS rn FROM items)
SELECT id AS id_list, CASE WHEN json_extract_string(e, '$.media_type') = 'movie' THEN 'movie' ELSE 'series' END AS media,
  CASE WHEN json_type(e, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.id') AS BIGINT) END AS id_title, CAST(max(rn) AS INTEGER) AS display_order FROM ordered WHERE CASE WHEN json_type(e, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.id') AS BIGINT) END IS NOT NULL GROUP BY ALL

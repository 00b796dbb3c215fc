WITH ok_d AS (SELECT DISTINCT ON (seq) * FROM landing WHERE kind IN ('movie', 'series') AND resource = 'keywords' ORDER BY seq),
ok_j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM ok_d),
ok AS (SELECT * FROM ok_j WHERE id > 0 AND json_type(jb) = 'OBJECT'
    AND coalesce(TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) <= 1, true)),
a AS (SELECT seq, kind, id, jb, CASE WHEN kind = 'movie' THEN '$.keywords' ELSE '$.results' END AS path FROM ok),
m AS (SELECT seq, kind, id, u.pos, json_extract(jb, '$.keywords[' || (u.pos - 1) || ']') AS e FROM (SELECT * FROM a WHERE kind = 'movie'), LATERAL (SELECT unnest(range(1, coalesce(CASE WHEN json_type(jb, '$.keywords') = 'ARRAY' THEN CAST(json_array_length(jb, '$.keywords') AS BIGINT) END, 0) + 1)) AS pos) u),
s AS (SELECT seq, kind, id, u.pos, json_extract(jb, '$.results[' || (u.pos - 1) || ']') AS e FROM (SELECT * FROM a WHERE kind = 'series'), LATERAL (SELECT unnest(range(1, coalesce(CASE WHEN json_type(jb, '$.results') = 'ARRAY' THEN CAST(json_array_length(jb, '$.results') AS BIGINT) END, 0) + 1)) AS pos) u),
e AS (SELECT seq, pos, CASE WHEN json_type(e, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.id') AS BIGINT) END AS id_keyword, json_extract_string(e, '$.name') AS name FROM (SELECT * FROM m UNION ALL SELECT * FROM s))
SELECT id_keyword, first(name ORDER BY seq DESC, pos DESC) FILTER (WHERE name IS DISTINCT FROM '') AS name, TIMESTAMP '2024-02-01 12:00:00' AS tim_updated, 0 AS deleted
FROM e WHERE id_keyword > 0 GROUP BY id_keyword

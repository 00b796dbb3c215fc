WITH ok_d AS (SELECT DISTINCT ON (seq) * FROM landing WHERE kind IN ('movie', 'series') AND resource = 'details' ORDER BY seq),
ok_j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM ok_d),
ok AS (SELECT * FROM ok_j WHERE id > 0 AND json_type(jb) = 'OBJECT'
    AND coalesce(TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) <= 1, true)),
e AS (SELECT seq, kind, id, 'genre' AS relation, pos, CAST(CASE WHEN json_type(e, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.id') AS BIGINT) END AS VARCHAR) AS child FROM (SELECT seq, kind, id, u.pos, json_extract(jb, '$.genres[' || (u.pos - 1) || ']') AS e FROM (SELECT * FROM ok), LATERAL (SELECT unnest(range(1, coalesce(CASE WHEN json_type(jb, '$.genres') = 'ARRAY' THEN CAST(json_array_length(jb, '$.genres') AS BIGINT) END, 0) + 1)) AS pos) u)),
latest AS (SELECT kind, id, max(seq) AS seq FROM ok WHERE json_type(jb, '$.genres') = 'ARRAY' AND json_array_length(jb, '$.genres') > 0 GROUP BY kind, id)
SELECT e.kind, e.id AS id_title, CAST(e.child AS BIGINT) AS id_genre, CAST(max(e.pos) AS INTEGER) AS display_order FROM e JOIN latest l ON l.kind = e.kind AND l.id = e.id AND l.seq = e.seq
WHERE e.child IS NOT NULL GROUP BY e.kind, e.id, e.child

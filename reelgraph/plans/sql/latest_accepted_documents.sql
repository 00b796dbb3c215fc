WITH ok_d AS (SELECT * FROM landing WHERE true),
ok_j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM ok_d),
ok AS (SELECT * FROM ok_j WHERE id > 0 AND json_type(jb) = 'OBJECT'
    AND coalesce(TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) <= 1, true))
SELECT kind, resource, id, lang, page, seq, fetched_at, body FROM ok
QUALIFY row_number() OVER (PARTITION BY kind, resource, id, lang, page ORDER BY seq DESC) = 1

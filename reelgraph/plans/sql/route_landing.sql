WITH d AS (SELECT DISTINCT ON (seq) * FROM landing ORDER BY seq),
j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM d),
b AS (SELECT *, coalesce(json_type(jb) = 'OBJECT', false) AS obj, TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) AS sc FROM j)
SELECT seq, kind, resource, id, lang, page,
  CASE WHEN id <= 0 THEN 'bad_id' WHEN NOT obj THEN 'malformed' WHEN sc = 34 THEN 'gone' WHEN sc > 1 THEN 'error' ELSE 'accepted' END AS outcome,
  CASE WHEN obj THEN sc END AS status_code FROM b

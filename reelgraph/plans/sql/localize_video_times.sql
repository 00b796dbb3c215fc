WITH ok_d AS (SELECT DISTINCT ON (seq) * FROM landing WHERE resource = 'videos' ORDER BY seq),
ok_j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM ok_d),
ok AS (SELECT * FROM ok_j WHERE id > 0 AND json_type(jb) = 'OBJECT'
    AND coalesce(TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) <= 1, true)),
e AS (SELECT seq, kind, id, u.pos, json_extract(jb, '$.results[' || (u.pos - 1) || ']') AS e FROM ok, LATERAL (SELECT unnest(range(1, coalesce(CASE WHEN json_type(jb, '$.results') = 'ARRAY' THEN CAST(json_array_length(jb, '$.results') AS BIGINT) END, 0) + 1)) AS pos) u)
SELECT seq, CAST(pos - 1 AS INTEGER) AS pos, json_extract_string(e, '$.published_at') AS raw,
  CASE WHEN regexp_full_match(json_extract_string(e, '$.published_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?') THEN date_trunc('second', timezone('Europe/Paris', TRY_CAST(json_extract_string(e, '$.published_at') || CASE WHEN regexp_matches(json_extract_string(e, '$.published_at'), '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ))) END AS local FROM e

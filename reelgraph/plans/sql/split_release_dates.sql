WITH ok_d AS (SELECT DISTINCT ON (seq) * FROM landing WHERE kind = 'movie' AND resource = 'details' ORDER BY seq),
ok_j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM ok_d),
ok AS (SELECT * FROM ok_j WHERE id > 0 AND json_type(jb) = 'OBJECT'
    AND coalesce(TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) <= 1, true)),
r AS (SELECT seq, id, json_extract_string(jb, '$.release_date') AS raw FROM ok),
v AS (SELECT *, coalesce(regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(raw, '%Y-%m-%d') IS NOT NULL, false) AS valid FROM r)
SELECT seq, id AS id_movie, raw, valid, CASE WHEN valid THEN CAST(try_strptime(raw, '%Y-%m-%d') AS DATE) END AS dat_release,
  CASE WHEN valid THEN CAST(year(try_strptime(raw, '%Y-%m-%d')) AS INTEGER) END AS release_year,
  CASE WHEN valid THEN CAST(month(try_strptime(raw, '%Y-%m-%d')) AS INTEGER) END AS release_month,
  CASE WHEN valid THEN CAST(day(try_strptime(raw, '%Y-%m-%d')) AS INTEGER) END AS release_day FROM v

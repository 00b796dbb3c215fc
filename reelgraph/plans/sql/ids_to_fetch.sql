WITH parsed AS (SELECT kind, id, CASE WHEN json_valid(body) THEN body END AS jb FROM landing WHERE resource = 'details' AND id > 0),
docs AS (SELECT * FROM parsed WHERE json_type(jb) = 'OBJECT'
  AND coalesce(TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) <= 1, true)),
titles AS (SELECT * FROM docs WHERE kind IN ('movie', 'series')),
found AS (
  SELECT kind AS by_kind, id AS by_id, 'person' AS target, unnest(json_extract(jb, '$.credits.cast[*]')) AS hit FROM titles
  UNION ALL SELECT kind, id, 'person', unnest(json_extract(jb, '$.credits.crew[*]')) FROM titles
  UNION ALL SELECT kind, id, 'person', unnest(json_extract(jb, '$.created_by[*]')) FROM titles
  UNION ALL SELECT kind, id, 'company', unnest(json_extract(jb, '$.production_companies[*]')) FROM titles
  UNION ALL SELECT kind, id, 'network', unnest(json_extract(jb, '$.networks[*]')) FROM titles
  UNION ALL SELECT kind, id, 'collection', json_extract(jb, '$.belongs_to_collection') FROM titles
  UNION ALL SELECT kind, id, 'company', json_extract(jb, '$.parent_company') FROM docs WHERE kind = 'company'
  UNION ALL SELECT kind, id, NULL, unnest(json_extract(jb, '$.combined_credits.cast[*]')) FROM docs WHERE kind = 'person'
  UNION ALL SELECT kind, id, NULL, unnest(json_extract(jb, '$.combined_credits.crew[*]')) FROM docs WHERE kind = 'person'
  UNION ALL SELECT kind, id, NULL, unnest(json_extract(jb, '$.items[*]')) FROM docs WHERE kind = 'list'),
mentions AS (SELECT DISTINCT by_kind, by_id, TRY_CAST(json_extract_string(hit, '$.id') AS BIGINT) AS id,
  coalesce(target, CASE json_extract_string(hit, '$.media_type') WHEN 'movie' THEN 'movie' WHEN 'tv' THEN 'series' END) AS kind FROM found)
SELECT kind, id, count(*) AS mentions FROM mentions m
WHERE id > 0 AND kind IS NOT NULL AND NOT EXISTS (SELECT 1 FROM landing l WHERE l.resource = 'details' AND l.kind = m.kind AND l.id = m.id)
GROUP BY kind, id

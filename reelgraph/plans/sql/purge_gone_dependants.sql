WITH last AS (SELECT kind, id, CASE WHEN json_valid(body) THEN body END AS jb FROM landing
  WHERE resource = 'details' AND id > 0 AND kind IN ('movie', 'series', 'person')
  QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY seq DESC) = 1),
gone AS (SELECT kind, id FROM last WHERE json_type(jb) = 'OBJECT' AND TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) = 34),
children AS (
  SELECT 'stored_genres' AS table_name, kind, id_title AS id, NULL AS id_person FROM stored_genres
  UNION ALL SELECT 'stored_credits', kind, id_title, id_person FROM stored_credits
  UNION ALL SELECT 'stored_media', kind, id_owner, NULL FROM stored_media
  UNION ALL SELECT 'stored_list_members', media, id_title, NULL FROM stored_list_members),
judged AS (SELECT table_name, kind, EXISTS (SELECT 1 FROM gone g WHERE g.kind = c.kind AND g.id = c.id)
  OR EXISTS (SELECT 1 FROM gone g WHERE g.kind = 'person' AND g.id = c.id_person) AS dropped FROM children c)
SELECT table_name, kind, count(*) FILTER (WHERE NOT dropped) AS kept, count(*) FILTER (WHERE dropped) AS deleted
FROM judged GROUP BY table_name, kind

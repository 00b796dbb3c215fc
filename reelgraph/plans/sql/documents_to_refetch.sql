WITH d AS (SELECT DISTINCT ON (seq) * FROM landing WHERE id > 0 ORDER BY seq),
j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM d),
b AS (SELECT *, coalesce(json_type(jb) = 'OBJECT', false) AS obj, TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) AS sc FROM j),
routed AS (SELECT seq, kind, id, resource, jb, page AS raw_page, CASE WHEN resource IN ('translation', 'videos') THEN lang END AS lang, CASE WHEN kind = 'list' THEN page END AS page,
  CASE WHEN NOT obj THEN 'malformed' WHEN sc = 34 THEN 'gone' WHEN sc > 1 THEN 'error' ELSE 'accepted' END AS outcome FROM b),
gone AS (SELECT kind, id FROM routed WHERE resource = 'details' GROUP BY kind, id HAVING arg_max(outcome, seq) = 'gone'),
totals AS (SELECT id, greatest(1, coalesce(first(TRY_CAST(json_extract_string(jb, '$.total_pages') AS INTEGER) ORDER BY seq DESC), 1)) AS total
  FROM routed WHERE kind = 'list' AND resource = 'details' AND raw_page = 1 AND outcome = 'accepted' GROUP BY id),
wanted(kind, resource, lang) AS (VALUES
  ('movie', 'details', NULL), ('movie', 'translation', 'fr'), ('movie', 'keywords', NULL), ('movie', 'images', NULL), ('movie', 'videos', 'en'), ('movie', 'videos', 'fr'),
  ('series', 'details', NULL), ('series', 'translation', 'fr'), ('series', 'keywords', NULL), ('series', 'images', NULL), ('series', 'videos', 'en'), ('series', 'videos', 'fr'),
  ('collection', 'details', NULL), ('collection', 'translation', 'fr'), ('collection', 'images', NULL),
  ('person', 'details', NULL), ('person', 'images', NULL), ('company', 'details', NULL), ('company', 'images', NULL), ('network', 'details', NULL), ('network', 'images', NULL)),
known AS (SELECT DISTINCT kind, id FROM d),
needed AS (
  SELECT k.kind, k.id, w.resource, w.lang, NULL::INTEGER AS page FROM known k JOIN wanted w USING (kind) ANTI JOIN gone g ON g.kind = k.kind AND g.id = k.id
  UNION ALL SELECT kind, id, 'details', NULL, unnest(range(1, coalesce(total, 1) + 1))::INTEGER FROM known LEFT JOIN totals USING (id) WHERE kind = 'list')
SELECT n.kind, n.id, n.resource, n.lang, n.page, count(r.seq) AS attempts, arg_max(r.outcome, r.seq) AS last_outcome
FROM needed n LEFT JOIN routed r ON r.kind = n.kind AND r.id = n.id AND r.resource = n.resource AND r.lang IS NOT DISTINCT FROM n.lang AND r.page IS NOT DISTINCT FROM n.page
GROUP BY ALL HAVING count(*) FILTER (WHERE r.outcome = 'accepted') = 0

WITH d AS (SELECT DISTINCT ON (seq) * FROM landing WHERE resource = 'translation' AND lang IS NOT NULL AND id > 0 AND kind IN ('movie', 'series') ORDER BY seq),
j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM d),
translated AS (SELECT kind, id, lang, seq, substr(json_extract_string(jb, CASE kind WHEN 'movie' THEN '$.title' ELSE '$.name' END), 1, 250) AS title
  FROM j WHERE json_type(jb) = 'OBJECT' AND coalesce(TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) <= 1, true)
  AND list_contains(json_keys(jb), CASE kind WHEN 'movie' THEN 'title' ELSE 'name' END)),
titles AS (SELECT kind, id, first(title ORDER BY seq DESC) FILTER (WHERE title IS DISTINCT FROM '') AS title FROM translated GROUP BY kind, id, lang),
entities AS (
  SELECT 'movie' AS entity, id_movie AS id, id_wikidata, [title, original_title] AS names FROM movies
  UNION ALL SELECT 'series', id_serie, id_wikidata, [title, original_title] FROM series
  UNION ALL SELECT 'person', id_person, id_wikidata, list_prepend(name, coalesce(string_split(also_known_as, '|'), [])) FROM people),
linked AS (SELECT * FROM entities WHERE regexp_full_match(id_wikidata, 'Q[0-9]+')),
named AS (
  SELECT entity, id, unnest(names) AS name FROM entities
  UNION SELECT entity, e.id, t.title FROM entities e JOIN titles t ON t.kind = entity AND t.id = e.id
  UNION SELECT entity, id, unnest(list_prepend(g.title, coalesce(string_split(g.aliases, '|'), []))) FROM linked JOIN graph_movies g USING (id_wikidata) WHERE entity = 'movie'
  UNION SELECT entity, id, unnest(list_prepend(g.name, coalesce(string_split(g.aliases, '|'), []))) FROM linked JOIN graph_people g USING (id_wikidata) WHERE entity = 'person'
  UNION SELECT entity, id, unnest(list_prepend(g.label, coalesce(string_split(g.aliases, '|'), []))) FROM linked JOIN graph_items g USING (id_wikidata))
SELECT entity, id, name, count(*) OVER (PARTITION BY name) AS entities FROM named WHERE name <> ''

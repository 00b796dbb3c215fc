WITH langs(lang) AS (VALUES ('en'), ('fr')),
texts AS (
  SELECT id_wikidata AS id, l.lang, CASE WHEN g.lang = l.lang THEN 0 ELSE 1 END AS place, label AS name FROM graph_items g, langs l WHERE g.lang IN ('en', 'fr')
  UNION ALL SELECT id_wikidata, lang, 2, name FROM graph_people, langs
  UNION ALL SELECT id_wikidata, lang, 3, title FROM graph_movies, langs
  UNION ALL SELECT id_wikidata, lang, 4, name FROM people, langs
  UNION ALL SELECT id_wikidata, lang, 5, title FROM movies, langs
  UNION ALL SELECT id_wikidata, lang, 6, title FROM series, langs),
names AS (SELECT id, lang, first(name ORDER BY place, name COLLATE C) AS name FROM texts WHERE name <> '' AND id <> '' GROUP BY id, lang),
properties AS (SELECT regexp_extract(s, '/([^/]*)$', 1) AS id, l.lang, first(o ORDER BY t.lang <> l.lang, o COLLATE C) AS name
  FROM triples t, langs l WHERE p = 'rdfs:label' AND t.lang IN ('en', 'fr') AND o <> '' AND s LIKE '%/%' GROUP BY 1, 2)
SELECT c.id_wikidata, c.id_property, c.id_item, l.lang, e.name AS entity_name, p.name AS property_name, i.name AS item_name
FROM (SELECT DISTINCT id_wikidata, id_property, id_item FROM claim_edges) c CROSS JOIN langs l
LEFT JOIN names e ON e.id = c.id_wikidata AND e.lang = l.lang
LEFT JOIN properties p ON p.id = c.id_property AND p.lang = l.lang AND p.id <> ''
LEFT JOIN names i ON i.id = c.id_item AND i.lang = l.lang

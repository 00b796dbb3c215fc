WITH frontier AS (SELECT id_item AS id_wikidata FROM (SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY id_item) AS INTEGER) AS rank, id_item FROM (
  SELECT DISTINCT id_item FROM claim_edges WHERE id_item LIKE 'Q%'
  AND id_item NOT IN (SELECT id_wikidata FROM (SELECT id_wikidata FROM graph_items WHERE label <> '' UNION SELECT id_wikidata FROM graph_people WHERE name <> ''
  UNION SELECT id_wikidata FROM graph_movies WHERE title <> '' UNION SELECT id_wikidata FROM series WHERE title <> '') WHERE id_wikidata IS NOT NULL))) WHERE rank <= 5000)),
chain(chain, lang, r) AS (VALUES ('en', 'en', 0), ('en', 'de', 1), ('en', 'es', 2), ('en', 'it', 3), ('en', 'pt', 4), ('en', 'ru', 5), ('en', 'zh', 6), ('en', 'ja', 7), ('en', 'fr', 8), ('en', 'nl', 9), ('en', 'sv', 10), ('en', 'pl', 11), ('en', 'fi', 12), ('en', 'cs', 13), ('en', 'hu', 14), ('en', 'da', 15), ('en', 'ro', 16), ('en', 'ko', 17), ('en', 'ar', 18), ('en', 'he', 19), ('en', 'el', 20), ('en', 'vi', 21), ('en', 'th', 22), ('en', 'uk', 23), ('en', 'ca', 24), ('en', 'eo', 25), ('en', 'gl', 26), ('en', 'la', 27), ('en', 'li', 28), ('en', 'lt', 29), ('en', 'ms', 30), ('en', 'nn', 31), ('en', 'oc', 32), ('en', 'or', 33), ('en', 'ps', 34), ('en', 'qu', 35), ('en', 'sa', 36), ('en', 'sc', 37), ('en', 'sr', 38), ('en', 'sw', 39), ('en', 'tg', 40), ('en', 'tk', 41), ('en', 'tl', 42), ('en', 'tt', 43), ('en', 'ug', 44), ('en', 've', 45), ('en', 'wuu', 46), ('en', 'xh', 47), ('en', 'yor', 48), ('en', 'zul', 49), ('fr', 'fr', 0), ('fr', 'en', 1), ('fr', 'de', 2), ('fr', 'es', 3), ('fr', 'it', 4), ('fr', 'pt', 5), ('fr', 'ru', 6), ('fr', 'zh', 7), ('fr', 'ja', 8)),
facts AS (SELECT f.id_wikidata, t.p, t.o, c.chain, c.r FROM frontier f JOIN triples t ON t.s = 'http://kg.example/entity/' || f.id_wikidata
  JOIN chain c ON c.lang = t.lang WHERE t.p IN ('rdfs:label', 'schema:description')),
best AS (SELECT id_wikidata, chain, first(o ORDER BY r, o) FILTER (WHERE p = 'rdfs:label') AS label,
  first(o ORDER BY r, o) FILTER (WHERE p = 'schema:description') AS description FROM facts GROUP BY id_wikidata, chain),
labels AS (SELECT f.id_wikidata, l.lang, b.label, b.description FROM frontier f CROSS JOIN (VALUES ('en'), ('fr')) l(lang)
  LEFT JOIN best b ON b.id_wikidata = f.id_wikidata AND b.chain = l.lang),
al AS (SELECT f.id_wikidata, t.lang, '|' || string_agg(DISTINCT t.o || '|', '' ORDER BY t.o || '|') AS aliases FROM frontier f
  JOIN triples t ON t.s = 'http://kg.example/entity/' || f.id_wikidata AND t.p = 'skos:altLabel' AND t.lang IN ('en', 'fr') WHERE t.o <> '' GROUP BY ALL),
cl AS (SELECT f.id_wikidata, max(coalesce(regexp_extract(t.o, '[^/]*$'), '')) AS instance_of FROM frontier f JOIN triples t ON t.s = 'http://kg.example/entity/' || f.id_wikidata AND t.p = 'wdt:P31' GROUP BY ALL),
new AS (SELECT l.id_wikidata, l.lang, CASE WHEN l.label IS NULL OR regexp_full_match(l.label, '[QPL][0-9]+') THEN '' ELSE l.label END AS label,
  coalesce(l.description, '') AS description, coalesce(al.aliases, '') AS aliases, coalesce(cl.instance_of, '') AS instance_of, TIMESTAMP '2024-02-01 12:00:00' AS tim_updated
  FROM labels l LEFT JOIN al USING (id_wikidata, lang) LEFT JOIN cl USING (id_wikidata))
SELECT id_wikidata, lang, label, description, aliases, instance_of, tim_updated FROM graph_items g
  WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.id_wikidata = g.id_wikidata AND n.lang = g.lang)
UNION ALL SELECT * FROM new

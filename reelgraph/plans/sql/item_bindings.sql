WITH known AS (SELECT id_wikidata FROM graph_items WHERE label <> '' UNION SELECT id_wikidata FROM graph_people WHERE name <> ''
  UNION SELECT id_wikidata FROM graph_movies WHERE title <> '' UNION SELECT id_wikidata FROM series WHERE title <> ''),
ids AS (SELECT DISTINCT id_item AS id_wikidata FROM claim_edges e WHERE id_item LIKE 'Q%'
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.id_wikidata = e.id_item))
SELECT DISTINCT i.id_wikidata, l.lang, c.o AS instance_of, a.o AS item_alias
FROM ids i CROSS JOIN (VALUES ('en'), ('fr')) l(lang)
LEFT JOIN triples c ON c.s = 'http://kg.example/entity/' || i.id_wikidata AND c.p = 'wdt:P31'
LEFT JOIN triples a ON a.s = 'http://kg.example/entity/' || i.id_wikidata AND a.p = 'skos:altLabel' AND a.lang = l.lang

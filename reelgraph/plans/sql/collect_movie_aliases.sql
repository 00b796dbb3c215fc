WITH ids AS (SELECT DISTINCT id_wikidata FROM graph_movies WHERE aliases IS NULL),
a AS (SELECT DISTINCT d.id_wikidata, t.lang, t.o AS alias FROM ids d JOIN triples t ON t.s = 'http://kg.example/entity/' || d.id_wikidata
  AND t.p = 'skos:altLabel' AND t.lang IN ('en', 'fr') WHERE t.o <> ''),
f AS (SELECT id_wikidata, alias, min(lang) AS lang FROM a GROUP BY id_wikidata, alias),
l AS (SELECT id_wikidata, string_agg(alias || '|', '' ORDER BY lang, alias) AS s FROM f GROUP BY id_wikidata)
SELECT ids.id_wikidata, '|' || coalesce(l.s, '') AS aliases FROM ids LEFT JOIN l USING (id_wikidata)

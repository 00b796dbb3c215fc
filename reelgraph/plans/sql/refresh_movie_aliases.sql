WITH ids AS (SELECT DISTINCT id_wikidata FROM (SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY averagerating DESC NULLS LAST, id_movie) AS INTEGER) AS rank, * FROM (
  SELECT DISTINCT m.id_movie, m.id_wikidata, r.averagerating FROM movies m LEFT JOIN ratings r ON m.id_imdb = r.tconst
  WHERE regexp_full_match(m.id_wikidata, 'Q[0-9]+') AND m.id_wikidata IN (SELECT id_wikidata FROM graph_movies WHERE aliases IS NULL))) WHERE rank <= 500)),
a AS (SELECT DISTINCT d.id_wikidata, t.lang, t.o AS alias FROM ids d JOIN triples t ON t.s = 'http://kg.example/entity/' || d.id_wikidata
  AND t.p = 'skos:altLabel' AND t.lang IN ('en', 'fr') WHERE t.o <> ''),
f AS (SELECT id_wikidata, alias, min(lang) AS lang FROM a GROUP BY id_wikidata, alias),
l AS (SELECT id_wikidata, string_agg(alias || '|', '' ORDER BY lang, alias) AS s FROM f GROUP BY id_wikidata),
new AS (SELECT ids.id_wikidata, '|' || coalesce(l.s, '') AS aliases FROM ids LEFT JOIN l USING (id_wikidata))
SELECT g.id_wikidata, g.title, CASE WHEN n.id_wikidata IS NOT NULL THEN n.aliases ELSE g.aliases END AS aliases FROM graph_movies g LEFT JOIN new n USING (id_wikidata)

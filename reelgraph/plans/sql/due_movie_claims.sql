WITH seeds AS (SELECT DISTINCT id_wikidata FROM (SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY averagerating DESC NULLS LAST, id_movie) AS INTEGER) AS rank, * FROM (
  SELECT DISTINCT m.id_movie, m.id_wikidata, r.averagerating FROM movies m LEFT JOIN ratings r ON m.id_imdb = r.tconst
  WHERE regexp_full_match(m.id_wikidata, 'Q[0-9]+') AND (m.tim_wikidata_completed IS NULL OR m.tim_wikidata_completed < TIMESTAMP '2024-01-02 00:00:00'))) WHERE rank <= 1000)),
cp AS (SELECT s AS prop, o AS pred FROM triples WHERE p = 'wikibase:claim'),
lab AS (SELECT DISTINCT s FROM triples WHERE p = 'rdfs:label' AND lang = 'en'),
h1 AS (SELECT se.id_wikidata, cp.prop, t.o AS st FROM seeds se JOIN triples t ON t.s = 'http://kg.example/entity/' || se.id_wikidata JOIN cp ON t.p = cp.pred),
h2 AS (SELECT h1.id_wikidata, h1.prop, t.o AS v FROM h1 JOIN triples t ON t.s = h1.st),
claims AS (SELECT DISTINCT id_wikidata, coalesce(regexp_extract(prop, '[^/]*$'), '') AS id_property, coalesce(regexp_extract(v, '[^/]*$'), '') AS id_item FROM h2
  WHERE prop IN (SELECT s FROM lab) AND v IN (SELECT s FROM lab)) SELECT * FROM claims

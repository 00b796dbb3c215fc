WITH seeds AS (SELECT DISTINCT id_wikidata FROM (SELECT CAST(row_number() OVER (ORDER BY id_person) AS INTEGER) AS rank, id_person, id_wikidata FROM people
  WHERE id_person IN (SELECT id_person FROM watchlist) AND regexp_full_match(id_wikidata, 'Q[0-9]+')
  AND (tim_wikidata_completed IS NULL OR tim_wikidata_completed < TIMESTAMP '2023-10-24 00:00:00'))),
cp AS (SELECT s AS prop, o AS pred FROM triples WHERE p = 'wikibase:claim'),
lab AS (SELECT DISTINCT s FROM triples WHERE p = 'rdfs:label' AND lang = 'en'),
h1 AS (SELECT se.id_wikidata, cp.prop, t.o AS st FROM seeds se JOIN triples t ON t.s = 'http://kg.example/entity/' || se.id_wikidata JOIN cp ON t.p = cp.pred),
h2 AS (SELECT h1.id_wikidata, h1.prop, t.o AS v FROM h1 JOIN triples t ON t.s = h1.st),
claims AS (SELECT DISTINCT id_wikidata, coalesce(regexp_extract(prop, '[^/]*$'), '') AS id_property, coalesce(regexp_extract(v, '[^/]*$'), '') AS id_item FROM h2
  WHERE prop IN (SELECT s FROM lab) AND v IN (SELECT s FROM lab))
SELECT id_row, id_wikidata, id_property, id_item FROM claim_edges
UNION ALL SELECT CAST(NULL AS BIGINT), c.id_wikidata, c.id_property, c.id_item FROM claims c
  WHERE NOT EXISTS (SELECT 1 FROM claim_edges e WHERE e.id_wikidata = c.id_wikidata AND e.id_property = c.id_property AND e.id_item = c.id_item)

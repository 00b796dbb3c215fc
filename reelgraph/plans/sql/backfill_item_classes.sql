WITH due AS (SELECT DISTINCT id_wikidata FROM graph_items WHERE instance_of IS NULL),
cls AS (SELECT d.id_wikidata, max(coalesce(regexp_extract(t.o, '[^/]*$'), '')) AS c FROM due d JOIN triples t ON t.s = 'http://kg.example/entity/' || d.id_wikidata AND t.p = 'wdt:P31' GROUP BY 1)
SELECT g.id_wikidata, g.lang, CASE WHEN cls.c IS NOT NULL THEN cls.c ELSE g.instance_of END AS instance_of,
  CASE WHEN cls.c IS NOT NULL THEN TIMESTAMP '2024-02-01 12:00:00' ELSE g.tim_updated END AS tim_updated FROM graph_items g LEFT JOIN cls USING (id_wikidata)

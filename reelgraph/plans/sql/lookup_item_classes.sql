SELECT DISTINCT d.id_wikidata, coalesce(regexp_extract(t.o, '[^/]*$'), '') AS instance_of FROM (SELECT DISTINCT id_wikidata FROM graph_items WHERE instance_of IS NULL) d
  JOIN triples t ON t.s = 'http://kg.example/entity/' || d.id_wikidata AND t.p = 'wdt:P31'

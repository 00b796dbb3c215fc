SELECT DISTINCT d.id_wikidata, t.lang, t.o AS alias FROM (SELECT DISTINCT id_wikidata FROM graph_movies WHERE aliases IS NULL) d
  JOIN triples t ON t.s = 'http://kg.example/entity/' || d.id_wikidata AND t.p = 'skos:altLabel' AND t.lang IN ('en', 'fr')

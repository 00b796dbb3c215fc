SELECT rank, id_wikidata, label, aliases, tim_updated FROM (SELECT CAST(row_number() OVER (ORDER BY tim_updated, id_wikidata) AS INTEGER) AS rank, id_wikidata, label, description, aliases, instance_of, tim_updated
  FROM graph_items WHERE lang = 'en' AND instance_of = 'Q5' AND id_wikidata NOT IN (SELECT id_wikidata FROM graph_people))

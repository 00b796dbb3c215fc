SELECT id_wikidata FROM (SELECT id_wikidata FROM graph_items WHERE label <> '' UNION SELECT id_wikidata FROM graph_people WHERE name <> ''
  UNION SELECT id_wikidata FROM graph_movies WHERE title <> '' UNION SELECT id_wikidata FROM series WHERE title <> '') WHERE id_wikidata IS NOT NULL

SELECT m.id_movie, m.id_wikidata, g.title AS graph_title, g.aliases FROM movies m JOIN graph_movies g ON m.id_wikidata = g.id_wikidata

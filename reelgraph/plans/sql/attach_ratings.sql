SELECT m.id_movie, m.id_imdb, r.averagerating FROM movies m LEFT JOIN ratings r ON m.id_imdb = r.tconst

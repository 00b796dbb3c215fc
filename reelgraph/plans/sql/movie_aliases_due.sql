SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY averagerating DESC NULLS LAST, id_movie) AS INTEGER) AS rank, * FROM (
  SELECT DISTINCT m.id_movie, m.id_wikidata, r.averagerating FROM movies m LEFT JOIN ratings r ON m.id_imdb = r.tconst
  WHERE regexp_full_match(m.id_wikidata, 'Q[0-9]+') AND m.id_wikidata IN (SELECT id_wikidata FROM graph_movies WHERE aliases IS NULL))) WHERE rank <= 500

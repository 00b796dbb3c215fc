SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY averagerating DESC NULLS LAST, id_serie) AS INTEGER) AS rank, * FROM (
  SELECT DISTINCT s.id_serie, s.id_wikidata, s.first_air_year, s.last_air_year, r.averagerating FROM series s LEFT JOIN ratings r ON s.id_imdb = r.tconst
  WHERE regexp_full_match(s.id_wikidata, 'Q[0-9]+') AND (s.tim_wikidata_completed IS NULL OR s.tim_wikidata_completed < TIMESTAMP '2024-01-02 00:00:00'))) WHERE rank <= 1000

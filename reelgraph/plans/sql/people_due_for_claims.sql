SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS LAST, id_person) AS INTEGER) AS rank, * FROM (
  SELECT DISTINCT id_person, id_wikidata, popularity FROM people WHERE regexp_full_match(id_wikidata, 'Q[0-9]+') AND (tim_wikidata_completed IS NULL OR tim_wikidata_completed < TIMESTAMP '2024-01-02 00:00:00'))) WHERE rank <= 2000

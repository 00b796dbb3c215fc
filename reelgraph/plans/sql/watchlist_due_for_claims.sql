SELECT CAST(row_number() OVER (ORDER BY id_person) AS INTEGER) AS rank, id_person, id_wikidata FROM people
  WHERE id_person IN (SELECT id_person FROM watchlist) AND regexp_full_match(id_wikidata, 'Q[0-9]+')
  AND (tim_wikidata_completed IS NULL OR tim_wikidata_completed < TIMESTAMP '2023-10-24 00:00:00')

SELECT id_person, id_wikidata, name FROM people WHERE id_person IN (SELECT id_person FROM watchlist)

SELECT id_wikidata, lang, CASE WHEN label IS NULL OR regexp_full_match(label, '[QPL][0-9]+') THEN '' ELSE label END AS label FROM graph_items

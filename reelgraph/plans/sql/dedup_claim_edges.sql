SELECT min(id_row) AS id_row, id_wikidata, id_property, id_item FROM claim_edges GROUP BY id_wikidata, id_property, id_item

SELECT CAST(row_number() OVER (ORDER BY oldest_update, id_wikidata) AS INTEGER) AS rank, id_wikidata, oldest_update FROM (
  SELECT id_wikidata, min(tim_updated) AS oldest_update FROM graph_items WHERE instance_of IS NULL GROUP BY id_wikidata)

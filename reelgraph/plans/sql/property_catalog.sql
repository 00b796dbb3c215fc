WITH props AS (SELECT DISTINCT s FROM triples WHERE p = 'rdf:type' AND o = 'wikibase:Property'),
l AS (SELECT s, min(o) AS label FROM triples WHERE p = 'rdfs:label' AND lang = 'en' GROUP BY s),
d AS (SELECT s, min(o) AS description FROM triples WHERE p = 'schema:description' AND lang = 'en' GROUP BY s)
SELECT CAST(row_number() OVER (ORDER BY props.s) AS INTEGER) AS rank, coalesce(regexp_extract(props.s, '[^/]*$'), '') AS id_property,
  CASE WHEN l.label IS NULL OR regexp_full_match(l.label, '[QPL][0-9]+') THEN '' ELSE l.label END AS label,
  coalesce(d.description, '') AS description FROM props LEFT JOIN l USING (s) LEFT JOIN d USING (s)

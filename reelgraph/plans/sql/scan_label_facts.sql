SELECT s, p, o, lang FROM triples WHERE p IN ('rdfs:label', 'schema:description', 'skos:altLabel') AND lang IN ('en', 'fr')

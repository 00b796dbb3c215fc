WITH r AS (SELECT DISTINCT ON (id_wikidata, lang) id_wikidata, lang, CASE WHEN json_valid(body) THEN body END AS jb FROM responses ORDER BY id_wikidata, lang),
b AS (SELECT id_wikidata, lang, u.pos, json_extract(jb, '$.results.bindings[' || u.pos || ']') AS e FROM r,
  LATERAL (SELECT unnest(range(0, coalesce(CASE WHEN json_type(jb, '$.results.bindings') = 'ARRAY' THEN CAST(json_array_length(jb, '$.results.bindings') AS BIGINT) END, 0))) AS pos) u),
flat AS (SELECT id_wikidata, lang, CAST(pos AS INTEGER) AS pos, json_extract_string(e, '$.item.value') AS item,
  json_extract_string(e, '$.itemLabel.value') AS item_label, json_extract_string(e, '$.itemDescription.value') AS item_description,
  json_extract_string(e, '$.itemAlias.value') AS item_alias, json_extract_string(e, '$.instanceOf.value') AS instance_of FROM b) SELECT * FROM flat

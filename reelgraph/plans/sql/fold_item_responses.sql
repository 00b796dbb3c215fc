WITH r AS (SELECT DISTINCT ON (id_wikidata, lang) id_wikidata, lang, CASE WHEN json_valid(body) THEN body END AS jb FROM responses ORDER BY id_wikidata, lang),
b AS (SELECT id_wikidata, lang, u.pos, json_extract(jb, '$.results.bindings[' || u.pos || ']') AS e FROM r,
  LATERAL (SELECT unnest(range(0, coalesce(CASE WHEN json_type(jb, '$.results.bindings') = 'ARRAY' THEN CAST(json_array_length(jb, '$.results.bindings') AS BIGINT) END, 0))) AS pos) u),
flat AS (SELECT id_wikidata, lang, CAST(pos AS INTEGER) AS pos, json_extract_string(e, '$.item.value') AS item,
  json_extract_string(e, '$.itemLabel.value') AS item_label, json_extract_string(e, '$.itemDescription.value') AS item_description,
  json_extract_string(e, '$.itemAlias.value') AS item_alias, json_extract_string(e, '$.instanceOf.value') AS instance_of FROM b),
al AS (SELECT id_wikidata, lang, item_alias, min(pos) AS p FROM flat WHERE item_alias <> '' GROUP BY ALL),
als AS (SELECT id_wikidata, lang, '|' || string_agg(item_alias || '|', '' ORDER BY p) AS aliases FROM al GROUP BY ALL),
f AS (SELECT id_wikidata, lang,
  first(item_label ORDER BY pos) FILTER (WHERE item_label <> '' AND NOT regexp_full_match(item_label, '[QPL][0-9]+')) AS label,
  first(item_description ORDER BY pos) FILTER (WHERE item_description <> '') AS description,
  first(instance_of ORDER BY pos DESC) FILTER (WHERE instance_of <> '') AS cls FROM flat GROUP BY ALL)
SELECT f.id_wikidata, f.lang, coalesce(label, '') AS label, coalesce(description, '') AS description, coalesce(als.aliases, '') AS aliases,
  CASE WHEN cls IS NULL THEN '' ELSE coalesce(regexp_extract(cls, '[^/]*$'), '') END AS instance_of FROM f LEFT JOIN als USING (id_wikidata, lang)

SELECT coalesce(regexp_extract(s, '[^/]*$'), '') AS s_id, p, coalesce(regexp_extract(o, '[^/]*$'), '') AS o_id, lang FROM triples

SELECT kind, id FROM (SELECT kind, id FROM (SELECT kind, id, CASE WHEN json_valid(body) THEN body END AS jb FROM landing WHERE resource = 'details' AND id > 0
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY seq DESC) = 1) l
  WHERE json_type(jb) = 'OBJECT' AND TRY_CAST(json_extract_string(jb, '$.status_code') AS INTEGER) = 34) g

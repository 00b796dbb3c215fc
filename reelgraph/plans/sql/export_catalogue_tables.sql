SELECT 'movies' AS table_name, count(*) AS row_count FROM movies UNION ALL SELECT 'series' AS table_name, count(*) AS row_count FROM series UNION ALL SELECT 'people' AS table_name, count(*) AS row_count FROM people UNION ALL SELECT 'graph_items' AS table_name, count(*) AS row_count FROM graph_items UNION ALL SELECT 'graph_movies' AS table_name, count(*) AS row_count FROM graph_movies UNION ALL SELECT 'graph_people' AS table_name, count(*) AS row_count FROM graph_people UNION ALL SELECT 'claim_edges' AS table_name, count(*) AS row_count FROM claim_edges

SELECT id_movie, CASE WHEN genres IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(genres, '|'), lambda t: CASE t WHEN 'Adventure' THEN 'Aventure' WHEN 'Comedy' THEN 'Comédie' WHEN 'Documentary' THEN 'Documentaire' WHEN 'Drama' THEN 'Drame' WHEN 'Family' THEN 'Familial' WHEN 'Fantasy' THEN 'Fantastique' WHEN 'History' THEN 'Histoire' WHEN 'Horror' THEN 'Horreur' WHEN 'Music' THEN 'Musique' WHEN 'Mystery' THEN 'Mystère' WHEN 'Science Fiction' THEN 'Science-Fiction' WHEN 'TV Movie' THEN 'Téléfilm' WHEN 'War' THEN 'Guerre' ELSE t END), '|') END AS genres_fr FROM movies

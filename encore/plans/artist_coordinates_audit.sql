SELECT artist_id, count(*) AS records, count(DISTINCT artist_name) AS names,
       count(DISTINCT nullif(trim(artist_location), '')) AS locations,
       count(DISTINCT CASE WHEN coalesce(trim(artist_latitude), '') <> '' AND coalesce(trim(artist_longitude), '') <> ''
             THEN (CAST(trim(artist_latitude) AS DOUBLE), CAST(trim(artist_longitude) AS DOUBLE)) END) AS coordinate_pairs,
       arg_min(artist_name, (length(artist_name), artist_name)) AS shortest_name
FROM song_catalog GROUP BY artist_id

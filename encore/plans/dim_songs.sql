-- Songs dimension from the whole staged catalog.
SELECT DISTINCT song_id, title AS song_title, artist_id, CAST(year AS INTEGER) AS song_year,
       CAST(trim(duration) AS DOUBLE) AS duration
FROM song_catalog

SELECT song_id, count(*) AS records,
       count(DISTINCT CAST(trim(duration) AS DOUBLE)) + max(CASE WHEN duration IS NULL THEN 1 ELSE 0 END) AS durations,
       count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS titles,
       count(DISTINCT year) + max(CASE WHEN year IS NULL THEN 1 ELSE 0 END) AS years,
       count(DISTINCT artist_id) + max(CASE WHEN artist_id IS NULL THEN 1 ELSE 0 END) AS artists
FROM song_catalog GROUP BY song_id
HAVING count(DISTINCT CAST(trim(duration) AS DOUBLE)) + max(CASE WHEN duration IS NULL THEN 1 ELSE 0 END) > 1
    OR count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) > 1
    OR count(DISTINCT year) + max(CASE WHEN year IS NULL THEN 1 ELSE 0 END) > 1
    OR count(DISTINCT artist_id) + max(CASE WHEN artist_id IS NULL THEN 1 ELSE 0 END) > 1

-- Artists dimension from the whole staged catalog.
WITH artists AS (
    SELECT artist_id, artist_name, artist_location,
           CAST(trim(lat) AS DOUBLE) AS artist_latitude,
           CAST(trim(lon) AS DOUBLE) AS artist_longitude
    FROM (
        SELECT artist_id, artist_name, loc AS artist_location, lat, lon,
               row_number() OVER (PARTITION BY artist_id
                   ORDER BY length(artist_name) ASC NULLS LAST, artist_name ASC NULLS LAST,
                            loc ASC NULLS LAST, lat ASC NULLS LAST, lon ASC NULLS LAST) AS rn
        FROM (
            SELECT artist_id, artist_name,
                   CASE WHEN coalesce(trim(artist_location), '') = '' THEN 'Unknown' ELSE artist_location END AS loc,
                   CASE WHEN coalesce(trim(artist_latitude), '') = '' THEN '-9999' ELSE artist_latitude END AS lat,
                   CASE WHEN coalesce(trim(artist_longitude), '') = '' THEN '-9999' ELSE artist_longitude END AS lon
            FROM song_catalog
        )
    ) WHERE rn = 1
)
SELECT * FROM artists

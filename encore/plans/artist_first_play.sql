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
),
songs AS (
    SELECT DISTINCT song_id, title AS song_title, artist_id, CAST(year AS INTEGER) AS song_year,
           CAST(trim(duration) AS DOUBLE) AS duration
    FROM song_catalog
),
best_artist AS (
    SELECT artist_name, artist_id FROM (
        SELECT artist_name, artist_id,
               row_number() OVER (PARTITION BY artist_name
                   ORDER BY artist_latitude DESC NULLS FIRST, artist_longitude DESC NULLS FIRST,
                            artist_location ASC NULLS LAST, artist_id ASC NULLS LAST) AS rn
        FROM artists
    ) WHERE rn = 1
),
best_song AS (
    SELECT song_title, song_id FROM (
        SELECT song_title, song_id,
               row_number() OVER (PARTITION BY song_title
                   ORDER BY song_year DESC NULLS FIRST, song_id ASC NULLS LAST) AS rn
        FROM songs
    ) WHERE rn = 1
),
fact AS (SELECT DISTINCT
        l.ts AS unix_ts,
        l.sessionid AS session_id,
        a.artist_id,
        s.song_id,
        CAST(nullif(trim(l.userid), '') AS INTEGER) AS user_id,
        l.level,
        l.location AS user_location,
        l.useragent AS user_agent,
        substr(l.auth, 1, 25) AS user_logged,
        make_timestamp((l.ts // 1000) * 1000000) AS creation_timestamp
    FROM listens l
    LEFT JOIN best_artist a ON l.artist = a.artist_name
    LEFT JOIN best_song s ON trim(l.song) = s.song_title
    WHERE l.page = 'NextSong')
SELECT f.artist_id, min(creation_timestamp) AS first_play, max(creation_timestamp) AS last_play, count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM fact f WHERE f.artist_id IN (SELECT artist_id FROM artists) GROUP BY f.artist_id

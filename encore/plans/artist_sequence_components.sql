WITH RECURSIVE dated AS (
    SELECT DISTINCT *, CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) AS DATE) AS batch_date
    FROM listens WHERE page = 'NextSong'
),
latest AS (
    SELECT ts, sessionid, max(batch_date) AS m FROM dated
    WHERE ts IS NOT NULL AND sessionid IS NOT NULL GROUP BY ts, sessionid
),
clean AS (
    SELECT d.* FROM dated d LEFT JOIN latest l ON d.ts = l.ts AND d.sessionid = l.sessionid
    WHERE (d.ts IS NULL OR d.sessionid IS NULL OR d.batch_date = l.m)
),
plays AS (
    SELECT CAST(nullif(trim(userid), '') AS INTEGER) AS user_id, sessionid, ts, iteminsession, trim(artist) AS artist
    FROM clean WHERE artist IS NOT NULL AND ts IS NOT NULL AND sessionid IS NOT NULL AND nullif(trim(userid), '') IS NOT NULL
),
steps AS (
    SELECT user_id, artist, lead(artist) OVER (PARTITION BY user_id, sessionid ORDER BY ts, iteminsession, artist) AS following FROM plays
),
links AS (
    SELECT least(artist, following) AS a, greatest(artist, following) AS b FROM steps
    WHERE artist <> following GROUP BY ALL HAVING count(DISTINCT user_id) >= 3
),
reached AS (
    SELECT DISTINCT artist, artist AS other FROM plays
    UNION
    SELECT r.artist, CASE WHEN l.a = r.other THEN l.b ELSE l.a END FROM reached r JOIN links l ON r.other IN (l.a, l.b)
)
SELECT artist, min(other) AS component, count(*) AS component_size FROM reached GROUP BY artist

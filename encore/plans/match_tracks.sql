WITH dated AS (
    SELECT DISTINCT *, CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) AS DATE) AS batch_date
    FROM listens
),
latest AS (
    SELECT ts, sessionid, max(batch_date) AS m FROM dated
    WHERE page = 'NextSong' AND ts IS NOT NULL AND sessionid IS NOT NULL GROUP BY ts, sessionid
),
clean AS (
    SELECT d.* FROM dated d LEFT JOIN latest l ON d.ts = l.ts AND d.sessionid = l.sessionid
    WHERE d.page = 'NextSong' AND (d.ts IS NULL OR d.sessionid IS NULL OR d.batch_date = l.m)
),
tracks AS (
    SELECT artist, song, length, count(*) AS plays FROM clean WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL
)
SELECT t.artist, t.song, t.length, c.song_id, c.artist_id, abs(CAST(trim(c.duration) AS DOUBLE) - t.length) AS gap_seconds, t.plays
FROM tracks t LEFT JOIN song_catalog c ON lower(trim(c.title)) = lower(trim(t.song)) AND lower(trim(c.artist_name)) = lower(trim(t.artist))
QUALIFY row_number() OVER (PARTITION BY t.artist, t.song, t.length ORDER BY gap_seconds NULLS LAST, c.song_id NULLS LAST, c.artist_id NULLS LAST) = 1

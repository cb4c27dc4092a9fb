WITH dated AS (
    SELECT DISTINCT *, CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) AS DATE) AS batch_date
    FROM listens 
),
latest AS (
    SELECT ts, sessionid, max(batch_date) AS m FROM dated
    WHERE ts IS NOT NULL AND sessionid IS NOT NULL GROUP BY ts, sessionid
),
clean AS (
    SELECT d.*, CAST(nullif(trim(d.userid), '') AS INTEGER) AS uid,
           CAST(make_timestamp((d.ts // 1000) * 1000000) AS DATE) AS play_date,
           CAST(hour(make_timestamp((d.ts // 1000) * 1000000)) AS INTEGER) AS hour
    FROM dated d LEFT JOIN latest l ON d.ts = l.ts AND d.sessionid = l.sessionid
    WHERE d.ts IS NULL OR d.sessionid IS NULL OR d.batch_date = l.m
)
SELECT uid AS user_id, count(*) FILTER (WHERE page = 'Roll Advert') AS adverts, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       CAST(count(*) FILTER (WHERE page = 'Roll Advert') AS DOUBLE) / count(*) FILTER (WHERE page = 'NextSong') AS adverts_per_play
FROM clean WHERE level = 'free' AND uid IS NOT NULL GROUP BY uid HAVING count(*) FILTER (WHERE page = 'NextSong') > 0

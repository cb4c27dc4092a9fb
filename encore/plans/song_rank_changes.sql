WITH dated AS (
    SELECT DISTINCT *, CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) AS DATE) AS batch_date
    FROM listens WHERE page = 'NextSong'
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
),
c AS (SELECT play_date, trim(song) AS song, count(*) AS plays FROM clean WHERE ts IS NOT NULL AND song IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY play_date ORDER BY plays DESC) AS INTEGER) AS rank FROM c)
SELECT r.play_date, r.song, r.plays, r.rank, p.rank AS prev_rank
FROM r LEFT JOIN r p ON p.song = r.song AND p.play_date = r.play_date - INTERVAL 1 DAY

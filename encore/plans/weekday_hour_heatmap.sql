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
p AS (SELECT dayname(play_date) AS day_name, hour, play_date FROM clean WHERE ts IS NOT NULL),
d AS (SELECT day_name, count(DISTINCT play_date) AS days FROM p GROUP BY day_name)
SELECT p.day_name, p.hour, count(*) AS plays, any_value(d.days) AS days, CAST(count(*) AS DOUBLE) / any_value(d.days) AS avg_plays
FROM p JOIN d USING (day_name) GROUP BY p.day_name, p.hour

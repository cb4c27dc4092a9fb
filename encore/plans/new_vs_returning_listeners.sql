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
d AS (SELECT DISTINCT uid, play_date FROM clean WHERE ts IS NOT NULL AND uid IS NOT NULL),
f AS (SELECT uid, min(play_date) AS first_day FROM d GROUP BY uid)
SELECT play_date, count(*) AS listeners, count(*) FILTER (WHERE play_date = first_day) AS new_listeners,
       count(*) - count(*) FILTER (WHERE play_date = first_day) AS returning
FROM d JOIN f USING (uid) GROUP BY play_date

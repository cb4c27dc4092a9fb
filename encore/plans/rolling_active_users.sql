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
),
a AS (SELECT DISTINCT uid, play_date FROM clean WHERE auth = 'Logged In' AND nullif(trim(userid), '') IS NOT NULL AND ts IS NOT NULL AND uid IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(play_date), max(play_date), INTERVAL 1 DAY)) AS DATE) AS d FROM a)
SELECT cal.d AS activity_date, count(DISTINCT a.uid) AS users7
FROM cal LEFT JOIN a ON a.play_date BETWEEN cal.d - INTERVAL 6 DAY AND cal.d GROUP BY cal.d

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
e AS (SELECT * FROM clean WHERE ts IS NOT NULL AND uid IS NOT NULL AND page IN ('Upgrade', 'Submit Upgrade')),
conv AS (SELECT DISTINCT u.play_date, u.uid FROM e u JOIN e s ON u.uid = s.uid AND u.sessionid = s.sessionid
         AND u.play_date = s.play_date AND s.ts >= u.ts WHERE u.page = 'Upgrade' AND s.page = 'Submit Upgrade')
SELECT e.play_date AS activity_date, count(DISTINCT uid) FILTER (WHERE page = 'Upgrade') AS viewed,
       count(DISTINCT uid) FILTER (WHERE page = 'Submit Upgrade') AS submitted,
       (SELECT count(*) FROM conv WHERE conv.play_date = e.play_date) AS converted
FROM e GROUP BY e.play_date

-- Exact numbers, which the estimates must come near.
WITH dated AS (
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
    SELECT DISTINCT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS play_date, CAST(nullif(trim(userid), '') AS INTEGER) AS user_id FROM clean WHERE ts IS NOT NULL AND nullif(trim(userid), '') IS NOT NULL
),
days AS (SELECT DISTINCT play_date FROM plays)
SELECT f.play_date AS first_day, l.play_date AS last_day, count(DISTINCT user_id) AS listeners
FROM days f JOIN days l ON f.play_date <= l.play_date JOIN plays p ON p.play_date BETWEEN f.play_date AND l.play_date GROUP BY ALL

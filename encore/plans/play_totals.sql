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
    SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS play_date, location, level, CAST(nullif(trim(userid), '') AS INTEGER) AS user_id, length FROM clean
)
SELECT play_date, location, level, grouping(play_date) = 0 AS by_date, grouping(location) = 0 AS by_location, grouping(level) = 0 AS by_level,
       count(*) AS plays, count(DISTINCT user_id) AS listeners, coalesce(sum(length), 0) AS listen_seconds
FROM plays GROUP BY CUBE (play_date, location, level) HAVING count(*) > 0

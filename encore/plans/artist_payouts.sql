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
per_user AS (
    SELECT strftime(make_timestamp((ts // 1000) * 1000000), '%Y-%m') AS month, trim(artist) AS artist, CAST(nullif(trim(userid), '') AS INTEGER) AS user_id, count(*) AS plays
    FROM clean WHERE level = 'paid' AND ts IS NOT NULL AND artist IS NOT NULL AND nullif(trim(userid), '') IS NOT NULL GROUP BY ALL
),
fees AS (
    SELECT month, user_id, sum(plays) AS plays FROM per_user GROUP BY ALL
)
SELECT month, artist, CAST(sum(p.plays) AS BIGINT) AS plays, count(DISTINCT user_id) AS listeners, sum(p.plays / f.plays) AS payout
FROM per_user p JOIN fees f USING (month, user_id) GROUP BY month, artist

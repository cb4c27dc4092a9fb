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
c AS (SELECT uid, min(ts) AS cts FROM clean WHERE page = 'Cancellation Confirmation' AND uid IS NOT NULL AND ts IS NOT NULL GROUP BY uid),
b AS (SELECT e.*, row_number() OVER (PARTITION BY e.uid ORDER BY e.ts DESC, (e.level = 'paid') DESC, e.level DESC) AS rn
      FROM clean e JOIN c ON e.uid = c.uid WHERE e.ts < c.cts)
SELECT c.uid AS user_id, make_timestamp((c.cts // 1000) * 1000000) AS churned_at,
       (SELECT count(*) FROM b WHERE b.uid = c.uid AND b.page = 'NextSong') AS plays_before,
       (SELECT level FROM b WHERE b.uid = c.uid AND rn = 1) AS last_level
FROM c

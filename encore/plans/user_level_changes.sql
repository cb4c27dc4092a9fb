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
s AS (SELECT uid, ts, level, lag(level) OVER (PARTITION BY uid ORDER BY ts, level) AS prev,
             row_number() OVER (PARTITION BY uid ORDER BY ts, level) AS i,
             row_number() OVER (PARTITION BY uid ORDER BY ts DESC, level DESC) AS j
      FROM clean WHERE auth = 'Logged In' AND nullif(trim(userid), '') IS NOT NULL AND uid IS NOT NULL AND ts IS NOT NULL AND level IN ('free', 'paid'))
SELECT uid AS user_id, count(*) FILTER (WHERE prev = 'free' AND level = 'paid') AS upgrades,
       count(*) FILTER (WHERE prev = 'paid' AND level = 'free') AS downgrades,
       max(level) FILTER (WHERE i = 1) AS first_level, max(level) FILTER (WHERE j = 1) AS last_level
FROM s GROUP BY uid

WITH dated AS (
    SELECT DISTINCT *, CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) AS DATE) AS batch_date
    FROM listens
),
latest AS (
    SELECT ts, sessionid, max(batch_date) AS m FROM dated
    WHERE ts IS NOT NULL AND sessionid IS NOT NULL GROUP BY ts, sessionid
),
clean AS (
    SELECT d.* FROM dated d LEFT JOIN latest l ON d.ts = l.ts AND d.sessionid = l.sessionid
    WHERE (d.ts IS NULL OR d.sessionid IS NULL OR d.batch_date = l.m)
),
states AS (
    SELECT CAST(nullif(trim(userid), '') AS INTEGER) AS user_id, ts, firstname, lastname, gender, level
    FROM clean WHERE auth = 'Logged In' AND nullif(trim(userid), '') IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY firstname NULLS LAST, lastname NULLS LAST, gender NULLS LAST, level NULLS LAST) = 1
),
marked AS (
    SELECT *, lag(ts) OVER w IS NULL
           OR firstname IS DISTINCT FROM lag(firstname) OVER w OR lastname IS DISTINCT FROM lag(lastname) OVER w
           OR gender IS DISTINCT FROM lag(gender) OVER w OR level IS DISTINCT FROM lag(level) OVER w AS opens
    FROM states WINDOW w AS (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, firstname AS first_name, lastname AS last_name, gender, level, ts AS from_ts,
       lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS to_ts
FROM marked WHERE opens

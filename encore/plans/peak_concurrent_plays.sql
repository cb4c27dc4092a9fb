WITH dated AS (
    SELECT DISTINCT *, CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) AS DATE) AS batch_date
    FROM listens
),
latest AS (
    SELECT ts, sessionid, max(batch_date) AS m FROM dated
    WHERE page = 'NextSong' AND ts IS NOT NULL AND sessionid IS NOT NULL GROUP BY ts, sessionid
),
clean AS (
    SELECT d.* FROM dated d LEFT JOIN latest l ON d.ts = l.ts AND d.sessionid = l.sessionid
    WHERE d.page = 'NextSong' AND (d.ts IS NULL OR d.sessionid IS NULL OR d.batch_date = l.m)
),
spans AS (
    SELECT ts AS opens, ts + CAST(floor(length) AS BIGINT) * 1000 AS closes FROM clean WHERE ts IS NOT NULL AND length >= 1
),
cut AS (
    SELECT day, greatest(opens, day * 86400000) AS opens, least(closes, (day + 1) * 86400000) AS closes
    FROM (SELECT *, unnest(range(opens // 86400000, (closes - 1) // 86400000 + 1)) AS day FROM spans)
),
steps AS (
    SELECT day, moment, sum(step) AS step
    FROM (SELECT day, opens AS moment, 1 AS step FROM cut UNION ALL SELECT day, closes, -1 FROM cut) GROUP BY day, moment
),
running AS (SELECT day, moment, sum(step) OVER (PARTITION BY day ORDER BY moment) AS playing FROM steps)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS day, CAST(playing AS BIGINT) AS peak, moment AS peak_ts
FROM running QUALIFY row_number() OVER (PARTITION BY day ORDER BY playing DESC, moment) = 1

WITH d AS (
    SELECT source_file, CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) AS DATE) AS batch_date, ts,
           CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS event_date FROM listens)
SELECT source_file, batch_date, count(*) AS n_rows,
       count(*) FILTER (WHERE ts IS NOT NULL AND event_date < batch_date) AS late_rows,
       CAST(coalesce(max(date_diff('day', event_date, batch_date)) FILTER (WHERE ts IS NOT NULL AND event_date < batch_date), 0) AS INTEGER) AS max_days_late,
       count(*) FILTER (WHERE ts IS NULL) AS null_ts_rows
FROM d GROUP BY source_file, batch_date

-- Time dimension: one row per distinct event ts.
SELECT time_id, t AS ts_formatted, CAST(year(t) AS INTEGER) AS year_col, CAST(month(t) AS INTEGER) AS month_col,
       CAST(day(t) AS INTEGER) AS day_col, CAST(hour(t) AS INTEGER) AS hour_col, dayname(t) AS day_name
FROM (SELECT DISTINCT ts AS time_id, make_timestamp((ts // 1000) * 1000000) AS t FROM listens)

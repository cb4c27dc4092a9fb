-- Users after loading the November files one after another.
WITH batched AS (
    SELECT *, CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) AS DATE) AS batch_date
    FROM listens
),
ranged AS (SELECT CAST(nullif(trim(userid), '') AS INTEGER) AS uid, * FROM batched WHERE batch_date BETWEEN DATE '2018-11-01' AND DATE '2018-11-30'),
last_day AS (SELECT uid, max(batch_date) AS batch_date FROM ranged WHERE uid IS NOT NULL GROUP BY uid),
ins AS (
    SELECT uid AS user_id, firstname AS first_name, lastname AS last_name, gender, level FROM (
        SELECT r.*, row_number() OVER (PARTITION BY r.uid ORDER BY r.ts DESC NULLS FIRST, firstname ASC NULLS LAST, lastname ASC NULLS LAST, gender ASC NULLS LAST, level ASC NULLS LAST) AS rn
        FROM ranged r JOIN last_day d ON r.uid = d.uid AND r.batch_date = d.batch_date
        WHERE r.auth = 'Logged In'
    ) WHERE rn = 1
),
after_range AS (
    SELECT CAST(user_id AS INTEGER) AS user_id, first_name, last_name, gender, level FROM known_users k
    WHERE NOT EXISTS (SELECT 1 FROM last_day WHERE last_day.uid = CAST(k.user_id AS INTEGER))
    UNION ALL SELECT * FROM ins
)
SELECT * FROM after_range

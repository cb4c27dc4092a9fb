-- Users after loading all staged activity over the known users.
WITH ids AS (SELECT DISTINCT CAST(nullif(trim(userid), '') AS INTEGER) AS user_id FROM listens),
ins AS (
    SELECT user_id, firstname AS first_name, lastname AS last_name, gender, level FROM (
        SELECT CAST(nullif(trim(userid), '') AS INTEGER) AS user_id, *, row_number() OVER (PARTITION BY CAST(nullif(trim(userid), '') AS INTEGER) ORDER BY ts DESC NULLS FIRST, firstname ASC NULLS LAST, lastname ASC NULLS LAST, gender ASC NULLS LAST, level ASC NULLS LAST) AS rn
        FROM listens WHERE auth = 'Logged In' AND nullif(trim(userid), '') IS NOT NULL
    ) WHERE rn = 1
)
SELECT CAST(user_id AS INTEGER) AS user_id, first_name, last_name, gender, level FROM known_users k
WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.user_id = CAST(k.user_id AS INTEGER))
UNION ALL SELECT * FROM ins

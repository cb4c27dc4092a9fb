WITH f AS (SELECT source_file, count(*) AS n_rows FROM listens GROUP BY source_file),
dd AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM listens) GROUP BY source_file),
k AS (SELECT DISTINCT source_file, CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) AS DATE) AS bd, ts, sessionid
      FROM listens WHERE page = 'NextSong' AND ts IS NOT NULL AND sessionid IS NOT NULL),
c AS (SELECT a.source_file, count(*) AS corrected FROM k a
      WHERE EXISTS (SELECT 1 FROM k b WHERE b.ts = a.ts AND b.sessionid = a.sessionid AND b.bd > a.bd) GROUP BY a.source_file)
SELECT f.source_file, f.n_rows, f.n_rows - dd.distinct_rows AS repeats, coalesce(c.corrected, 0) AS corrected
FROM f JOIN dd USING (source_file) LEFT JOIN c USING (source_file)

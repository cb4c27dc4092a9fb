-- Catalog records below 'song_data/A/' per next path segment.
SELECT split_part(substr(file_path, length('song_data/A/') + 1), '/', 1) AS segment,
       count(*) AS records, count(DISTINCT song_id) AS songs
FROM song_catalog WHERE starts_with(file_path, 'song_data/A/') GROUP BY 1

SELECT name AS file_name, min(path) AS path, min(sn) AS sn, count(*) AS n_rows,
    count(DISTINCT path) AS n_paths, count(DISTINCT sn) AS n_serials
FROM audio_files
WHERE name IS NOT NULL
GROUP BY name

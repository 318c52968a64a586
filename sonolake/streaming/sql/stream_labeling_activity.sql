SELECT project_id, label_id, modified::DATE AS labeled_on, count(*) AS n_clips,
    count(*) FILTER (certain) AS n_certain
FROM (SELECT DISTINCT * FROM labeled_clips)
JOIN project_recordings USING (file_name)
WHERE modified IS NOT NULL AND label_id IS NOT NULL
GROUP BY ALL

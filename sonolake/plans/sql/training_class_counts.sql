WITH clips AS (
    SELECT project_id, label_id, file_name, offset_secs, bool_or(certain IS TRUE) AS certain
    FROM labeled_clips
    JOIN project_recordings USING (file_name)
    WHERE isfinite(offset_secs)
    GROUP BY ALL
)
SELECT iteration_id, class_id, count(DISTINCT label_id) AS n_labels,
    count(*) FILTER (certain) AS n_certain, count(*) FILTER (NOT certain) AS n_uncertain
FROM iterations
JOIN (SELECT DISTINCT iteration_id, label_id, class_id FROM classes) USING (iteration_id)
LEFT JOIN clips USING (project_id, label_id)
GROUP BY ALL

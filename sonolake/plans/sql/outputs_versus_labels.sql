WITH clips AS (
    SELECT DISTINCT iteration_id, class_id, file_name, offset_secs
    FROM iterations
    JOIN classes USING (iteration_id)
    JOIN labeled_clips USING (label_id)
    JOIN project_recordings USING (project_id, file_name)
    WHERE status = 'finished' AND certain AND isfinite(offset_secs)
),
judged AS (
    SELECT c.*, bool_or(o.label_id = c.class_id) AS is_found
    FROM clips c
    LEFT JOIN valid_outputs o ON o.iteration_id = c.iteration_id AND o.file_name = c.file_name
        AND o.offset_secs <= c.offset_secs + 2 AND c.offset_secs + 2 < o.offset_secs + o.duration
    GROUP BY ALL
)
SELECT iteration_id, class_id, count(*) AS n_clips, count(*) FILTER (is_found) AS n_found,
    count(*) FILTER (NOT is_found) AS n_confused, count(*) FILTER (is_found IS NULL) AS n_missed,
    n_found / n_clips AS recall
FROM judged
GROUP BY iteration_id, class_id

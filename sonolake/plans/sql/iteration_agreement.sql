WITH pairs AS (
    SELECT model_id, id AS iteration_id,
        lag(id) OVER (PARTITION BY model_id ORDER BY updated, id) AS previous_id
    FROM model_iterations
    WHERE status = 'finished'
    QUALIFY previous_id IS NOT NULL
),
later AS (
    SELECT p.*, label_id, file_name, offset_secs, true AS in_later
    FROM pairs p JOIN detections d ON d.iteration_id = p.iteration_id
),
earlier AS (
    SELECT p.*, label_id, file_name, offset_secs, true AS in_earlier
    FROM pairs p JOIN detections d ON d.iteration_id = p.previous_id
)
SELECT model_id, iteration_id, previous_id, label_id,
    count(*) FILTER (in_later AND in_earlier) AS n_both,
    count(*) FILTER (in_earlier IS NULL) AS n_gained,
    count(*) FILTER (in_later IS NULL) AS n_lost,
    n_both / count(*) AS agreement
FROM later
FULL JOIN earlier USING (model_id, iteration_id, previous_id, label_id, file_name, offset_secs)
GROUP BY model_id, iteration_id, previous_id, label_id

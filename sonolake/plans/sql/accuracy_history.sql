SELECT i.id AS iteration_id, model_id, project_id,
    (row_number() OVER in_time)::INTEGER AS seq,
    accuracy,
    lag(accuracy) OVER in_time AS previous_accuracy,
    max(accuracy) OVER in_time AS best_so_far,
    row_number() OVER (PARTITION BY model_id ORDER BY accuracy DESC, updated, i.id) = 1 AS is_best
FROM model_iterations i
LEFT JOIN ml_models m ON m.id = model_id
WHERE isfinite(accuracy)
WINDOW in_time AS (PARTITION BY model_id ORDER BY updated, i.id)

SELECT id, status AS old_status,
    CASE WHEN NOT requeued THEN status WHEN status = 'training' THEN 'ready_to_train'
        ELSE 'ready_to_run' END AS status,
    if(requeued, checked_at, updated) AS updated,
    requeued
FROM (
    SELECT *, max(updated) OVER () AS checked_at,
        (status IN ('training', 'running') AND updated < checked_at - INTERVAL 24 HOURS) IS TRUE
            AS requeued
    FROM model_iterations
)

SELECT id, model_id, status, updated, if(status = 'ready_to_train', 'train', 'run') AS job
FROM model_iterations
WHERE status IN ('ready_to_train', 'ready_to_run')
ORDER BY updated, id
LIMIT 1

SELECT iteration_id, file_name, path, full_path
FROM iterations
JOIN project_recordings USING (project_id)
WHERE status = 'ready_to_run'

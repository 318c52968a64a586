WITH latest AS (
    SELECT project_id, iteration_id
    FROM iterations
    WHERE status = 'finished'
    QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY updated DESC, iteration_id DESC) = 1
)
SELECT project_id, iteration_id, file_name, full_path,
    EXISTS (FROM stored_files f WHERE f.path = full_path) AS is_stored
FROM latest
JOIN project_recordings USING (project_id)
ANTI JOIN model_outputs USING (iteration_id, file_name)
ANTI JOIN (FROM score_documents WHERE well_formed) USING (iteration_id, file_name)

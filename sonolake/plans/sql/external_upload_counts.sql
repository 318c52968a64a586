SELECT iteration_id, label_id, class_id, (
    SELECT count(*) FROM stored_files
    WHERE regexp_extract(path, '^/training data/uploads/(\d+)/[^/]+\.wav$', 1) = label_id::VARCHAR
) AS n_uploads
FROM classes

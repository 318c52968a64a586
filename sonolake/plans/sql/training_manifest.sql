SELECT iteration_id, path, file_name, offset_secs, label_id,
    coalesce(combine_with_id, 0) AS combine_with_id, class_id,
    format('iterations/{}/Samples/{}/{}-{}-{}.wav', iteration_id, class_id, label_id, file_name,
        CASE
            WHEN NOT isfinite(offset_secs) THEN NULL
            WHEN offset_secs::VARCHAR NOT LIKE '%e%' THEN offset_secs::VARCHAR
            ELSE regexp_replace(
                try_cast(offset_secs::VARCHAR AS DECIMAL(38, 18))::VARCHAR, '(\.\d+?)0*$', '\1')
        END) AS target_file
FROM iterations
JOIN classes USING (iteration_id)
JOIN labeled_clips USING (label_id)
JOIN chains USING (project_id, file_name)
WHERE status = 'ready_to_train' AND certain

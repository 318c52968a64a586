SELECT 'monitoring_stations' AS table_name, 'project_id' AS column_name, count(*) AS n_rows,
    count(*) - count(project_id) AS n_null,
    count(project_id) FILTER (NOT EXISTS (FROM projects t WHERE t.id = project_id)) AS n_dangling
FROM monitoring_stations
UNION ALL
SELECT 'equipment', 'station_id', count(*), count(*) - count(station_id),
    count(station_id) FILTER (NOT EXISTS (FROM monitoring_stations t WHERE t.id = station_id))
FROM equipment
UNION ALL
SELECT 'audio_files', 'sn', count(*), count(*) - count(sn),
    count(sn) FILTER (NOT EXISTS (FROM equipment t WHERE t.serial_number = sn))
FROM audio_files
UNION ALL
SELECT 'labeled_clips', 'file_name', count(*), count(*) - count(file_name),
    count(file_name) FILTER (NOT EXISTS (FROM audio_files t WHERE t.name = file_name))
FROM labeled_clips
UNION ALL
SELECT 'labeled_clips', 'label_id', count(*), count(*) - count(label_id),
    count(label_id) FILTER (NOT EXISTS (FROM sound_labels t WHERE t.id = label_id))
FROM labeled_clips
UNION ALL
SELECT 'labeled_clips', 'sub_label_id', count(*), count(*) - count(sub_label_id),
    count(sub_label_id) FILTER (NOT EXISTS (FROM sound_labels t WHERE t.id = sub_label_id))
FROM labeled_clips
UNION ALL
SELECT 'labeled_clips', 'user_id', count(*), count(*) - count(user_id),
    count(user_id) FILTER (NOT EXISTS (FROM annotators t WHERE t.id = user_id))
FROM labeled_clips
UNION ALL
SELECT 'ml_models', 'project_id', count(*), count(*) - count(project_id),
    count(project_id) FILTER (NOT EXISTS (FROM projects t WHERE t.id = project_id))
FROM ml_models
UNION ALL
SELECT 'model_iterations', 'model_id', count(*), count(*) - count(model_id),
    count(model_id) FILTER (NOT EXISTS (FROM ml_models t WHERE t.id = model_id))
FROM model_iterations
UNION ALL
SELECT 'model_labels', 'iteration_id', count(*), count(*) - count(iteration_id),
    count(iteration_id) FILTER (NOT EXISTS (FROM model_iterations t WHERE t.id = iteration_id))
FROM model_labels
UNION ALL
SELECT 'model_labels', 'label_id', count(*), count(*) - count(label_id),
    count(label_id) FILTER (NOT EXISTS (FROM sound_labels t WHERE t.id = label_id))
FROM model_labels
UNION ALL
SELECT 'model_labels', 'combine_with_id', count(*), count(*) - count(nullif(combine_with_id, 0)),
    count(nullif(combine_with_id, 0))
        FILTER (NOT EXISTS (FROM sound_labels t WHERE t.id = combine_with_id))
FROM model_labels

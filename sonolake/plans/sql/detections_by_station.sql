SELECT iteration_id, station_id, label_id, l.name AS label_name, count(*) AS n_detections,
    count(DISTINCT file_name) AS n_recordings, sum(duration) AS detected_secs,
    avg(probability::DOUBLE) AS mean_probability
FROM detections
JOIN iterations USING (iteration_id)
JOIN (SELECT DISTINCT project_id, file_name, station_id FROM chains) USING (project_id, file_name)
LEFT JOIN sound_labels l ON l.id = label_id
GROUP BY ALL

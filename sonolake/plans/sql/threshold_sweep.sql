SELECT iteration_id, label_id, pct::INTEGER AS threshold_pct,
    count(*) FILTER (probability::DOUBLE >= pct / 100) AS n_detections,
    count(DISTINCT file_name) FILTER (probability::DOUBLE >= pct / 100) AS n_recordings
FROM (SELECT *, unnest(range(50, 100, 5)) AS pct FROM detections)
GROUP BY iteration_id, label_id, pct

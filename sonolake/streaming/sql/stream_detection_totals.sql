SELECT iteration_id, label_id, sum(n_copies)::BIGINT AS n_rows, count(*) AS n_detections,
    max(probability) AS max_probability
FROM detections
GROUP BY ALL

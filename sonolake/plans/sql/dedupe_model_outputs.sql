SELECT iteration_id, file_name, offset_secs, duration, label_id, probability, n_copies
FROM detections

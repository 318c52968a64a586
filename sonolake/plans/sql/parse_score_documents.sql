SELECT iteration_id, file_name, offset_secs, label_id, probability
FROM document_scores

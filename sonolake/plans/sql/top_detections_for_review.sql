SELECT iteration_id, label_id,
    row_number() OVER (
        PARTITION BY iteration_id, label_id ORDER BY probability DESC, file_name, offset_secs
    )::INTEGER AS review_rank,
    file_name, offset_secs, probability
FROM detections d
WHERE NOT EXISTS (
    FROM labeled_clips c
    WHERE c.file_name = d.file_name AND isfinite(c.offset_secs)
        AND c.offset_secs < d.offset_secs + d.duration AND d.offset_secs < c.offset_secs + 4
)
QUALIFY review_rank <= 20

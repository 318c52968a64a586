WITH marked AS (
    SELECT *, (offset_secs <= max(offset_secs + duration) OVER earlier) IS NOT TRUE AS opens
    FROM detections
    WINDOW earlier AS (
        PARTITION BY iteration_id, file_name, label_id ORDER BY offset_secs
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
numbered AS (
    SELECT *,
        count_if(opens) OVER (PARTITION BY iteration_id, file_name, label_id ORDER BY offset_secs)
            AS event_no
    FROM marked
)
SELECT iteration_id, file_name, label_id, min(offset_secs) AS start_secs,
    max(offset_secs + duration) AS end_secs, count(*) AS n_windows,
    max(probability) AS peak_probability
FROM numbered
GROUP BY iteration_id, file_name, label_id, event_no

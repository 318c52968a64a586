WITH listed AS (
    SELECT DISTINCT iteration_id, file_name, offset_secs, should_be_id, came_out_id
    FROM mistake_lines
    WHERE is_newest
        AND offset_secs IS NOT NULL AND should_be_id IS NOT NULL AND came_out_id IS NOT NULL
),
recurring AS (
    SELECT file_name, offset_secs, should_be_id, count(DISTINCT iteration_id) AS n_iterations,
        first(came_out_id ORDER BY votes DESC, came_out_id) AS usual_came_out_id
    FROM (
        SELECT *,
            count(*) OVER (PARTITION BY file_name, offset_secs, should_be_id, came_out_id) AS votes
        FROM listed
    )
    GROUP BY ALL
    HAVING n_iterations >= 2
)
SELECT r.*, count(DISTINCT user_id) AS n_annotators, max(modified) AS last_modified
FROM recurring r
LEFT JOIN labeled_clips USING (file_name, offset_secs)
GROUP BY ALL

WITH judged AS (
    SELECT s.iteration_id, s.label_id AS class_id, max(s.probability) AS probability,
        bool_or(k.class_id = s.label_id) AS is_positive
    FROM document_scores s
    JOIN labeled_clips c ON c.file_name = s.file_name AND c.certain
        AND s.offset_secs <= c.offset_secs + 2 AND c.offset_secs + 2 < s.offset_secs + 4
    JOIN classes k ON k.iteration_id = s.iteration_id AND k.label_id = c.label_id
    GROUP BY s.iteration_id, s.file_name, s.offset_secs, s.label_id
),
candidates AS (
    SELECT iteration_id, class_id, threshold,
        count(*) FILTER (is_positive) AS n_positive,
        count(*) FILTER (NOT is_positive) AS n_negative,
        count(*) FILTER (probability >= threshold) AS kept,
        count(*) FILTER (probability >= threshold AND is_positive) AS hits
    FROM (SELECT DISTINCT iteration_id, class_id, probability AS threshold FROM judged)
    JOIN judged USING (iteration_id, class_id)
    GROUP BY ALL
)
SELECT iteration_id, class_id, n_positive, n_negative, threshold, hits / kept AS best_precision,
    hits / n_positive AS best_recall, 2 * hits / (kept + n_positive) AS best_f1
FROM candidates
WHERE n_positive > 0
QUALIFY row_number() OVER (PARTITION BY iteration_id, class_id ORDER BY best_f1 DESC, threshold DESC) = 1

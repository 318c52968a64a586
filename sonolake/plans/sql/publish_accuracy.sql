SELECT i.* REPLACE (coalesce(r.accuracy, i.accuracy) AS accuracy),
    r.accuracy IS NOT NULL AS published
FROM model_iterations i
LEFT JOIN report_totals r ON r.iteration_id = i.id AND r.is_newest

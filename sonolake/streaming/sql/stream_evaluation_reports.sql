SELECT iteration_id, count(*) OVER (PARTITION BY iteration_id) AS n_reports, report_path, modified,
    n_listed AS n_errors, accuracy
FROM report_totals
QUALIFY is_newest

SELECT report_path, iteration_id, mistakes, total, accuracy, n_listed,
    mistakes - n_listed AS n_unlisted
FROM report_totals

SELECT iteration_id, should_be_id, came_out_id, s.name AS should_be_name, c.name AS came_out_name,
    count(*) AS n_errors,
    count(*) / sum(count(*)) OVER (PARTITION BY iteration_id, should_be_id) AS share
FROM mistake_lines
LEFT JOIN sound_labels s ON s.id = should_be_id
LEFT JOIN sound_labels c ON c.id = came_out_id
WHERE is_newest AND should_be_id IS NOT NULL AND came_out_id IS NOT NULL
GROUP BY iteration_id, should_be_id, came_out_id, s.name, c.name

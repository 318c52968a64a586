SELECT DISTINCT c.iteration_id, c.label_id, c.class_id, l.name AS class_name,
    EXISTS (
        FROM classes o
        WHERE o.iteration_id = c.iteration_id AND o.label_id = c.label_id
            AND o.class_id <> c.class_id
    ) AS is_split,
    c.class_id <> c.label_id AND EXISTS (
        FROM classes o
        WHERE o.iteration_id = c.iteration_id AND o.label_id = c.class_id
            AND o.class_id <> o.label_id
    ) AS is_chained
FROM classes c
LEFT JOIN sound_labels l ON l.id = c.class_id

SELECT r.path, c.file_name, c.offset_secs, l.name AS label, s.name AS sub_label,
    c.certain, c.notes, c.modified, u.name AS user_name
FROM chains r
JOIN labeled_clips c USING (file_name)
JOIN annotators u ON u.id = c.user_id
JOIN sound_labels l ON l.id = c.label_id
LEFT JOIN sound_labels s ON s.id = c.sub_label_id
WHERE r.project_name = 'Orvane''s Deep'

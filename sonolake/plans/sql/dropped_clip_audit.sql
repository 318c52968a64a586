SELECT file_name, offset_secs, label_id, user_id, modified,
    CASE
        WHEN NOT EXISTS (FROM audio_files a WHERE a.name = c.file_name) THEN 'no_recording'
        WHEN NOT EXISTS (FROM sound_labels l WHERE l.id = c.label_id) THEN 'no_label'
        WHEN NOT EXISTS (FROM annotators u WHERE u.id = c.user_id) THEN 'no_annotator'
        WHEN NOT EXISTS (
            FROM audio_files a JOIN equipment e ON e.serial_number = a.sn
            WHERE a.name = c.file_name
        ) THEN 'no_equipment'
        WHEN NOT EXISTS (
            FROM audio_files a JOIN equipment e ON e.serial_number = a.sn
            JOIN monitoring_stations s ON s.id = e.station_id
            WHERE a.name = c.file_name
        ) THEN 'no_station'
        WHEN NOT EXISTS (FROM chains r WHERE r.file_name = c.file_name) THEN 'no_project'
    END AS reason
FROM labeled_clips c
WHERE reason IS NOT NULL

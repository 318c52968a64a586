WITH timed AS (
    SELECT *, regexp_extract(file_name, '_(\d{8}_\d{6})\.(?i:wav)$', 1) AS stamp,
        try_strptime(stamp, '%Y%m%d_%H%M%S') AS started,
        floor((epoch(started) + offset_secs) / 86400) AS day
    FROM detections
)
SELECT iteration_id, label_id, DATE '1970-01-01' + day::INTEGER AS heard_on,
    count(*) AS n_detections, count(DISTINCT file_name) AS n_recordings
FROM timed
WHERE year(started) >= 1
    AND day BETWEEN DATE '0001-01-01' - DATE '1970-01-01' AND DATE '9999-12-31' - DATE '1970-01-01'
GROUP BY ALL

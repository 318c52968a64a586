WITH catalogued AS (
    SELECT path || '/' || name AS full_path, count(*) AS n
    FROM audio_files
    WHERE full_path IS NOT NULL
    GROUP BY ALL
)
SELECT coalesce(full_path, path) AS full_path,
    CASE WHEN path IS NULL THEN 'missing' WHEN n IS NULL THEN 'unlisted' ELSE 'present' END
        AS state,
    coalesce(n, 0) AS n_catalog_rows, size_bytes
FROM catalogued
FULL JOIN stored_files ON path = full_path
WHERE n IS NOT NULL
    OR path ILIKE '%.wav' AND path NOT LIKE '/training data/%' AND path NOT LIKE '/iterations/%'

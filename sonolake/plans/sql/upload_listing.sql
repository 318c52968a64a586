SELECT path,
    try_cast(regexp_extract(path, '^/training data/uploads/(0|[1-9]\d*)/', 1) AS BIGINT)
        AS label_id,
    string_split(path, '/')[-1] AS file_name,
    regexp_extract(file_name, '(?s)^.+(\.[^.]+)$', 1) AS suffix,
    size_bytes,
    label_id IS NOT NULL AND len(string_split(path, '/')) = 5 AND suffix = '.wav' AS accepted
FROM stored_files
WHERE starts_with(path, '/training data/uploads/')

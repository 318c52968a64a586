-- What several statements have in common. Each of them is run behind these definitions.
WITH
chains AS (
    SELECT p.id AS project_id, p.name AS project_name, s.id AS station_id,
        a.sn, a.path, a.name AS file_name
    FROM audio_files a
    JOIN equipment e ON e.serial_number = a.sn
    JOIN monitoring_stations s ON s.id = e.station_id
    JOIN projects p ON p.id = s.project_id
),
project_recordings AS (
    SELECT project_id, file_name, min(path) AS path, min(path) || '/' || file_name AS full_path
    FROM chains
    WHERE file_name IS NOT NULL
    GROUP BY project_id, file_name
),
iterations AS (
    SELECT i.id AS iteration_id, i.* EXCLUDE (id), p.id AS project_id
    FROM model_iterations i
    LEFT JOIN ml_models m ON m.id = i.model_id
    LEFT JOIN projects p ON p.id = m.project_id
),
classes AS (
    SELECT *, if(combine_with_id <> 0, combine_with_id, label_id) AS class_id
    FROM model_labels
    WHERE iteration_id IS NOT NULL AND label_id IS NOT NULL
),
valid_outputs AS (
    SELECT * FROM model_outputs
    WHERE isfinite(offset_secs) AND isfinite(duration) AND isfinite(probability)
),
detections AS (
    SELECT iteration_id, file_name, offset_secs, max(duration) AS duration, label_id,
        max(probability) AS probability, count(*) AS n_copies
    FROM valid_outputs
    GROUP BY ALL
),
iteration_files AS (
    SELECT path, modified, decode(content, 'replace') AS text,
        try_cast(regexp_extract(path, '^/iterations/(0|[1-9]\d*)/', 1) AS BIGINT) AS iteration_id,
        regexp_replace(path, '^/iterations/\d+/', '') AS name
    FROM stored_files
    WHERE iteration_id IS NOT NULL
),
reports AS (
    SELECT path AS report_path, iteration_id, modified, text,
        row_number() OVER (PARTITION BY iteration_id ORDER BY modified DESC, path DESC) = 1
            AS is_newest
    FROM iteration_files
    WHERE regexp_full_match(name, 'eval(-\d+)?\.txt')
),
mistake_lines AS (
    SELECT report_path, line_no, iteration_id, is_newest, found.name AS file_name,
        nullif(try_cast(found.secs AS DOUBLE), 'inf') AS offset_secs,
        try_cast(found.truth AS BIGINT) AS should_be_id,
        try_cast(found.outcome AS BIGINT) AS came_out_id
    FROM (
        SELECT * EXCLUDE (text, lines), generate_subscripts(lines, 1) AS line_no, regexp_extract(
            unnest(lines),
            '/\d*-(.*\.wav)-(\d*\.\d*)\.wav\.npz *: should be (\d*) but came out as (\d*)',
            ['name', 'secs', 'truth', 'outcome']
        ) AS found
        FROM (SELECT *, regexp_split_to_array(text, '\r\n|\r|\n') AS lines FROM reports)
    )
    WHERE found.name <> ''
),
report_totals AS (
    SELECT report_path, iteration_id, modified, is_newest,
        regexp_extract(text, 'Found (\d*) total mistakes out of (\d*)', ['wrong', 'seen']) AS found,
        try_cast(found['wrong'] AS BIGINT) AS mistakes,
        try_cast(found['seen'] AS BIGINT) AS total,
        printf('%.2f', 100 - mistakes / nullif(total, 0) * 100)::DOUBLE AS accuracy,
        (SELECT count(*) FROM mistake_lines m WHERE m.report_path = r.report_path) AS n_listed
    FROM reports r
),
score_documents AS (
    SELECT iteration_id, name[8:-6] AS file_name,
        if(json_valid(text), text, 'null')::JSON AS parsed,
        json_type(parsed) = 'ARRAY'
            AND list_has_all(['OBJECT'], json_type(parsed, '$[*]')) AS well_formed
    FROM iteration_files
    WHERE regexp_full_match(name, '(?s)scores/.+\.json')
),
document_blocks AS (
    SELECT iteration_id, file_name, unnest(blocks) AS block,
        generate_subscripts(blocks, 1) AS block_no
    FROM (SELECT *, json_extract(parsed, '$[*]') AS blocks FROM score_documents WHERE well_formed)
),
document_entries AS (
    SELECT iteration_id, file_name, block_no,
        try_cast(block ->> 'offset' AS DOUBLE) AS offset_secs,
        try_cast(entry ->> 'label_id' AS BIGINT) AS label_id,
        try_cast(entry ->> 'probability' AS DOUBLE) AS probability,
        (json_type(entry, 'label_id') IN ('BIGINT', 'UBIGINT') AND label_id IS NOT NULL
            AND json_type(entry, 'probability') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND json_type(block, 'offset') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND isfinite(probability) AND isfinite(offset_secs)) IS TRUE AS is_score
    FROM (SELECT *, unnest(json_extract(block, '$.scores[*]')) AS entry FROM document_blocks)
),
document_scores AS (
    SELECT iteration_id, file_name, offset_secs, label_id, probability::FLOAT AS probability
    FROM document_entries
    WHERE is_score
),
document_outputs AS (
    SELECT iteration_id, file_name, offset_secs, 4::DOUBLE AS duration, label_id, probability
    FROM document_scores
    WHERE probability >= 0.5
)

WITH parsed AS (
    SELECT iteration_id, if(json_valid(text), text, 'null')::JSON AS model
    FROM iteration_files
    WHERE name = 'weights.json'
),
models AS (
    SELECT iteration_id,
        try_cast(json_extract(model, 'classes') AS BIGINT[]) AS labels,
        try_cast(json_extract(model, 'bias') AS DOUBLE[]) AS biases,
        try_cast(json_extract(model, 'weights') AS DOUBLE[][]) AS weights,
        json_type(model, '$.classes[*]') AS label_types,
        json_type(model, '$.bias[*]') || json_type(model, '$.weights[*][*]') AS number_types
    FROM parsed
),
entries AS (
    SELECT *,
        (len(labels) > 0 AND list_unique(labels) = len(labels)
            AND len(biases) = len(labels) AND len(weights) = len(labels)
            AND list_has_all(['BIGINT', 'UBIGINT'], label_types)
            AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], number_types)
            AND list_bool_and([len(w) IS NOT DISTINCT FROM 96 FOR w IN weights])
            AND list_bool_and([isfinite(x) FOR x IN biases || flatten(weights)])) IS TRUE AS usable,
        unnest(if(usable, range(1, len(labels) + 1), [0])) AS place
    FROM models
)
SELECT iteration_id, (place - 1)::INTEGER AS class_ix, usable, labels[place] AS label_id,
    l.name AS label_name, biases[place] AS bias,
    sqrt(list_sum([w * w FOR w IN weights[place]])) AS weight_norm
FROM entries
LEFT JOIN sound_labels l ON l.id = labels[place]

WITH replaced AS (
    SELECT iteration_id
    FROM iterations
    JOIN score_documents USING (iteration_id)
    WHERE status = 'finished' AND well_formed
)
SELECT *, false AS is_new FROM model_outputs ANTI JOIN replaced USING (iteration_id)
UNION ALL
SELECT *, true FROM document_outputs SEMI JOIN replaced USING (iteration_id)

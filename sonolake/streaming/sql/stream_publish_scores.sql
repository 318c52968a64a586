SELECT *, false AS is_new
FROM model_outputs
ANTI JOIN (FROM score_documents WHERE well_formed) USING (iteration_id, file_name)
UNION ALL
SELECT *, true FROM document_outputs

SELECT *, false AS is_new FROM model_outputs
UNION ALL
SELECT *, true FROM document_outputs

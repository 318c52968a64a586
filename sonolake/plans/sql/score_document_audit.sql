WITH blocks AS (
    SELECT iteration_id, file_name, block_no,
        count(*) FILTER (is_score) AS kept, count(*) FILTER (NOT is_score) AS skipped
    FROM document_blocks
    LEFT JOIN document_entries USING (iteration_id, file_name, block_no)
    GROUP BY ALL
)
SELECT iteration_id, file_name,
    CASE WHEN NOT well_formed THEN 'malformed' WHEN count(block_no) = 0 THEN 'empty' ELSE 'ok' END
        AS state,
    count(block_no) AS n_blocks,
    coalesce(sum(kept), 0)::BIGINT AS n_scores,
    coalesce(sum(skipped), 0)::BIGINT AS n_skipped,
    count(*) FILTER (kept = 0) AS n_unscored_blocks
FROM score_documents
LEFT JOIN blocks USING (iteration_id, file_name)
GROUP BY iteration_id, file_name, well_formed

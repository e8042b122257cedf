-- Shared step: every batch row once, with its label where known, and the latest score of each (DuckDB dialect).
WITH
arrived AS (
    SELECT DISTINCT ON (row_id) *,
           CASE WHEN Churn IS NULL THEN NULL WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') = 'Yes' THEN 1 ELSE 0 END AS label
    FROM batch_rows),
latest AS (
    SELECT row_id, predicted, churn_score FROM model_scores
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY scored_at DESC, model_version DESC) = 1),
scored AS (SELECT * FROM arrived JOIN latest USING (row_id))

-- Shared step: distinct labeled batch rows with their latest score (DuckDB dialect).
WITH
labeled AS (
    SELECT DISTINCT row_id, batch_id,
           CASE WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') = 'Yes' THEN 1 ELSE 0 END AS label
    FROM batch_rows WHERE Churn IS NOT NULL),
latest AS (
    SELECT row_id, predicted, churn_score FROM (
        SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY scored_at DESC, model_version DESC) AS k
        FROM model_scores) WHERE k = 1),
scored AS (SELECT l.row_id, l.batch_id, l.label, s.predicted, s.churn_score FROM labeled l JOIN latest s USING (row_id))

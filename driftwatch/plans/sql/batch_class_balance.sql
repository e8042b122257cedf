-- Count and share of each known churn class in every batch.
SELECT batch_id, churn, n, n / sum(n) OVER (PARTITION BY batch_id) AS share FROM (
    SELECT batch_id, CASE WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') = 'Yes' THEN 1 ELSE 0 END AS churn,
           CAST(count(*) AS BIGINT) AS n
    FROM batch_rows WHERE Churn IS NOT NULL GROUP BY 1, 2)

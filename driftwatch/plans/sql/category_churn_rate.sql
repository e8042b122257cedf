-- Crosstab of the raw contract type against churn; each category's shares sum to one.
SELECT category, churn, n, n / sum(n) OVER (PARTITION BY category) AS share FROM (
    SELECT Contract AS category,
           CASE WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') = 'Yes' THEN 1 ELSE 0 END AS churn,
           CAST(count(*) AS BIGINT) AS n
    FROM churn_records GROUP BY 1, 2)

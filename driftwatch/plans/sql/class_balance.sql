-- Count and share of each churn class in the baseline.
SELECT churn, n, n / sum(n) OVER () AS share FROM (
    SELECT CASE WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') = 'Yes' THEN 1 ELSE 0 END AS churn,
           CAST(count(*) AS BIGINT) AS n
    FROM churn_records GROUP BY 1)

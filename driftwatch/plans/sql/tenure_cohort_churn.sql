-- Churn rate per tenure cohort; a missing tenure falls in the last cohort.
SELECT CASE WHEN tenure <= 12 THEN '0-1 Year' WHEN tenure <= 24 THEN '1-2 Years'
            WHEN tenure <= 48 THEN '2-4 Years' ELSE '4+ Years' END AS cohort,
       CAST(count(*) AS BIGINT) AS n,
       avg(CASE WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') = 'Yes' THEN 1 ELSE 0 END) AS churn_rate
FROM churn_records GROUP BY 1

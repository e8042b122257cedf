-- Every raw churn label value with its encoding, whether it maps cleanly, and its count.
SELECT Churn AS raw_value,
       CASE WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') = 'Yes' THEN 1 ELSE 0 END AS label,
       coalesce(regexp_replace(Churn, '^\s+|\s+$', '', 'g') IN ('Yes', 'No'), false) AS mapped,
       CAST(count(*) AS BIGINT) AS n
FROM churn_records GROUP BY Churn

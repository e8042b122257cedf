-- How raw total-charge texts coerce: rows and value sum per outcome.
SELECT outcome, CAST(count(*) AS BIGINT) AS n, sum(CASE WHEN outcome = 'number' THEN v ELSE 0.0 END) AS value_sum
FROM (
    SELECT TRY_CAST(t AS DOUBLE) AS v,
           CASE WHEN TotalCharges IS NULL THEN 'null'
                WHEN t = '' THEN 'blank'
                WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(t AS DOUBLE)) THEN 'number'
                ELSE 'junk' END AS outcome
    FROM (SELECT TotalCharges, regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS t FROM churn_records))
GROUP BY outcome

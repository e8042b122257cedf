-- Errors by one attribute's value and by two attributes' values; unpivoted rows of one row_id are paired.
, judged AS (
    SELECT row_id, CAST(predicted <> label AS INTEGER) AS wrong, gender, Partner, Dependents, PhoneService, MultipleLines,
           InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies,
           Contract, PaperlessBilling, PaymentMethod,
           CASE WHEN tenure <= 12 THEN '0-1 Year' WHEN tenure <= 24 THEN '1-2 Years'
                WHEN tenure <= 48 THEN '2-4 Years' ELSE '4+ Years' END AS tenure_cohort
    FROM scored WHERE label IS NOT NULL),
cells AS (SELECT * FROM judged UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_id, wrong))))),
segments AS (
    SELECT name AS column_a, value AS value_a, NULL AS column_b, NULL AS value_b, wrong FROM cells
    UNION ALL
    SELECT a.name, a.value, b.name, b.value, a.wrong FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.name < b.name)
SELECT column_a, value_a, column_b, value_b, CAST(count(*) AS BIGINT) AS n, CAST(sum(wrong) AS BIGINT) AS n_errors,
       avg(wrong) AS error_rate, avg(wrong) / nullif((SELECT avg(wrong) FROM judged), 0) AS lift
FROM segments GROUP BY ALL

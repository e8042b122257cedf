-- Texts that the baseline never holds in their column, and total charges that are no numbers.
WITH arrived AS (SELECT DISTINCT ON (row_id) * FROM batch_rows),
cells AS (
  UNPIVOT (SELECT row_id, batch_id, gender, Partner, Dependents, PhoneService, MultipleLines, InternetService, OnlineSecurity,
                  OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling,
                  PaymentMethod FROM arrived)
  ON COLUMNS(* EXCLUDE (row_id, batch_id)) INTO NAME column_name VALUE value
),
known AS (
  SELECT DISTINCT column_name, value FROM (
    UNPIVOT (SELECT gender, Partner, Dependents, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup,
                    DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod
             FROM churn_records)
    ON * INTO NAME column_name VALUE value)
),
charges AS (SELECT row_id, batch_id, TotalCharges AS value, regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS stripped FROM arrived)
SELECT row_id, batch_id, column_name, value, 'unseen_level' AS reason FROM cells ANTI JOIN known USING (column_name, value)
UNION ALL
SELECT row_id, batch_id, 'TotalCharges', value, 'not_a_number' FROM charges
WHERE stripped <> '' AND NOT coalesce(
  regexp_full_match(stripped, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(stripped AS DOUBLE)), false)

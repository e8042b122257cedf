-- Shared steps of the reference SQL for the correlation jobs (DuckDB dialect): Pearson
-- correlation of every ordered pair of prepared baseline columns, in ``matrix``. Columns
-- are the numeric features, one 0/1 indicator per categorical level but the first
-- (levels sorted by code point), and churn. Each pair uses the rows where both are
-- present; null with fewer than two such rows or a constant side; the diagonal is 1.
WITH
raw AS MATERIALIZED (
    SELECT row_number() OVER () AS rid, * FROM churn_records),
numeric AS (
    SELECT rid,
           CAST(SeniorCitizen AS DOUBLE) AS SeniorCitizen,
           CAST(tenure AS DOUBLE) AS tenure,
           CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges,
           coalesce(CASE WHEN regexp_full_match(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g'),
                                                '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         AND isfinite(TRY_CAST(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS DOUBLE))
                         THEN TRY_CAST(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0)
               AS TotalCharges,
           CASE WHEN regexp_replace(Churn, '^\s+|\s+$', '', 'g') = 'Yes' THEN 1.0 ELSE 0.0 END AS churn
    FROM raw),
numeric_long AS (
    UNPIVOT numeric ON SeniorCitizen, tenure, MonthlyCharges, TotalCharges, churn INTO NAME name VALUE v),
categorical_long AS (
    UNPIVOT (SELECT rid, gender, Partner, Dependents, PhoneService, MultipleLines, InternetService,
                    OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV,
                    StreamingMovies, Contract, PaperlessBilling, PaymentMethod FROM raw)
    ON COLUMNS(* EXCLUDE (rid)) INTO NAME col VALUE val),
levels AS (
    SELECT col, val, row_number() OVER (PARTITION BY col ORDER BY val) - 1 AS position
    FROM (SELECT DISTINCT col, val FROM categorical_long)),
indicator_long AS (
    SELECT r.rid, l.col || '_' || l.val AS name,
           CASE WHEN c.rid IS NULL THEN 0.0 ELSE 1.0 END AS v
    FROM (SELECT rid FROM raw) r
    CROSS JOIN (SELECT * FROM levels WHERE position > 0) l
    LEFT JOIN categorical_long c ON c.rid = r.rid AND c.col = l.col AND c.val = l.val),
long AS (
    SELECT rid, name, v FROM numeric_long
    UNION ALL SELECT rid, name, v FROM indicator_long),
names AS (SELECT DISTINCT name FROM long),
paired AS (
    SELECT a.name AS x, b.name AS y, count(*) AS n, corr(b.v, a.v) AS c,
           min(a.v) < max(a.v) AND min(b.v) < max(b.v) AS varying
    FROM long a JOIN long b ON a.rid = b.rid
    GROUP BY 1, 2),
matrix AS (
    SELECT nx.name AS x, ny.name AS y,
           CASE WHEN p.n >= 2 AND p.varying THEN CASE WHEN nx.name = ny.name THEN 1.0 ELSE p.c END END AS corr
    FROM names nx CROSS JOIN names ny
    LEFT JOIN paired p ON p.x = nx.name AND p.y = ny.name)

-- Shared steps of the reference SQL for the customer drift jobs (DuckDB dialect):
-- prepared numeric features of the baseline and of every batch, the baseline's
-- interpolated quantile edges, and the bin counts of both sides.
WITH
base AS (
    SELECT CAST(SeniorCitizen AS DOUBLE) AS SeniorCitizen,
           CAST(tenure AS DOUBLE) AS tenure,
           CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges,
           coalesce(CASE WHEN regexp_full_match(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g'),
                                                '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         AND isfinite(TRY_CAST(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS DOUBLE))
                         THEN TRY_CAST(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0)
               AS TotalCharges
    FROM churn_records),
batch AS (
    SELECT batch_id,
           CAST(SeniorCitizen AS DOUBLE) AS SeniorCitizen,
           CAST(tenure AS DOUBLE) AS tenure,
           CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS MonthlyCharges,
           coalesce(CASE WHEN regexp_full_match(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g'),
                                                '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         AND isfinite(TRY_CAST(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS DOUBLE))
                         THEN TRY_CAST(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS DOUBLE) END, 0.0)
               AS TotalCharges
    FROM batch_rows),
base_long AS (
    UNPIVOT base ON SeniorCitizen, tenure, MonthlyCharges, TotalCharges INTO NAME feature VALUE x),
batch_long AS (
    UNPIVOT batch ON SeniorCitizen, tenure, MonthlyCharges, TotalCharges INTO NAME feature VALUE x),
batch_totals AS (
    SELECT b.batch_id, f.feature, CAST(coalesce(l.nonnull, 0) AS BIGINT) AS nonnull
    FROM (SELECT DISTINCT batch_id FROM batch_rows) b
    CROSS JOIN (SELECT * FROM (VALUES ('SeniorCitizen'), ('tenure'), ('MonthlyCharges'), ('TotalCharges')) v(feature)) f
    LEFT JOIN (SELECT batch_id, feature, count(*) AS nonnull FROM batch_long GROUP BY ALL) l
      ON l.batch_id = b.batch_id AND l.feature = f.feature),
ranked AS (
    SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) - 1 AS r,
           count(*) OVER (PARTITION BY feature) AS n
    FROM base_long),
targets AS (
    SELECT DISTINCT feature, n, k, ((n - 1) * k) // 10 AS lo, ((n - 1) * k) % 10 AS rem
    FROM ranked CROSS JOIN range(0, 11) t(k)),
edge_values AS (
    SELECT t.feature, t.n, t.k,
           CASE WHEN t.rem = 0 THEN a.x ELSE a.x + (CAST(t.rem AS DOUBLE) / 10.0) * (b.x - a.x) END AS e
    FROM targets t
    JOIN ranked a ON a.feature = t.feature AND a.r = t.lo
    LEFT JOIN ranked b ON b.feature = t.feature AND b.r = t.lo + 1),
edges AS (
    SELECT feature, list(e ORDER BY k) AS edges, CAST(max(n) AS BIGINT) AS n FROM edge_values GROUP BY feature),
binned AS (
    SELECT l.*, CASE WHEN l.x >= e.edges[1] AND l.x <= e.edges[11]
                     THEN least(len(list_filter(e.edges, lambda v: v <= l.x)), 10) - 1 ELSE -1 END AS bin
    FROM batch_long l JOIN edges e USING (feature)),
batch_bins AS (
    SELECT t.batch_id, t.feature, g.bin, CAST(coalesce(c.n, 0) AS BIGINT) AS n, t.nonnull,
           CAST(coalesce(ir.in_range, 0) AS BIGINT) AS in_range
    FROM batch_totals t
    CROSS JOIN range(0, 10) g(bin)
    LEFT JOIN (SELECT batch_id, feature, bin, count(*) AS n FROM binned GROUP BY ALL) c
      ON c.batch_id = t.batch_id AND c.feature = t.feature AND c.bin = g.bin
    LEFT JOIN (SELECT batch_id, feature, count(*) AS in_range FROM binned WHERE bin >= 0 GROUP BY ALL) ir
      ON ir.batch_id = t.batch_id AND ir.feature = t.feature),
base_binned AS (
    SELECT l.feature, least(len(list_filter(e.edges, lambda v: v <= l.x)), 10) - 1 AS bin
    FROM base_long l JOIN edges e USING (feature)),
base_bins AS (
    SELECT e.feature, g.bin, CAST(coalesce(c.n, 0) AS BIGINT) AS n, e.n AS nonnull
    FROM edges e CROSS JOIN range(0, 10) g(bin)
    LEFT JOIN (SELECT feature, bin, count(*) AS n FROM base_binned GROUP BY ALL) c
      ON c.feature = e.feature AND c.bin = g.bin),
bin_pairs AS (
    SELECT q.batch_id, q.feature, q.bin, q.n AS nq, q.nonnull AS nnq, q.in_range AS inq,
           p.n AS np, p.nonnull AS nnp,
           CASE WHEN q.nonnull > 0 THEN q.n / q.nonnull END AS q_share,
           p.n / p.nonnull AS p_share
    FROM batch_bins q JOIN base_bins p USING (feature, bin))

-- Largest gap between the baseline and batch ECDFs per batch and numeric feature.
SELECT t.batch_id, t.feature, g.d, CAST(bn.n AS BIGINT) AS n, CAST(t.nonnull AS BIGINT) AS m
FROM batch_totals t
JOIN (SELECT feature, count(*) AS n FROM base_long GROUP BY feature) bn USING (feature)
LEFT JOIN (
    SELECT v.batch_id, v.feature,
           max(greatest(abs(v.base_le / v.n - v.cum_a / v.m),
                        abs(v.base_lt / v.n - (v.cum_a - v.cnt_a) / v.m))) AS d
    FROM (
        SELECT a.batch_id, a.feature, a.x, a.cnt_a,
               sum(a.cnt_a) OVER (PARTITION BY a.batch_id, a.feature ORDER BY a.x) AS cum_a,
               sum(a.cnt_a) OVER (PARTITION BY a.batch_id, a.feature) AS m,
               (SELECT count(*) FROM base_long b WHERE b.feature = a.feature AND b.x <= a.x) AS base_le,
               (SELECT count(*) FROM base_long b WHERE b.feature = a.feature AND b.x < a.x) AS base_lt,
               (SELECT count(*) FROM base_long b WHERE b.feature = a.feature) AS n
        FROM (SELECT batch_id, feature, x, count(*) AS cnt_a FROM batch_long GROUP BY ALL) a) v
    GROUP BY v.batch_id, v.feature) g USING (batch_id, feature)

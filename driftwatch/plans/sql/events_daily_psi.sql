-- Daily PSI of the event value against the events before 2024-01-11 (DuckDB dialect).
WITH
base_long AS (SELECT 'value' AS feature, value AS x FROM events
              WHERE ts < TIMESTAMP '2024-01-11' AND value IS NOT NULL AND NOT isnan(value)),
batch_long AS (SELECT CAST(ts AS DATE) AS day, 'value' AS feature,
                      CASE WHEN isnan(value) THEN NULL ELSE value END AS x
               FROM events WHERE ts >= TIMESTAMP '2024-01-11'),
ranked AS (SELECT feature, x, row_number() OVER (ORDER BY x) - 1 AS r, count(*) OVER () AS n FROM base_long),
targets AS (SELECT DISTINCT feature, n, k, ((n - 1) * k) // 10 AS lo, ((n - 1) * k) % 10 AS rem
            FROM ranked CROSS JOIN range(0, 11) t(k)),
edges AS (SELECT list(CASE WHEN t.rem = 0 THEN a.x ELSE a.x + (CAST(t.rem AS DOUBLE) / 10.0) * (b.x - a.x) END
                      ORDER BY t.k) AS edges
          FROM targets t JOIN ranked a ON a.r = t.lo LEFT JOIN ranked b ON b.r = t.lo + 1),
base_bins AS (SELECT g.bin, coalesce(c.n, 0) / (SELECT count(*) FROM base_long) AS p
              FROM range(0, 10) g(bin) LEFT JOIN (
                  SELECT least(len(list_filter(e.edges, lambda v: v <= l.x)), 10) - 1 AS bin, count(*) AS n
                  FROM base_long l, edges e GROUP BY 1) c ON c.bin = g.bin),
day_totals AS (SELECT day, count(x) AS nonnull FROM batch_long GROUP BY day HAVING count(x) > 0),
day_bins AS (SELECT l.day, CASE WHEN l.x >= e.edges[1] AND l.x <= e.edges[11]
                               THEN least(len(list_filter(e.edges, lambda v: v <= l.x)), 10) - 1 ELSE -1 END AS bin,
                    count(*) AS n
             FROM batch_long l, edges e WHERE l.x IS NOT NULL GROUP BY 1, 2),
shares AS (SELECT t.day, t.nonnull, g.bin, coalesce(d.n, 0) / t.nonnull AS q, b.p
           FROM day_totals t CROSS JOIN range(0, 10) g(bin)
           LEFT JOIN day_bins d ON d.day = t.day AND d.bin = g.bin
           JOIN base_bins b ON b.bin = g.bin)
SELECT day, CAST(max(nonnull) AS BIGINT) AS n_rows,
       sum((CASE WHEN q = 0 THEN 1e-4 ELSE q END - CASE WHEN p = 0 THEN 1e-4 ELSE p END)
           * ln(CASE WHEN q = 0 THEN 1e-4 ELSE q END / CASE WHEN p = 0 THEN 1e-4 ELSE p END)) AS psi
FROM shares GROUP BY day

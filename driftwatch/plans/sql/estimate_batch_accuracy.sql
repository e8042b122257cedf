-- Chance of each prediction to be right, by the labels known when the batch was created.
, binned AS (
    SELECT *, len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[], lambda e: churn_score >= e)) AS bin FROM scored),
shares AS (
    SELECT m.batch_id, b.bin, avg(b.label) AS share
    FROM batch_meta m JOIN binned b ON b.label IS NOT NULL AND b.arrived_at + INTERVAL 720 HOURS <= m.created_at
    GROUP BY ALL)
SELECT b.batch_id, CAST(count(*) AS BIGINT) AS n,
       avg(CASE WHEN b.predicted = 1 THEN coalesce(s.share, b.churn_score) ELSE 1 - coalesce(s.share, b.churn_score) END) AS estimated_accuracy,
       avg(CASE WHEN b.label IS NOT NULL THEN CAST(b.label = b.predicted AS INTEGER) END) AS actual_accuracy
FROM binned b JOIN batch_meta USING (batch_id) LEFT JOIN shares s ON s.batch_id = b.batch_id AND s.bin = b.bin
GROUP BY b.batch_id

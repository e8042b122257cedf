-- Delay of each row, in seconds, between its batch's creation and its own arrival.
WITH delays AS (
  SELECT r.batch_id, (epoch_us(r.arrived_at) - epoch_us(m.created_at)) / 1e6 AS delay, m.batch_id IS NOT NULL AS known
  FROM (SELECT DISTINCT row_id, batch_id, arrived_at FROM batch_rows) r LEFT JOIN batch_meta m USING (batch_id)
)
SELECT batch_id, count(*) AS n_rows,
       CASE WHEN any_value(known) THEN count(*) FILTER (delay > 0) END AS n_late,
       CASE WHEN any_value(known) THEN count(*) FILTER (delay > 0) / count(*) END AS late_share,
       avg(delay) FILTER (delay > 0) AS mean_delay,
       quantile_cont(delay, 0.5) FILTER (delay > 0) AS p50_delay,
       quantile_cont(delay, 0.9) FILTER (delay > 0) AS p90_delay,
       quantile_cont(delay, 0.99) FILTER (delay > 0) AS p99_delay,
       max(delay) FILTER (delay > 0) AS max_delay
FROM delays GROUP BY batch_id

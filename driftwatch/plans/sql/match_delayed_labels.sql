-- A scored row's own label, else what the customer's labeled rows of the following 30 days say.
SELECT s.row_id, any_value(s.batch_id) AS batch_id, any_value(s.predicted) AS predicted,
       CAST(coalesce(any_value(s.label), max(l.label)) AS INTEGER) AS churn,
       CASE WHEN any_value(s.label) IS NOT NULL THEN 'own' WHEN max(l.label) IS NOT NULL THEN 'later' ELSE 'unknown' END AS source
FROM scored s LEFT JOIN arrived l
  ON l.customerID = s.customerID AND l.label IS NOT NULL
 AND l.arrived_at > s.arrived_at AND l.arrived_at <= s.arrived_at + INTERVAL 720 HOURS
GROUP BY s.row_id

-- Accuracy, precision, recall and F1 of the deployed model's predictions per batch.
SELECT batch_id, n, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM (
    SELECT batch_id, CAST(count(*) AS BIGINT) AS n,
           count_if(label = predicted) / count(*) AS accuracy,
           CASE WHEN count_if(predicted = 1) = 0 THEN 0.0
                ELSE count_if(label = 1 AND predicted = 1) / count_if(predicted = 1) END AS precision,
           CASE WHEN count_if(label = 1) = 0 THEN 0.0
                ELSE count_if(label = 1 AND predicted = 1) / count_if(label = 1) END AS recall
    FROM scored GROUP BY batch_id)

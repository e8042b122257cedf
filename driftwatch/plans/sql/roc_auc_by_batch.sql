-- ROC AUC per batch by counting positive-negative pairs, ties counted half.
SELECT batch_id,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM (
    SELECT batch_id, churn_score, pos, neg,
           coalesce(sum(neg) OVER (PARTITION BY batch_id ORDER BY churn_score
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM (SELECT batch_id, churn_score, count_if(label = 1) AS pos, count_if(label = 0) AS neg
          FROM scored GROUP BY ALL))
GROUP BY batch_id

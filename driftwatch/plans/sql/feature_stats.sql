-- Mean, sample std, min, max and interpolated quartiles of every numeric feature per batch.
SELECT batch_id, feature, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.75) AS q75
FROM batch_long GROUP BY batch_id, feature

-- PSI of every numeric feature per batch over the baseline's ten quantile bins.
SELECT batch_id, feature,
       CASE WHEN max(nnq) > 0 THEN
           sum((CASE WHEN q_share = 0 THEN 1e-4 ELSE q_share END - CASE WHEN p_share = 0 THEN 1e-4 ELSE p_share END)
               * ln(CASE WHEN q_share = 0 THEN 1e-4 ELSE q_share END / CASE WHEN p_share = 0 THEN 1e-4 ELSE p_share END))
       END AS psi
FROM bin_pairs GROUP BY batch_id, feature

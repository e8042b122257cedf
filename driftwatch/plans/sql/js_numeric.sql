-- Jensen-Shannon distance per batch and numeric feature over the in-range bin shares.
SELECT batch_id, feature,
       CASE WHEN max(inq) > 0 THEN sqrt(greatest(sum(term) / 2.0, 0.0)) END AS js
FROM (
    SELECT batch_id, feature, inq,
           (CASE WHEN pn > 0 THEN pn * ln(pn / ((pn + qn) / 2)) ELSE 0 END)
         + (CASE WHEN qn > 0 THEN qn * ln(qn / ((pn + qn) / 2)) ELSE 0 END) AS term
    FROM (SELECT batch_id, feature, inq, np / nnp AS pn,
                 CASE WHEN inq > 0 THEN nq / inq END AS qn FROM bin_pairs))
GROUP BY batch_id, feature

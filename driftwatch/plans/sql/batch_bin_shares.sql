-- Share of each batch's rows in each baseline bin, and the share out of range.
SELECT batch_id, feature, CAST(bin AS INTEGER) AS bin, n,
       CASE WHEN nonnull > 0 THEN n / nonnull END AS share,
       CASE WHEN nonnull > 0 THEN (nonnull - in_range) / nonnull END AS out_of_range_share
FROM batch_bins

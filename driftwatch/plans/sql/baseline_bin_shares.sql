-- Share of baseline rows in each of the ten quantile bins of every numeric feature.
SELECT feature, CAST(bin AS INTEGER) AS bin, n, n / nonnull AS share FROM base_bins

-- The ten failure-model features with the largest absolute coefficient.
SELECT CAST(row_number() OVER (ORDER BY abs(coefficient) DESC, feature) AS INTEGER) AS rank, feature, coefficient
FROM failure_weights WHERE feature <> '(intercept)'
ORDER BY abs(coefficient) DESC, feature LIMIT 10

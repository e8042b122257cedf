-- Correlation of every prepared feature with churn, strongest positive first.
SELECT CAST(row_number() OVER (ORDER BY round(corr, 12) DESC NULLS LAST, x ASC) AS INTEGER) AS rank,
       x AS feature, corr
FROM matrix WHERE y = 'churn' AND x <> 'churn'

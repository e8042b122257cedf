-- Every ordered pair of prepared columns with its correlation.
SELECT x, y, corr FROM matrix

"""Exact two-sample Kolmogorov-Smirnov p-values as a vectorized pandas UDF.

It runs on aggregated ``(d, n, m)`` rows, one per batch and feature, never on
raw data. (This module keeps its type hints unquoted: pandas UDFs read them.)
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Ship this small module's code with the UDF, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def exact_ks_pvalue(d, n, m):
    """Share of monotone lattice paths (0,0)->(n,m) reaching |i*m - j*n| >= d*n*m (Hodges).

    Runs over anti-diagonals: the probability of reaching (i, j) while staying inside
    the band is ``(i/s) P(i-1, j) + (j/s) P(i, j-1)`` with ``s = i + j``, which stays
    in [0, 1], so there is no overflow however large the path counts are.
    """
    if d is None or n <= 0 or m <= 0:
        return float("nan")
    bound = int(round(d * n * m))
    if bound <= 0:
        return 1.0
    prev = np.array([1.0])  # diagonal s = 0 holds cell (0, 0)
    for s in range(1, n + m + 1):
        i = np.arange(max(0, s - m), min(n, s) + 1)
        j = s - i
        cur = np.zeros(i.size)
        prev_lo = max(0, s - 1 - m)
        k = i - 1 - prev_lo  # cell (i-1, j) on the previous diagonal
        ok = (i >= 1) & (k >= 0) & (k < prev.size)
        cur[ok] += (i[ok] / s) * prev[k[ok]]
        k2 = i - prev_lo  # cell (i, j-1) on the previous diagonal
        ok2 = (j >= 1) & (k2 >= 0) & (k2 < prev.size)
        cur[ok2] += (j[ok2] / s) * prev[k2[ok2]]
        cur[np.abs(i * m - j * n) >= bound] = 0.0
        prev = cur
    return float(min(1.0, max(0.0, 1.0 - prev[-1])))


@pandas_udf(T.DoubleType())
def exact_ks_pvalue_udf(d: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
    """Vectorized wrapper of :func:`exact_ks_pvalue` over aggregated rows."""
    out = [exact_ks_pvalue(float(dv), int(nv), int(mv)) if pd.notna(dv) else np.nan
           for dv, nv, mv in zip(d, n, m)]
    return pd.Series(out, dtype="float64")

"""Pairwise co-moments of numeric columns, one partial per Spark partition.

For every ordered pair of columns ``(i, j)`` a partial holds, over the rows where
both are non-null: the count, both means, the centred sums of squares and the
centred cross product, and the minimum and maximum of both columns. Partials are
merged with the pairwise update of Chan, Golub and LeVeque, so no sum of raw
squares is ever differenced and large values with small spread keep their
precision. (This module keeps its code self-contained so it ships with the task.)
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Ship this small module's code with the tasks, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTIAL_SCHEMA = ("i int, j int, n long, mx double, my double, mxx double, myy double, cxy double, "
                  "xlo double, xhi double, ylo double, yhi double")


def batch_moments(x: np.ndarray):
    """Partial moments of one block of rows (``rows x k``, NaN = missing)."""
    present = ~np.isnan(x)
    mask = present.astype(np.float64)
    counts = mask.sum(axis=0)
    # Centre each column by its own block mean first: sums of the centred values are
    # near zero, which keeps the later pairwise corrections free of cancellation.
    shift = np.divide(np.where(present, x, 0.0).sum(axis=0), counts,
                      out=np.zeros(x.shape[1]), where=counts > 0)
    xc = np.where(present, x - shift, 0.0)
    n = mask.T @ mask
    a = xc.T @ mask                 # a[i, j]: sum of centred x_i where x_i and x_j are present
    sq = (xc * xc).T @ mask
    cross = xc.T @ xc
    safe = np.where(n > 0, n, 1.0)
    mean_x = np.where(n > 0, shift[:, None] + a / safe, 0.0)
    mean_y = np.where(n > 0, shift[None, :] + a.T / safe, 0.0)
    mxx = np.where(n > 0, sq - a * a / safe, 0.0)
    myy = np.where(n > 0, sq.T - a.T * a.T / safe, 0.0)
    cxy = np.where(n > 0, cross - a * a.T / safe, 0.0)
    k = x.shape[1]
    lo = np.full((k, k), np.inf)
    hi = np.full((k, k), -np.inf)
    for j in range(k):
        rows = present[:, j]
        if rows.any():
            sub, ok = x[rows], present[rows]
            lo[:, j] = np.where(ok, sub, np.inf).min(axis=0)
            hi[:, j] = np.where(ok, sub, -np.inf).max(axis=0)
    return [n, mean_x, mean_y, mxx, myy, cxy, lo, hi]


def merge_moments(left, right):
    """Combine two partials of disjoint row sets (element-wise over all pairs)."""
    if left is None:
        return right
    n1, mx1, my1, mxx1, myy1, cxy1, lo1, hi1 = left
    n2, mx2, my2, mxx2, myy2, cxy2, lo2, hi2 = right
    n = n1 + n2
    safe = np.where(n > 0, n, 1.0)
    dx, dy = mx2 - mx1, my2 - my1
    w = n1 * n2 / safe
    return [n, mx1 + dx * n2 / safe, my1 + dy * n2 / safe,
            mxx1 + mxx2 + dx * dx * w, myy1 + myy2 + dy * dy * w, cxy1 + cxy2 + dx * dy * w,
            np.minimum(lo1, lo2), np.maximum(hi1, hi2)]


def partition_moments(batches, columns, pairs):
    """``mapInPandas`` body: one merged partial per requested pair and partition."""
    acc = None
    for pdf in batches:
        if len(pdf) == 0:
            continue
        block = pdf[columns].to_numpy(dtype=np.float64, na_value=np.nan)
        acc = merge_moments(acc, batch_moments(block))
    if acc is None:
        return
    n, mx, my, mxx, myy, cxy, lo, hi = acc
    ii = np.array([p[0] for p in pairs], dtype=np.int64)
    jj = np.array([p[1] for p in pairs], dtype=np.int64)
    keep = n[ii, jj] > 0
    ii, jj = ii[keep], jj[keep]
    if ii.size == 0:
        return
    yield pd.DataFrame({
        "i": ii.astype(np.int32), "j": jj.astype(np.int32), "n": n[ii, jj].astype(np.int64),
        "mx": mx[ii, jj], "my": my[ii, jj], "mxx": mxx[ii, jj], "myy": myy[ii, jj],
        "cxy": cxy[ii, jj], "xlo": lo[ii, jj], "xhi": hi[ii, jj], "ylo": lo[jj, ii], "yhi": hi[jj, ii]})

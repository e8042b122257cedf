"""Large tables are ordered by their ordering columns alone, and rows are scored without being matched again."""

from __future__ import annotations

from collections import Counter

from driftwatch.operators import prepare, ranking


def _ranked_columns(monkeypatch, module):
    """The columns of every table that ``module`` ranks from now on."""
    seen = []

    def watched(df, *args, **kwargs):
        seen.append(set(df.columns))
        return ranking.running_sum(df, *args, **kwargs)

    monkeypatch.setattr(module, "running_sum", watched)
    return seen


def test_split_ranks_keys_only(spark, monkeypatch):
    seen = _ranked_columns(monkeypatch, prepare)
    # One customer's rows differ only in which column is null, so their keys tie.
    rows = [("a", 1, "x", None)] * 5 + [("a", 1, None, "x")] * 5 + [("b", 0, "x", "x")] * 10
    split = prepare.stratified_split(spark.createDataFrame(rows, "customerID string, churn int, p string, q string"))
    assert Counter((r["churn"], r["split"]) for r in split.collect()) == {
        (c, name): n for c in (0, 1) for name, n in (("test", 2), ("validation", 2), ("train", 6))}
    assert seen == [{"churn", "_u", "_h", "_copy", "_row"}]

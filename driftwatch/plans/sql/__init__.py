"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``{query}.sql`` file computes one query's result. Queries that build on a
shared file of common steps (a ``WITH`` list) are listed in :data:`SHARED_STEPS`.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Which shared step file each reference query builds on.
SHARED_STEPS = {
    "psi_numeric": "churn_prepared", "js_numeric": "churn_prepared",
    "baseline_bin_shares": "churn_prepared", "batch_bin_shares": "churn_prepared",
    "feature_stats": "churn_prepared", "ks_statistic": "churn_prepared",
    "classification_metrics_by_batch": "labeled_scores", "roc_auc_by_batch": "labeled_scores",
    "performance_drop": "labeled_scores",
    "match_delayed_labels": "scored_rows", "estimate_batch_accuracy": "scored_rows", "find_weak_segments": "scored_rows",
    "correlation_matrix": "correlation_pairs", "target_correlation": "correlation_pairs",
}

STANDALONE = ("churn_label_audit", "total_charges_coercion", "class_balance", "batch_class_balance",
              "category_churn_rate", "tenure_cohort_churn", "top_failure_coefficients",
              "tpch_churn_view", "events_daily_psi", "batch_arrival_lateness", "validate_batch_rows")


def reference_sql(name: str) -> str:
    """The complete reference SQL of query ``name``."""
    body = (_HERE / f"{name}.sql").read_text()
    shared = SHARED_STEPS.get(name)
    if shared:
        return (_HERE / f"{shared}.sql").read_text() + "\n" + body
    return body


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in [*SHARED_STEPS, *STANDALONE]}

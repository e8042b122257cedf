"""The failure model's minimum, missing inputs, separate outputs and restartable training."""

from __future__ import annotations

import numpy as np
import pytest
from driftwatch.plans import tables_drift


def test_days_do_not_depend_on_the_time_zone(spark, sf0001):
    def days():
        return sorted(tuple(map(str, r)) for r in tables_drift.events_daily_psi(spark, sf0001).collect())

    here = days()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert days() == here
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

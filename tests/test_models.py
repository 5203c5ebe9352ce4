"""Demand models and forecasts: invariants on the small tables and on built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F


def test_percentiles_interpolate_linearly(spark):
    frame = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,)], "r double")
    p = frame.select(F.percentile("r", [0.05, 0.95])).collect()[0][0]
    assert p == pytest.approx([1.15, 8.25])


class SeenRows:
    """Stands in for a pipeline and tells what it was given."""

    def fit(self, rows):
        return rows.rdd.getNumPartitions(), rows.count()

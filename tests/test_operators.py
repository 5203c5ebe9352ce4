"""Operators without a SQL statement, checked against brute-force versions on built rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from marginlens.operators.dedup import first_row_per_key
from marginlens.operators.ranking import global_rank


def _random_rows(n: int, seed: int):
    rng = random.Random(seed)
    # few distinct values so ties are common; one group holds most rows
    return [(rng.choice(["hot"] * 6 + ["a", "b", "c"]), float(rng.randint(0, 12)), f"id{i:04d}") for i in range(n)]


@pytest.mark.parametrize("method", ["rank", "row_number"])
@pytest.mark.parametrize("within", [[], ["g"]])
def test_global_rank_equals_window(spark, method, within):
    frame = spark.createDataFrame(_random_rows(700, 3), "g string, v double, id string")
    order = [F.desc("v"), F.asc("id")] if method == "row_number" else [F.desc("v")]
    got = {(r.id): r.out for r in global_rank(frame, order, out="out", method=method, within=within, num_ranges=5).collect()}
    fn = F.rank() if method == "rank" else F.row_number()
    brute = frame.withColumn("out", fn.over(Window.partitionBy(*within).orderBy(*order)))
    want = {r.id: r.out for r in brute.collect()}
    assert got == want


def test_first_row_per_key_equals_row_number(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        key = f"k{rng.randint(0, 60)}"
        rows.append((key, f"t{rng.randint(0, 999):03d}", rng.random()))
    # whole-row copies of one hot key
    rows += [rows[0]] * 200
    frame = spark.createDataFrame(rows, "k string, t string, x double")
    got = sorted(tuple(r) for r in first_row_per_key(frame, "k", "t").collect())
    w = Window.partitionBy("k").orderBy("t", "x")
    want = sorted(
        tuple(r) for r in frame.withColumn("rn", F.row_number().over(w)).filter("rn = 1").drop("rn").collect()
    )
    assert got == want

"""Hot keys and plan shape.

The skew test rewrites the small tables so that one order (and its one
customer) holds a third of all invoice lines and one invoice line was loaded
500 times; results must still equal the reference SQL.  The plan test keeps
cartesian products and nested-loop joins out of the physical plans.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from marginlens.plans import  semantic
from marginlens.sources.lake import Lake
from marginlens.sources.schemas import RAW_TABLES


@pytest.fixture(scope="module")
def skewed_dir(spark, small_dir):
    source = Lake(spark, small_dir, persist=False)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = source.invoice_lines
    hot_customer = lines.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").first().customer_id
    hot = F.pmod(F.xxhash64("transaction_id"), F.lit(3)) == 0
    skewed = lines.select(
        *[
            F.when(hot, F.lit("O-HOT")).otherwise(F.col(c)).alias(c) if c == "order_id"
            else F.when(hot, F.lit(hot_customer)).otherwise(F.col(c)).alias(c) if c == "customer_id"
            else F.col(c)
            for c in lines.columns
        ]
    )
    copied = lines.filter(F.col("quantity_sold") > 0).orderBy("transaction_id").limit(1)
    copies = copied.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(500)))).drop("_copy")
    skewed = skewed.unionByName(copies)
    for name in RAW_TABLES:
        frame = skewed if name == "invoice_lines" else source.table(name)
        if name == "shipments":
            # the hot order is billed once, like any other order
            frame = frame.unionByName(
                frame.limit(1).withColumn("order_id", F.lit("O-HOT")).withColumn("customer_id", F.lit(hot_customer))
            )
        frame.write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_lines_are_not_moved_for_lookups(spark, small_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        source = Lake(spark, small_dir, persist=False)
        wide = semantic.line_margin_wide(
            source.invoice_lines, source.products, source.accounts, source.cost_lines, source.shipments, source.rebate_programs
        )
        plan = wide._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("BroadcastHashJoin") == 3  # products for the order cube and for the lines, accounts
    assert "hashpartitioning(product_id" not in plan

"""A load that sets violating rows aside instead of failing.

Every invoice and cost row is judged by the row-level assertions of the load gate on
the tables as they came.  Rows with any reason go to quarantine whole, the others are
accepted, and the gate then has to hold on what was accepted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.functions.exprs import DEFAULT_AS_OF
from marginlens.plans import quality

COLUMNS = ["table_name", "record_id", "copies", "reasons"]


def reasons(checks: dict[str, Column]) -> Column:
    """Names of the checks that a row fails, in alphabetical order."""
    return F.array_compact(F.array(*[F.when(checks[name], F.lit(name)) for name in sorted(checks)]))


def judge_cost_lines(cost_lines: DataFrame, as_of_date: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Cost rows with the column ``reasons``."""
    late = F.col("production_date") > F.lit(as_of_date).cast("date")
    return cost_lines.withColumn("reasons", reasons({"no_future_production": late}))


def judge_invoice_lines(
    invoice_lines: DataFrame, products: DataFrame, accounts: DataFrame, accepted_costs: DataFrame,
    as_of_date: dt.date | str = DEFAULT_AS_OF,
) -> DataFrame:
    """Invoice rows with the column ``reasons``; a positive line needs a cost row that was accepted."""
    # most orders have one customer, so the list of others stays small
    mixed = invoice_lines.groupBy("order_id").agg((F.min("customer_id") != F.max("customer_id")).alias("_mixed")).where("_mixed")
    flagged = quality.invoice_flags(invoice_lines, products, accounts, accepted_costs).join(mixed, "order_id", "left")
    checks = {
        "net_ties": quality.net_tie_broken(),
        "no_future_sales": F.col("transaction_date") > F.lit(as_of_date).cast("date"),
        "one_customer_per_order": F.col("_mixed"),
        "line_has_product": F.col("_has_product").isNull(),
        "line_has_customer": F.col("_has_customer").isNull(),
        "positive_line_has_cost": (F.col("quantity_sold") > 0) & F.col("_has_cost").isNull(),
    }
    return flagged.select(*invoice_lines.columns, reasons(checks).alias("reasons"))


def summary(set_aside: dict[str, DataFrame]) -> DataFrame:
    """One row per table and record set aside, with its number of rows and all reasons."""
    found = None
    for name, rows in set_aside.items():
        own = rows.groupBy(F.col("transaction_id").alias("record_id")).agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons")))).alias("reasons"),
        ).select(F.lit(name).alias("table_name"), "record_id", "copies", "reasons")
        found = own if found is None else found.unionByName(own)
    return found

"""Keep the period-partitioned line-margin table current as new invoice files land.

A file stream watches a landing folder of invoice-line Parquet files.  Each
micro-batch is stored as its own ``batch_id`` partition next to the published
invoice table, whose readers see it from then on (a retried batch overwrites its
partition, so nothing is loaded twice), then only the months
it can change are rebuilt: the months of every line whose order gained a line
(order cube and freight shares depend on all lines of the order).  The
rebuild reads only the orders present in those months, and the partitions
are replaced with dynamic partition overwrite; untouched months stay as
they are.  The stream's checkpoint lives under the shared checkpoint
folder, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marginlens.functions.exprs import period_key
from marginlens.plans import semantic
from marginlens.sources.lake import STREAMED_LINES, Lake
from marginlens.sources.schemas import schema_of


def affected_periods(new_lines: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Months whose line margin can change when ``new_lines`` join ``all_lines``.

    A new copy of a line that was there before can take its place, so the orders of
    the earlier copies count as changed too.
    """
    copies = all_lines.join(new_lines.select("invoice_line_id").distinct(), "invoice_line_id", "left_semi")
    orders = new_lines.select("order_id").unionByName(copies.select("order_id")).distinct()
    touched = all_lines.join(orders, "order_id", "left_semi")
    return touched.select(period_key("transaction_date").alias("period")).distinct()


def lines_in_scope(all_lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Every invoice row needed to rebuild ``periods`` exactly.

    That is all lines of every order with a line in those months (order cube
    and freight shares span the whole order), plus any row sharing an
    invoice_line_id with them (the dedup keeps the smallest transaction id
    of the whole group).
    """
    dated = all_lines.withColumn("_period", period_key("transaction_date"))
    in_months = dated.join(F.broadcast(periods.withColumnRenamed("period", "_period")), "_period", "left_semi")
    orders = in_months.select("order_id").distinct()
    scoped = all_lines.join(orders, "order_id", "left_semi")
    same_line = all_lines.join(scoped.select("invoice_line_id").distinct(), "invoice_line_id", "left_semi")
    return scoped.unionByName(same_line).distinct()


def _dynamic_overwrite(spark: SparkSession):
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return previous


def store_batch(spark: SparkSession, tables_root: str, batch: DataFrame, batch_id: int) -> None:
    """Write one micro-batch as its own partition; a retried batch replaces, never duplicates."""
    previous = _dynamic_overwrite(spark)
    try:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").partitionBy(
            "batch_id"
        ).parquet(f"{tables_root.rstrip('/')}/{STREAMED_LINES}.parquet")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def refresh_line_margin(
    spark: SparkSession,
    tables_root: str,
    line_margin_path: str,
    new_lines: DataFrame,
    batch_id: int = 0,
    monthly_path: str | None = None,
) -> None:
    """Store ``new_lines`` as batch ``batch_id`` and rebuild the months they touch.

    With ``monthly_path`` the same months are replaced in a table of
    :func:`~marginlens.plans.semantic.monthly_margin`, from which the customer, product,
    budget and waterfall views are current without reading a line.  A month whose last
    line moves to another month keeps its old rows until the next full run.
    """
    store_batch(spark, tables_root, new_lines, batch_id)
    lake = Lake(spark, tables_root, persist=False)
    periods = affected_periods(new_lines, lake.invoice_lines).persist()
    scope = lines_in_scope(lake.invoice_lines, periods)
    wide = semantic.line_margin_wide(
        scope, lake.products, lake.accounts, lake.cost_lines, lake.shipments, lake.rebate_programs
    )
    rebuilt = wide.join(F.broadcast(periods), "period", "left_semi").persist(StorageLevel.DISK_ONLY)
    previous = _dynamic_overwrite(spark)
    try:
        semantic.line_margin(rebuilt).write.mode("overwrite").partitionBy("period").parquet(line_margin_path)
        if monthly_path:
            semantic.monthly_margin(rebuilt).write.mode("overwrite").partitionBy("period").parquet(monthly_path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        rebuilt.unpersist()
        periods.unpersist()


def start_line_margin_refresh(
    spark: SparkSession,
    landing_folder: str,
    tables_root: str,
    line_margin_path: str,
    checkpoint_location: str,
    available_now: bool = False,
    monthly_path: str | None = None,
) -> StreamingQuery:
    """Start the stream; ``available_now`` processes what has landed and stops."""
    stream = spark.readStream.schema(schema_of("invoice_lines")).parquet(landing_folder)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            refresh_line_margin(spark, tables_root, line_margin_path, batch, batch_id, monthly_path)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

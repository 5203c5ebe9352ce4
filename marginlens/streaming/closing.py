"""How sales months still change after they end, kept current as invoice files land.

A stream stores each batch of new lines, cut to the columns needed, in a folder named
by its number: a batch that is retried after a stop replaces itself, and the stream's
checkpoint keeps it from being read again later.  Lines may come in any order, a return
before its sale included, since every line is placed only when the result is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marginlens.functions.exprs import period_key
from marginlens.plans import semantic
from marginlens.sources.files import file_signature
from marginlens.sources.schemas import schema_of

LINE = [
    "transaction_id", "invoice_line_id", "transaction_date", "posting_date", "quantity_sold", "net_sales_amount",
]
MONEY = "decimal(28,2)"


def store_new_lines(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Store what has landed at ``source`` since the last call below ``store``; return all lines stored so far.

    ``source`` is a folder to which files are added, never changed, or a single file.  A
    single file that is replaced is another source and starts a store of its own.
    """
    reader = spark.readStream.schema(schema_of("invoice_lines"))
    if (signature := file_signature(spark, source)) is None:
        stream = reader.parquet(source)
    else:
        folder, _, name = source.rpartition("/")
        stream = reader.option("pathGlobFilter", name).parquet(folder)
        store = f"{store}/{signature}"

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.select(*LINE).write.mode("overwrite").parquet(f"{store}/lines/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(keep).option("checkpointLocation", f"{store}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    schema = schema_of("invoice_lines")
    return spark.read.schema(StructType([schema[c] for c in LINE])).parquet(f"{store}/lines")


def revenue_after_close(lines: DataFrame) -> DataFrame:
    """Sales and returns by sales month and by how many months later they became known.

    A return belongs to the month of the sale it reverses, which it names by that
    line's id followed by '-R'; without such a sale, to its own month.  A line becomes
    known when it is posted, or on its own date if it never was.
    """
    sales = semantic.sales_clean(lines, LINE).select(*LINE)
    returns = lines.where("quantity_sold < 0").select(*LINE).distinct()
    reversed_ = sales.select(
        F.concat("transaction_id", F.lit("-R")).alias("transaction_id"), F.col("transaction_date").alias("_sold")
    ).distinct()
    placed = sales.withColumns({"_sold": F.col("transaction_date"), "_return": F.lit(False)}).unionByName(
        returns.join(reversed_, "transaction_id", "left").withColumn("_return", F.lit(True))
    )
    sold = F.trunc(F.coalesce("_sold", "transaction_date"), "month")
    known = F.trunc(F.coalesce("posting_date", "transaction_date"), "month")
    later = F.greatest(F.months_between(known, sold).cast("int"), F.lit(0))

    def total(of_returns: bool):
        amount = F.when(F.col("_return") == of_returns, F.col("net_sales_amount"))
        return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)

    by_month = placed.groupBy(period_key(sold).alias("sale_period"), later.alias("months_after")).agg(
        total(False).alias("sales"), total(True).alias("returns")
    )
    so_far = Window.partitionBy("sale_period").orderBy("months_after")
    whole = Window.partitionBy("sale_period")
    net = F.col("sales") + F.col("returns")
    return by_month.select(
        "*", F.sum(net).over(so_far).cast(MONEY).alias("known_net"), F.sum(net).over(whole).cast("double").alias("_last")
    ).withColumn("known_pct", F.try_divide(F.lit(100.0) * F.col("known_net").cast("double"), F.col("_last"))).drop("_last")

"""File sources and sinks around the star schema: CSV folders, views and the catalog."""

from __future__ import annotations

import os

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from marginlens.sources.schemas import RAW_SCHEMAS, schema_of
from marginlens.sources.versions import VersionedTable


def stored(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The store that holds ``path`` (any that Spark reads) and the path as that store takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    store, place = stored(spark, path)
    return store.exists(place)


def file_signature(spark: SparkSession, path: str) -> str | None:
    """Size and time of the file at ``path``, which change when it is replaced; None for a folder."""
    store, place = stored(spark, path)
    status = store.getFileStatus(place)
    return f"{status.getLen()}-{status.getModificationTime()}" if status.isFile() else None


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of what lies in a folder; a missing folder is an error."""
    store, place = stored(spark, folder)
    return sorted(entry.getPath().getName() for entry in store.listStatus(place))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A CSV file or folder with a header, read with the declared schema of table ``name``.

    Unknown table names fall back to type inference (for ad-hoc extracts).
    """
    reader = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    if name in RAW_SCHEMAS:
        return reader.schema(schema_of(name)).option("mode", "FAILFAST").csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_csv_checked(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A headed CSV file or folder of raw table ``name``, malformed records included.

    A record is malformed if it has too many or too few fields, or a value that is not
    of its column's declared type.  Its line as it came is in ``malformed_record``, which
    is null in good rows; ``source_file`` names the file of every row.  Save the frame
    before reading the malformed records alone: Spark does not parse for one column.
    """
    schema = StructType([*schema_of(name).fields, StructField("malformed_record", StringType())])
    read = (
        spark.read.schema(schema).option("header", True)
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "malformed_record")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    return read.csv(path).select("*", F.col("_metadata.file_path").alias("source_file"))


def load_csv_checked(spark: SparkSession, path: str, name: str, target: str, most_malformed: float = 0.01) -> DataFrame:
    """Write a CSV table to ``target`` with malformed records set aside; return the good rows.

    All records are written as one new version of the table, partitioned by ``malformed``,
    so each is parsed once.  If more than a share of ``most_malformed`` is malformed, the
    file is broken as a whole: the load fails and the version does not count.
    """
    table = VersionedTable(spark, target)

    def write(folder: str) -> None:
        rows = read_csv_checked(spark, path, name).withColumn("malformed", F.col("malformed_record").isNotNull())
        rows.write.partitionBy("malformed").parquet(folder)
        lost, n = spark.read.schema("malformed boolean").parquet(folder).select(F.count_if("malformed"), F.count(F.lit(1))).first()
        if lost > most_malformed * n:
            raise ValueError(f"{lost} of {n} records of {name} are malformed; they are listed in {folder}")

    written = spark.read.schema(schema_of(name).add("malformed", BooleanType())).parquet(table.publish_folder(write))
    return written.where("NOT malformed").drop("malformed")


def read_csv_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every ``<name>.csv`` in ``folder`` as a table named by its lower-case file stem."""
    tables = {}
    for entry in list_folder(spark, folder):
        stem, ext = os.path.splitext(entry)
        if ext.lower() == ".csv":
            tables[stem.lower()] = read_csv_table(spark, os.path.join(folder, entry), stem.lower())
    return tables


def write_csv_tables(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each table as a headed CSV folder ``<folder>/<name>``, replacing earlier output."""
    for name, frame in tables.items():
        # values are kept as received: no trimming of leading or trailing blanks
        (
            frame.write.mode("overwrite").option("header", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(os.path.join(folder, name))
        )


def write_parquet_tables(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each table as ``<folder>/<name>.parquet``, replacing earlier output."""
    for name, frame in tables.items():
        frame.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def register_views(frames: dict[str, DataFrame]) -> list[str]:
    """Publish frames as temporary views under their names, for SQL users."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return sorted(frames)


def catalog_listing(spark: SparkSession) -> DataFrame:
    """Tables and views of the current catalog with their columns and types."""
    rows = []
    for table in spark.catalog.listTables():
        kind = "VIEW" if table.isTemporary or (table.tableType or "").upper() == "VIEW" else "TABLE"
        for column in spark.catalog.listColumns(table.name) if table.isTemporary else spark.catalog.listColumns(
            table.name, table.database
        ):
            rows.append((table.name, kind, column.name, column.dataType))
    schema = "table_name string, table_type string, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)

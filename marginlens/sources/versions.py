"""Tables that a rerun replaces whole without pulling files from under their readers.

Every write goes to a folder of its own below the table's path.  Only when it is
complete is it entered in the table's list of versions, and readers take the latest
entry.  So a run that stopped half-way is never read, a result obtained before a
rerun can still be read after it, and the versions are the table's history.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

VERSIONS = "version string, published_at timestamp, state string"


class VersionedTable:
    """The table at ``path``, on storage that all executors share.

    ``state`` names the data that a version was built from; a reader may ask for
    the latest version of a given state.  Old versions are kept: remove those
    no longer wanted by the storage's own retention rules.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> DataFrame:
        """One row per complete version."""
        try:
            return self.spark.read.schema(VERSIONS).parquet(f"{self.path}/versions")
        except AnalysisException:  # nothing published yet
            return self.spark.createDataFrame([], VERSIONS)

    def entry(self, state: str | None = None) -> Row | None:
        """The latest version, or the latest of ``state``."""
        known = self.versions()
        if state is not None:
            known = known.where(F.col("state") == state)
        return known.orderBy(F.desc("published_at"), F.desc("version")).first()

    def folder(self, state: str | None = None) -> str | None:
        """Where the latest version (of ``state``) lies, if there is one."""
        entry = self.entry(state)
        return f"{self.path}/{entry['version']}" if entry else None

    def latest(self, state: str | None = None) -> DataFrame | None:
        """The rows of the latest version (of ``state``), if there is one."""
        folder = self.folder(state)
        return self.spark.read.parquet(folder) if folder else None

    def publish_folder(self, write: Callable[[str], None], state: str = "") -> str:
        """Let ``write`` fill a new folder, with one table or several, and make it the latest version."""
        version = f"version-{uuid.uuid4().hex}"
        write(f"{self.path}/{version}")
        row = (version, dt.datetime.now(dt.timezone.utc), state)
        self.spark.createDataFrame([row], VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        return f"{self.path}/{version}"

    def publish(self, write: Callable[[str], None], state: str = "") -> DataFrame:
        """Like :meth:`publish_folder`, for a single table; returns its rows."""
        return self.spark.read.parquet(self.publish_folder(write, state))

    def history(self) -> DataFrame:
        """The rows of all versions, each with ``published_at`` and ``state`` of its version."""
        listed = self.versions()
        names = [r["version"] for r in listed.select("version").collect()]
        if not names:
            return listed
        rows = None
        for name in names:
            part = self.spark.read.parquet(f"{self.path}/{name}").withColumn("version", F.lit(name))
            rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
        return rows.join(F.broadcast(listed), "version")

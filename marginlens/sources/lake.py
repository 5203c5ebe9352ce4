"""Access to one folder of raw tables and the frames derived from it.

A :class:`Lake` reads each raw table with its declared schema and memoises the
derived layers that many reports share (clean lines, the line-margin table,
the monthly demand features), so a session that serves several reports plans
the expensive joins once and keeps the result in executor storage
(memory, spilling to disk).
"""

from __future__ import annotations

import os
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.sources.schemas import RAW_SCHEMAS, schema_of

# Lines that a stream has added since the invoice table was loaded; part of the table for every reader.
STREAMED_LINES = "invoice_lines_streamed"

_OPEN: dict[tuple[int, str, bool], "Lake"] = {}


def address(root: str) -> str:
    """A folder's full address; one on shared storage (``scheme://``) is already full."""
    return root.rstrip("/") if "://" in root else os.path.abspath(root)


class Lake:
    """Raw tables under ``root`` (``<root>/<table>.parquet``) plus shared derived frames."""

    def __init__(self, spark: SparkSession, root: str, persist: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.persist = persist
        self._frames: dict[str, DataFrame] = {}
        self._recent: list[str] = []  # names of parameterised frames, latest last
        # fitted models and other non-DataFrame results shared by a session
        self.artifacts: dict[str, object] = {}
        self._files: int | None = self._file_state()

    @classmethod
    def open(cls, spark: SparkSession, root: str, persist: bool = True) -> "Lake":
        """The session's lake for ``root``; derived frames are shared across calls."""
        key = (id(spark), address(root), persist)
        lake = _OPEN.get(key)
        if lake is None or lake.spark is not spark:
            lake = cls(spark, root, persist)
            _OPEN[key] = lake
        return lake

    def holds(self, name: str) -> bool:
        """Whether a frame is served under ``name`` already."""
        return name in self._frames

    def replace(self, name: str, frame: DataFrame) -> DataFrame:
        """Serve ``frame`` under ``name`` from now on."""
        old = self._frames.pop(name, None)
        if old is not None:
            old.unpersist()
        self._frames[name] = frame
        return frame

    @property
    def state(self) -> str:
        """Names the raw files as they were when last looked at; changes with them."""
        return str(self._files)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Raw table ``name`` read with its declared column types."""
        if name not in RAW_SCHEMAS:
            raise KeyError(f"unknown raw table {name!r}")
        reader = self.spark.read.schema(schema_of(name))
        if name == "invoice_lines":
            reader = reader.option("recursiveFileLookup", True)  # streamed lines lie in one folder per batch
        return reader.parquet(self._files_of(name))

    def _files_of(self, name: str) -> str:
        return f"{self.root}/{{{name},{STREAMED_LINES}}}.parquet" if name == "invoice_lines" else self.path(name)

    def derived(self, name: str, build: Callable[[], DataFrame], persist: bool = True) -> DataFrame:
        """Memoise a derived frame; persisted (memory and disk) when the lake persists."""
        frame = self._frames.get(name)
        if frame is None:
            frame = build()
            if self.persist and persist:
                frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
            self._frames[name] = frame
        return frame

    def recent(self, name: str, build: Callable[[], DataFrame], keep: int = 12) -> DataFrame:
        """Like :meth:`derived`, for frames that depend on report parameters: only the last ``keep`` stay stored.

        A frame that is dropped can still be read; Spark then computes it again.
        """
        self._recent = [n for n in self._recent if n != name] + [name]
        frame = self.derived(name, build)
        while len(self._recent) > keep:
            old = self._frames.pop(self._recent.pop(0), None)
            if old is not None:
                old.unpersist()
        return frame

    def _file_state(self) -> int | None:
        # a listing only: the files' contents are not read
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(
            [self._files_of(name) for name in RAW_SCHEMAS]
        )
        return files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]

    def refresh(self) -> "Lake":
        """Drop every derived frame and model if the raw files have changed."""
        now = self._file_state()
        if now != self._files:
            self.release()
            self._files = now
        return self

    def release(self) -> None:
        """Drop the persisted derived frames."""
        for frame in self._frames.values():
            frame.unpersist()
        self._frames.clear()
        self.artifacts.clear()

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

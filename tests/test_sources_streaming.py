"""File sources, view registration, catalog listing and the streaming refresh."""

from __future__ import annotations

import os
import tempfile
from marginlens.sources.files import catalog_listing, read_csv_folder, register_views, write_csv_tables
from marginlens.sources.lake import Lake
from marginlens.sources.schemas import RAW_TABLES


def test_csv_round_trip_keeps_rows_and_types(spark, odd_dir):
    lake = Lake(spark, odd_dir, persist=False)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {name: lake.table(name) for name in ("products", "invoice_lines", "budgets")}
    write_csv_tables(tables, out)
    # Spark writes a folder per table; expose each as <name>.csv for the folder reader
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in tables:
        os.symlink(os.path.join(out, name), os.path.join(staged, f"{name}.csv"))
    back = read_csv_folder(spark, staged)
    for name, frame in tables.items():
        assert back[name].schema == frame.schema
        assert back[name].exceptAll(frame).count() == 0
        assert frame.exceptAll(back[name]).count() == 0


def test_views_and_catalog(spark, small_dir):
    lake = Lake(spark, small_dir, persist=False)
    register_views({name: lake.table(name) for name in RAW_TABLES})
    listing = catalog_listing(spark).filter("table_name = 'invoice_lines'").collect()
    assert {r.column_name for r in listing} >= {"transaction_id", "net_sales_amount"}
    assert spark.sql("SELECT count(*) FROM invoice_lines").collect()[0][0] == lake.invoice_lines.count()

"""Loads that set records aside: every row is either accepted or listed with its reasons."""

from __future__ import annotations

import pytest
from marginlens.plans import profitability_sql as sql
from marginlens.sources.files import load_csv_checked
from marginlens.sources.schemas import schema_of
from marginlens.sources.versions import VersionedTable


def test_malformed_csv_records_are_set_aside(spark, tmp_path):
    # made-up records: a bad number, a missing field and a surplus one
    names = schema_of("material_prices").fieldNames()
    good = ["2024-01-01,PET,1.2500", "2024-02-01,PP,1.1000"]
    bad = ["2024-03-01,PP,cheap", "2024-04-01,PP", "2024-05-01,PP,1.0,2.0"]
    source = tmp_path / "material_prices.csv"
    source.write_text("\n".join([",".join(names), good[0], *bad, good[1]]) + "\n")
    with pytest.raises(ValueError, match="3 of 5 records"):
        load_csv_checked(spark, str(source), "material_prices", str(tmp_path / "strict"))
    assert VersionedTable(spark, str(tmp_path / "strict")).folder() is None
    rows = load_csv_checked(spark, str(source), "material_prices", str(tmp_path / "lax"), 0.7)
    assert rows.schema.fieldNames() == names and sorted(r.material for r in rows.collect()) == ["PET", "PP"]
    found = VersionedTable(spark, str(tmp_path / "lax")).latest().where("malformed_record IS NOT NULL").collect()
    assert sorted(r.malformed_record for r in found) == sorted(bad)
    assert all(r.source_file.endswith("material_prices.csv") for r in found)

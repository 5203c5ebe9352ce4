"""Income statement, reconciliation, profit actions, variance findings and report coverage on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from marginlens.plans import coverage, profitability, semantic

JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


def test_pack_has_every_month_of_any_source(spark):
    columns = ", ".join(["period string", *[f"{c} double" for c in profitability.WATERFALL]])
    waterfall = spark.createDataFrame([("2024-01", 120.0, 15.0, 5.0, 100.0, 30.0, 10.0, 60.0, 8.0, 2.0, 50.0)], columns)
    pools = spark.createDataFrame([(JAN, "A", 7.0), (JAN, "B", 3.0), (FEB, "A", 4.0)], "month date, plant_id string, overhead_pool_usd double")
    opex = spark.createDataFrame([(JAN, 20.0), (JAN, -5.0), (MAR, None)], "expense_date date, expense_amount double")
    found = {r["period"]: r for r in profitability.monthly_profitability_pack(waterfall, pools, opex).collect()}
    assert set(found) == {"2024-01", "2024-02", "2024-03"}
    january = found["2024-01"]
    assert (january["net_margin"], january["operating_expense"], january["operating_profit"]) == (40.0, 15.0, 25.0)
    assert january["operating_margin_pct"] == 25.0
    assert (found["2024-02"]["operating_profit"], found["2024-02"]["operating_margin_pct"]) == (-4.0, None)
    assert found["2024-03"]["operating_expense"] == 0.0


def test_every_line_has_one_reason(spark):
    line = "transaction_id string, invoice_line_id string, transaction_date date, customer_id string, product_id string, quantity_sold double, net_sales_amount decimal(18,2)"
    rows = [
        ("t1", "l1", JAN, "c", "p", 1.0, "10.00"), ("t1", "l1", JAN, "c", "p", 1.0, "10.00"), ("t9", "l1", FEB, "c", "p", 1.0, "11.00"),
        ("t2", "l2", JAN, "c", "none", 2.0, "20.00"), ("t3", "l3", JAN, "none", "p", 3.0, "30.00"), ("t4", "l4", JAN, "c", "p", 4.0, "40.00"),
        ("t5", "l5", JAN, "c", "p", -1.0, "-10.00"), ("t6", "l6", JAN, "c", "p", 0.0, "0.00"),
    ]
    lines = spark.createDataFrame([(*r[:6], Decimal(r[6])) for r in rows], line)
    clean = semantic.sales_clean(lines, lines.columns)
    products, accounts = spark.createDataFrame([("p",)], "product_id string"), spark.createDataFrame([("c",)], "customer_id string")
    costs = spark.createDataFrame([("t1",), ("t2",), ("t3",)], "transaction_id string")
    found = profitability.revenue_reconciliation(lines, clean, products, accounts, costs).collect()
    assert {(r["period"], r["reason"]): (r["line_count"], r["quantity"], float(r["net_sales"])) for r in found} == {
        ("2024-01", "reported"): (1, 1.0, 10.0), ("2024-01", "repeated_load"): (1, 1.0, 10.0), ("2024-02", "repeated_load"): (1, 1.0, 11.0),
        ("2024-01", "no_product"): (1, 2.0, 20.0), ("2024-01", "no_customer"): (1, 3.0, 30.0), ("2024-01", "no_cost"): (1, 4.0, 40.0),
        ("2024-01", "return"): (1, -1.0, -10.0), ("2024-01", "no_quantity"): (1, 0.0, 0.0),
    }


def test_actions_name_the_shortfall(spark):
    customers = spark.createDataFrame(
        # company: gross margin 50 %, contribution margin 30 %
        [("good", 100.0, 50.0, 5.0, 45.0), ("rebated", 100.0, 50.0, 20.0, 20.0), ("freight", 100.0, 50.0, 1.0, 25.0), ("none", 0.0, 0.0, 0.0, 0.0)],
        "customer_id string, net_revenue double, gross_profit double, rebates double, contribution double",
    )
    products = spark.createDataFrame(
        [("loss", 50.0, -5.0, 1.0, 1.0), ("units", 100.0, 10.0, 15.0, 5.0), ("both", 100.0, 10.0, 12.0, 14.0),
         ("half", 100.0, 10.0, None, 11.0), ("fine", 100.0, 10.0, 1.0, 1.0), ("open", 100.0, None, 1.0, 1.0)],
        "product_id string, net_revenue double, contribution double, oh_units double, oh_hours double",
    )
    found = {r["entity_id"]: r for r in profitability.profit_actions(customers, products).collect()}
    assert {k: (r["action"], round(r["shortfall"], 6), r["depends_on_basis"]) for k, r in found.items()} == {
        "rebated": ("renegotiate_rebate", 10.0, False), "freight": ("reprice", 5.0, False), "loss": ("discontinue", 5.0, False),
        "units": ("reprice", 5.0, True), "both": ("reprice", 4.0, False), "half": ("reprice", 1.0, False),
    }
    assert found["loss"]["shortfall_pct"] == 10.0 and {r["status"] for r in found.values()} == {"pending"}


def test_report_coverage(spark):
    findings = spark.createDataFrame(
        [(2, ["Rebate", "É 5"], 3), (1, ["rebate", "REBATE", None], 2), (3, None, 1), (4, ["straße"], 7)],
        "finding_id long, must_mention array<string>, weight long",
    )
    reports = spark.createDataFrame([(1, "The REBATEs of é 5"), (2, None), (3, "é\n5 rebate strasse")], "report_id long, report_text string")
    scored = coverage.keyword_coverage(coverage.finding_terms(reports, findings)).collect()
    assert sorted(map(tuple, scored)) == [(1, [1, 2, 3], 6, 13), (2, [3], 1, 13), (3, [1, 3], 3, 13)]

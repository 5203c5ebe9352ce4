"""marginlens: manufacturing margin and demand analytics as Spark jobs.

The package turns a star schema of invoice lines, production cost, freight,
rebate contracts, plant overhead, operating expense and budgets into a
line-grain margin layer and the reports, audits, variance bridges, demand
features, forecasts and scenario P&Ls built on it.  Every job is a DataFrame
plan: Catalyst prunes columns and pushes filters into the Parquet scans, and
executors do the work in parallel.
"""

from marginlens.session import build_session, shared_dir
from marginlens.sources.lake import Lake

__all__ = ["Lake", "build_session", "shared_dir"]

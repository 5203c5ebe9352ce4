"""Declared schemas of the raw star schema and the loader that reads them."""

from marginlens.sources.schemas import RAW_TABLES, schema_of
from marginlens.sources.lake import Lake

__all__ = ["RAW_TABLES", "Lake", "schema_of"]

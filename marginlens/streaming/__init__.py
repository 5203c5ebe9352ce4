"""Incremental refresh of the line-margin table as invoice files arrive."""

from marginlens.streaming.refresh import affected_periods, refresh_line_margin, start_line_margin_refresh

__all__ = ["affected_periods", "refresh_line_margin", "start_line_margin_refresh"]

"""Reusable relational operators built from DataFrame primitives."""

from marginlens.operators.dedup import first_row_per_key, one_row_per_key
from marginlens.operators.ranking import global_rank
from marginlens.operators.regression import ols_by_group
from marginlens.operators.allocation import allocate_pool

__all__ = ["allocate_pool", "first_row_per_key", "global_rank", "ols_by_group", "one_row_per_key"]

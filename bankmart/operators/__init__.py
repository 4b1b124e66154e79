"""Reusable relational steps built from DataFrame operations."""

from bankmart.operators.latest import latest_per_key
from bankmart.operators.lookup import lookup
from bankmart.operators.positions import highest_before, number_rows
from bankmart.operators.spread import spread_join
from bankmart.operators.windows import (
    calendar_lag,
    previous_value,
    share_within,
    top_k_per_group,
)

__all__ = [
    "calendar_lag", "highest_before", "latest_per_key", "lookup", "number_rows", "previous_value",
    "share_within", "spread_join", "top_k_per_group",
]

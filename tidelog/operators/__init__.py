"""Reusable DataFrame operators: record maps, tables, running aggregates, regrouping, as-of joins."""

from tidelog.operators.asof import asof_left_join
from tidelog.operators.records import flat_map_values, map_key_value, map_values, select_key
from tidelog.operators.running import Running, running_aggregates, time_bucket
from tidelog.operators.tables import as_of, changelog_to_table, latest_per_key

__all__ = [
    "Running",
    "as_of",
    "asof_left_join",
    "changelog_to_table",
    "flat_map_values",
    "latest_per_key",
    "map_key_value",
    "map_values",
    "running_aggregates",
    "select_key",
    "time_bucket",
]

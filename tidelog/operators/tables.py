"""Tables from streams and changelogs: latest value per key, snapshots, deletes.

A changelog is a keyed log where each record sets its key's value and a null
value deletes the key. Reading it as a table keeps, per key, the record last
in order; deletes are applied *after* choosing the last record, so a key
deleted and later set again is present with the later value.

``max_by`` is a partial (map-side) aggregate, so a hot key costs one row per
task before the shuffle, and it is idempotent: re-read copies of a record
cannot change the result.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: list[str]) -> Column:
    return F.struct(*[F.col(o) for o in order])


def latest_per_key(df: DataFrame, key: str, values: list[str], order: list[str]) -> DataFrame:
    """One row per non-null ``key`` with the ``values`` of its last row in ``order``."""
    last = F.max_by(F.struct(*[F.col(v) for v in values]), _order_struct(order))
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(last.alias("_last"))
            .select(key, *[F.col(f"_last.{v}").alias(v) for v in values]))


def changelog_to_table(changelog: DataFrame, key: str, value: str, order: list[str]) -> DataFrame:
    """Apply a changelog: last write per key wins, a null value deletes, null keys are skipped."""
    latest = latest_per_key(changelog, key, [value], order)
    return latest.where(F.col(value).isNotNull())


# A time text that already names its zone: Z, or an offset after the time of day.
_HAS_ZONE = re.compile(r"\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)$", re.IGNORECASE)
_DATE_ONLY = re.compile(r"\d{4}-\d{2}-\d{2}")


def moment(value) -> Column:
    """A point in time given as a timestamp, a Column, or ISO text (zone-less text is UTC; a date is its midnight)."""
    if isinstance(value, Column):
        return value.cast("timestamp")
    if isinstance(value, str):
        value = value.strip()
        if _DATE_ONLY.fullmatch(value):
            value += " 00:00:00"
        if not _HAS_ZONE.search(value):
            value += "+00:00"
    return F.lit(value).cast("timestamp")


def as_of(df: DataFrame, ts_col: str, at) -> DataFrame:
    """Rows with ``ts_col`` at or before ``at`` (see :func:`moment`); the filter reaches the scan."""
    return df.where(F.col(ts_col) <= moment(at))

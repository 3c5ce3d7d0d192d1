"""Encoders for output records: decimal text counts and compact JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compact JSON that keeps null fields (written as ``null``), matching the
# payloads other consumers of the output topics expect.
_JSON_OPTIONS = {"ignoreNullFields": "false"}


def decimal_text(count: Column) -> Column:
    """A count as decimal text: no sign, spaces or leading zeros."""
    return count.cast("bigint").cast("string")


def epoch_millis(ts: Column) -> Column:
    """A timestamp as epoch milliseconds (truncating sub-millisecond parts)."""
    return F.unix_millis(ts)


def balance_state_json(name: Column, balance: Column, latest_change_time: Column, count: Column) -> Column:
    """``{"name":N,"balance":B,"latestChangeTime":M,"count":C}`` with M in epoch milliseconds."""
    return F.to_json(
        F.struct(
            name.alias("name"),
            balance.cast("bigint").alias("balance"),
            epoch_millis(latest_change_time).alias("latestChangeTime"),
            count.cast("bigint").alias("count"),
        ),
        _JSON_OPTIONS,
    )


def colour_balance_json(colour: Column, balance: Column) -> Column:
    """``{"colour":C,"balance":B}``; C is ``null`` when the account has no colour."""
    return F.to_json(
        F.struct(colour.alias("colour"), balance.cast("bigint").alias("balance")),
        _JSON_OPTIONS,
    )

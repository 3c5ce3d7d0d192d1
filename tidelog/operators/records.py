"""Record-level operators on the ``key, value`` envelope.

These are the stateless steps of a stream job, written as DataFrame
transforms so they compose with ``df.transform`` and work unchanged on batch
and streaming DataFrames. Each takes any Column, so a caller's own
``pandas_udf`` fits where a built-in expression does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_values(df: DataFrame, fn: Column, value: str = "value") -> DataFrame:
    """Replace the value with ``fn`` (an expression over the row), keeping the key."""
    return df.withColumn(value, fn)


def select_key(df: DataFrame, fn: Column, key: str = "key") -> DataFrame:
    """Replace the key with ``fn``."""
    return df.withColumn(key, fn)


def flat_map_values(df: DataFrame, fn: Column, value: str = "value", pos: str = "pos") -> DataFrame:
    """One row per element of the array ``fn``; ``pos`` is the 0-based element index.

    Rows whose array is empty or null disappear. ``pos`` extends the record's
    order, so elements of one record keep their order downstream.
    """
    others = [c for c in df.columns if c != value]
    return df.select(*others, F.posexplode(fn).alias(pos, value))


def map_key_value(df: DataFrame, key_fn: Column, value_fn: Column,
                  key: str = "key", value: str = "value") -> DataFrame:
    """Replace key and value together (both computed from the original row)."""
    others = [c for c in df.columns if c not in (key, value)]
    return df.select(*others, key_fn.alias(key), value_fn.alias(value))

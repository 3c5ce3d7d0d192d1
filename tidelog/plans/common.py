"""Shared plan helpers: reading the four topics of a folder, time parameters, epoch floors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.tables import moment
from tidelog.sources.topics import read_topic, topic_path

TEXT_TOPIC = "text_input"
COLOUR_TOPIC = "colour_input"
PREFERENCE_TOPIC = "preference_changelog"
BALANCE_TOPIC = "balance_input"


def epoch() -> Column:
    """1970-01-01 00:00:00 UTC as a timestamp."""
    return F.lit("1970-01-01 00:00:00+00:00").cast("timestamp")


def read(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Read one topic export from a folder of exports."""
    return read_topic(spark, topic_path(folder, topic))


def floor_to_epoch_millis(ts: Column) -> Column:
    """Truncate to milliseconds and raise anything before 1970-01-01 UTC to the epoch."""
    return F.greatest(F.timestamp_millis(F.unix_millis(ts)), epoch())


def utc_day(ts: str | Column = "ts") -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def combine_one_row_results(parts: list[DataFrame]) -> DataFrame:
    """Put several one-row aggregates side by side, without a cross join.

    Each part is padded with null columns for the others, the parts are
    unioned, and a global ``max`` keeps each column's single value.
    """
    names = [c for p in parts for c in p.columns]
    types = {c: t for p in parts for c, t in zip(p.columns, [f.dataType for f in p.schema.fields])}
    padded = [p.select(*[F.col(c) if c in p.columns else F.lit(None).cast(types[c]).alias(c) for c in names])
              for p in parts]
    union = padded[0]
    for p in padded[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.max(c).alias(c) for c in names])

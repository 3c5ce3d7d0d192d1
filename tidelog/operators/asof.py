"""Stream-table left join *as of* each stream record.

Each stream record looks up the table's value at that moment: the last
changelog record for its key at or before the record, in log order. Later
table updates never revise earlier output, and a delete (null value) makes
the key absent again. This is the semantics of joining a stream to a table
that is itself fed by a changelog.

Spark has no as-of join, so it is composed: the stream rows and the
changelog rows are unioned, ordered by ``(ts, side, ...)`` with changelog
rows first on equal ``ts`` ("at or before"), and each stream row takes the
last non-null changelog entry before it. The scan is the skew-safe running
aggregate of :mod:`tidelog.operators.running`, so a hot key is split over
time buckets instead of landing in one task. The same pass can compute
running aggregates of the stream side (e.g. a running balance), which saves
a second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.running import Running, running_aggregates

SIDE = "_side"
TABLE_SIDE, STREAM_SIDE = 0, 1
_ENTRY = "_table_entry"
_FOUND = "_table_entry_asof"


def asof_left_join(stream: DataFrame, changelog: DataFrame, key: str, value: str, out: str,
                   order: list[str], stream_running: list[Running] | None = None,
                   dedupe_on: list[str] | None = None, bucket=None) -> DataFrame:
    """Left-join ``stream`` to the table built from ``changelog`` as of each stream row.

    Both inputs carry ``key`` and the ``order`` columns (the first must be the
    shared timestamp). ``changelog`` carries ``value`` (null deletes). Adds
    ``out`` to every stream row: the table's value for its key just then, or
    null. Stream rows with a null key are skipped, as a keyed stream skips
    them before any join. ``stream_running`` aggregates are computed over stream rows only, in
    the same pass. ``dedupe_on`` drops re-read copies of either input.
    """
    stream_running = stream_running or []
    stream_cols = stream.columns
    table_rows = changelog.select(
        F.col(key), *[F.col(o) for o in order],
        F.lit(TABLE_SIDE).alias(SIDE),
        F.struct(F.col(value).alias("v")).alias(_ENTRY),
    )
    extra = [c for c in stream_cols if c not in table_rows.columns]
    table_rows = table_rows.select(*table_rows.columns, *[F.lit(None).cast(stream.schema[c].dataType).alias(c)
                                                         for c in extra])
    stream_rows = stream.select(
        *[F.col(c) for c in stream_cols],
        F.lit(STREAM_SIDE).alias(SIDE),
        F.lit(None).cast("struct<v:string>").alias(_ENTRY),
    )
    both = stream_rows.unionByName(table_rows)
    full_order = [order[0], SIDE] + list(order[1:])
    scanned = running_aggregates(
        both, keys=[key], order=full_order,
        aggs=[Running(_FOUND, "last", _ENTRY)] + list(stream_running),
        bucket=bucket, dedupe_on=(list(dedupe_on) + [SIDE]) if dedupe_on else None)
    return (scanned.where(F.col(SIDE) == STREAM_SIDE)
            .select(*[F.col(c) for c in stream_cols], F.col(f"{_FOUND}.v").alias(out),
                    *[F.col(r.name) for r in stream_running]))

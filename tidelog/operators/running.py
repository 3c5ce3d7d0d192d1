"""Running (prefix) aggregates per key in log order, safe for hot keys.

A stream job's ``aggregate(...).toStream()`` emits the aggregate's value after
every record: a running aggregate per key. The direct Spark form,
``Window.partitionBy(key).orderBy(seq)``, sends every row of a key to one
task, and one key (a demo account, a common word, one of a handful of
colours) may hold a third of all rows.

This operator is a two-level segmented scan instead:

1. Each row gets a *bucket*, a coarse slice of the order (by default one
   minute of ``ts``). Rows are shuffled on ``(key, bucket)``, so a hot key is
   spread over as many tasks as it has buckets.
2. Each ``(key, bucket)`` is reduced to one partial row (sum, count, max,
   last); these small rows are scanned per key in bucket order to get each
   bucket's *carry-in*, the aggregate of all earlier buckets.
3. A window over ``(key, bucket)`` adds the in-bucket running value to the
   carry-in.

All aggregates used are associative, so the result equals the single
ordered fold. The bucket must be monotone in the order (rows of an earlier
bucket come first); a truncation of the leading ``ts`` order column is.

Most keys have few rows, and for them the partial rows are as many as the rows.
Where the rows can be read cheaply, :func:`hot_keys` counts them first; then
only hot keys go through the buckets, and all others through one window.

Optionally, re-read copies are dropped inside the same shuffle: copies
are identical rows, so they share key and bucket and meet in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

KINDS = ("sum", "count", "max", "min", "last")
BUCKET = "_bucket"
_BEFORE_ALL = -(1 << 62)
DEFAULT_BUCKET_SECONDS = 60
# Session setting for the default bucket width. A bucket should hold a
# few million rows of the hottest key at most: narrow it as data grows.
BUCKET_SECONDS_CONF = "spark.tidelog.bucketSeconds"


# A key with more rows than this is spread over tasks.
HOT_ROWS = 200_000


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column ``name`` = ``kind`` of ``col`` over earlier rows.

    ``inclusive`` includes the current row; ``kind="last"`` is the last
    non-null value in order. Nulls are ignored by every kind; ``count``
    counts non-null values.
    """

    name: str
    kind: str
    col: str
    inclusive: bool = True

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown running aggregate kind {self.kind!r}; expected one of {KINDS}")


def time_bucket(ts: str | Column, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """A bucket id that slices time into ``seconds``-long ranges."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(int(seconds) * 1_000_000)).cast("long")


def _partial(agg: Running, order: list[str], guard: Column | None = None) -> Column:
    c = F.col(agg.col)
    if guard is not None:
        c = F.when(guard, c)
    if agg.kind == "sum":
        return F.sum(c)
    if agg.kind == "count":
        return F.count(c)
    if agg.kind == "max":
        return F.max(c)
    if agg.kind == "min":
        return F.min(c)
    # last non-null value in order: max_by skips rows whose ordering is null
    return F.max_by(c, F.when(c.isNotNull(), F.struct(*[F.col(o) for o in order])))


def _carry(agg: Running, partial: Column, w: Window) -> Column:
    if agg.kind in ("sum", "count"):
        return F.sum(partial).over(w)
    if agg.kind == "max":
        return F.max(partial).over(w)
    if agg.kind == "min":
        return F.min(partial).over(w)
    return F.last(partial, ignorenulls=True).over(w)


def _in_bucket(agg: Running, w: Window) -> Column:
    c = F.col(agg.col)
    if agg.kind == "sum":
        return F.sum(c).over(w)
    if agg.kind == "count":
        return F.count(c).over(w)
    if agg.kind == "max":
        return F.max(c).over(w)
    if agg.kind == "min":
        return F.min(c).over(w)
    return F.last(c, ignorenulls=True).over(w)


def _combine(agg: Running, carry: Column, inside: Column) -> Column:
    if agg.kind == "count":
        return F.coalesce(carry, F.lit(0)).cast("long") + F.coalesce(inside, F.lit(0))
    if agg.kind == "sum":
        return F.when(carry.isNull() & inside.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(inside, F.lit(0)))
    if agg.kind == "max":
        return F.greatest(carry, inside)
    if agg.kind == "min":
        return F.least(carry, inside)
    return F.coalesce(inside, carry)


def hot_keys(df: DataFrame, keys: list[str], rows: int = HOT_ROWS) -> list[Row]:
    """The keys with more than ``rows`` rows. Reads ``df``, so call it on rows that are written already."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > rows).drop("_rows").dropna().collect()


def _whole_keys(df: DataFrame, keys: list[str], order: list[str], aggs: list[Running], earlier: DataFrame | None,
                copies: bool) -> DataFrame:
    """The running aggregates by one window per key, which starts with the key's earlier totals."""
    rows, carry_names = df.where(reduce(and_, [F.col(k).isNotNull() for k in keys])), [f"_c{i}" for i in range(len(aggs))]
    if earlier is not None:
        totals = earlier.select(*keys, *[F.col(a.name).alias(c) for a, c in zip(aggs, carry_names)], F.lit(False).alias("_is_row"))
        rows = rows.withColumn("_is_row", F.lit(True)).unionByName(totals, allowMissingColumns=True)
    if copies:
        # Copies share their key, so they meet in the shuffle that the window needs anyway.
        rows = rows.repartition(*keys).distinct()
    in_order = Window.partitionBy(*keys).orderBy(*(["_is_row"] if earlier is not None else []), *order)
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    strictly_before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    inside = [_in_bucket(a, upto if a.inclusive else strictly_before) for a in aggs]
    if earlier is None:
        return rows.select(*df.columns, *[i.alias(a.name) for a, i in zip(aggs, inside)])
    found = rows.select(*df.columns, "_is_row", *[
        _combine(a, F.first(c).over(upto), i).alias(a.name) for a, c, i in zip(aggs, carry_names, inside)])
    return found.where("_is_row").drop("_is_row")


def running_aggregates(df: DataFrame, keys: list[str], order: list[str], aggs: list[Running],
                       bucket: Column | None = None, dedupe_on: list[str] | None = None,
                       earlier: DataFrame | None = None, hot: list[Row] | None = None) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order`` (unique within a key) to ``df``.

    ``earlier`` lets the scan go on where another one ended: the totals of all
    rows before ``df``, from :func:`running_totals`.

    ``hot`` lists the keys to spread over tasks, from :func:`hot_keys`. Without it
    every key is spread.

    Rows whose key is null are not grouped and do not appear in the result.

    ``bucket`` defaults to slices of the first order column, which must then
    be a timestamp: one minute, or ``spark.tidelog.bucketSeconds`` when the
    session sets it. ``dedupe_on`` names columns identifying a row
    (such as ``partition, offset``); rows equal on them must be equal in
    every column (re-read copies), and are kept once. The result has
    ``df``'s columns plus one column per aggregate. Pass only the columns
    the result needs: the scan reads ``df`` once for both of its branches
    only when every input column is used downstream.
    """
    if hot is not None:
        if not hot:
            return _whole_keys(df, keys, order, aggs, earlier, bool(dedupe_on))
        values = [F.struct(*[F.lit(row[k]).cast(df.schema[k].dataType).alias(k) for k in keys]) for row in hot]
        is_hot = F.struct(*keys).isin(*values)
        others, spread = [(df.where(of), None if earlier is None else earlier.where(of)) for of in (~is_hot, is_hot)]
        return _whole_keys(others[0], keys, order, aggs, others[1], bool(dedupe_on)).unionByName(
            running_aggregates(spread[0], keys, order, aggs, bucket, dedupe_on, earlier=spread[1]))
    if bucket is None:
        seconds = df.sparkSession.conf.get(BUCKET_SECONDS_CONF, None) or DEFAULT_BUCKET_SECONDS
        bucket = time_bucket(order[0], int(seconds))
    part_keys = list(keys) + [BUCKET]
    # Rows with a null key belong to no group and are not aggregated. The
    # explicit filter also keeps both branches below identical (the join
    # would otherwise add it to one side only), so their shared shuffle is
    # computed once.
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    rows = df.where(not_null).withColumn(BUCKET, bucket).repartition(*part_keys)
    if dedupe_on:
        # Copies are equal in every column, so a hash-based distinct keeps
        # one of each; it needs no new shuffle (the rows are already
        # partitioned on a subset of the columns).
        rows = rows.distinct()

    partial_names = [f"_p{i}" for i in range(len(aggs))]
    carry_names = [f"_c{i}" for i in range(len(aggs))]
    # The first partial passes through a condition that is always true but
    # reads every input column (a hash is never below the smallest int), so
    # column pruning leaves both branches with the same shuffle input: Spark
    # then runs the scan, decode and shuffle once and reuses the output.
    every_column = F.hash(*[F.col(c) for c in df.columns]) >= F.lit(-2147483648)
    per_bucket = rows.groupBy(*part_keys).agg(
        *[_partial(a, order, every_column if i == 0 else None).alias(p)
          for i, (a, p) in enumerate(zip(aggs, partial_names))])
    if earlier is not None:
        per_bucket = per_bucket.unionByName(earlier.select(
            *keys, F.lit(_BEFORE_ALL).alias(BUCKET), *[F.col(a.name).alias(p) for a, p in zip(aggs, partial_names)]))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carries = per_bucket.select(
        *part_keys, *[_carry(a, F.col(p), before).alias(c) for a, p, c in zip(aggs, partial_names, carry_names)])

    joined = rows.join(carries, on=part_keys, how="left")
    ordering = [F.col(o) for o in order]
    upto = Window.partitionBy(*part_keys).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)
    strictly_before = Window.partitionBy(*part_keys).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, -1)
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[_combine(a, F.col(c), _in_bucket(a, upto if a.inclusive else strictly_before)).alias(a.name)
          for a, c in zip(aggs, carry_names)],
    )
    return out


def running_totals(df: DataFrame, keys: list[str], order: list[str], aggs: list[Running],
                   earlier: DataFrame | None = None) -> DataFrame:
    """The aggregates over all of ``df`` and everything ``earlier``, for each key in ``df``.

    One row per key with a column per aggregate, from which a later scan goes
    on. ``df`` holds each row once. Rows are combined before the shuffle, so a
    hot key costs a row per task.
    """
    not_null = [F.col(k).isNotNull() for k in keys]
    now = df.where(reduce(and_, not_null)).groupBy(*keys).agg(*[_partial(a, order).alias(a.name) for a in aggs])
    if earlier is None:
        return now
    both = now.withColumn("_now", F.lit(1)).unionByName(earlier.select(*keys, *[a.name for a in aggs], F.lit(0).alias("_now")))

    def merged(agg: Running) -> Column:
        c = F.col(agg.name)
        if agg.kind in ("sum", "count"):
            return F.sum(c)
        if agg.kind == "last":
            return F.max_by(c, F.when(c.isNotNull(), F.col("_now")))
        return F.max(c) if agg.kind == "max" else F.min(c)

    return (both.groupBy(*keys).agg(*[merged(a).alias(a.name) for a in aggs], F.max("_now").alias("_now"))
            .where("_now = 1").drop("_now"))

"""Ordered fold per key with a caller-supplied step function.

Some per-key logic is not a built-in aggregate (the step may branch on the
state, keep a history, compare against earlier values ...). This operator
applies any Python step ``(state, row) -> state`` per key in a given order,
from an initial state, and emits the state after each row.

Rows are hash-partitioned and sorted inside each partition (an external
sort that spills), then streamed through ``mapInPandas`` Arrow batch by
batch; only the current group's state is held in memory, carried across
batch boundaries.

Two modes:

* **sequential** (no ``combine``): a key's rows are folded in one pass, so a
  hot key costs one task's time (never more memory than one batch);
* **segmented** (with an associative ``combine`` whose identity is
  ``initial()``): rows are split by ``(key, time bucket)`` and folded from
  the identity in parallel; each bucket's summary is combined with those of
  earlier buckets (a key has at most as many as its time span has buckets)
  to get the bucket's carry-in; the bucket is then folded again starting
  from its carry-in. A hot key is spread over many tasks. If the hot keys are
  known, only they are split, and all others are folded in one pass.

States travel between phases as pickled bytes, so any Python value works.
"""

from __future__ import annotations

import itertools
import pickle
from collections import namedtuple
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidelog.operators.running import BUCKET, time_bucket
from tidelog.session import ship_package

_STATE = "_fold_state"
_HAS_STATE = "_has_state"


def _fold_groups(batches: Iterator[pd.DataFrame], group_cols: list[str], columns: list[str],
                 start: Callable[[Any], Any], step, emit_row, emit_group,
                 start_col: str | None = None) -> Iterator[pd.DataFrame]:
    """Fold rows sorted by ``group_cols`` group by group.

    ``start(value)`` gives a group's first state (``value`` from ``start_col``
    of its first row, or None); ``emit_row(row, state)`` and
    ``emit_group(group, state)`` build output rows (either may be None).
    """
    current, state, seen = None, None, False
    for pdf in batches:
        out = []
        groups = pdf[group_cols].itertuples(index=False, name=None)
        starts = pdf[start_col].tolist() if start_col else itertools.repeat(None)
        for row, group, first in zip(pdf[columns].itertuples(index=False, name="Row"), groups, starts):
            if not seen or group != current:
                if seen and emit_group is not None:
                    out.append(emit_group(current, state))
                current, state, seen = group, start(first), True
            state = step(state, row)
            if emit_row is not None:
                out.append(emit_row(row, state))
        if out:
            yield pd.DataFrame(out)
    if seen and emit_group is not None:
        yield pd.DataFrame([emit_group(current, state)])


def ordered_fold(df: DataFrame, key: str, order: list[str], initial: Callable[[], Any],
                 step: Callable[[Any, Any], Any], emit: Callable[[Any, Any], dict],
                 output_schema: T.StructType | str, combine: Callable[[Any, Any], Any] | None = None,
                 bucket_seconds: int = 3600, hot: list[Row] | None = None) -> DataFrame:
    """Fold rows per ``key`` in ``order``; emit one output row per input row.

    ``initial()`` builds a key's starting state; ``step(state, row)`` returns
    the next state (``row`` is a named tuple of ``df``'s columns);
    Rows with a null key belong to no key and are left out.
    ``emit(row, state)`` returns the output row (a dict matching
    ``output_schema``) for the state after ``row``. With ``combine(a, b)``
    (associative, ``initial()`` its identity, and ``step(s, r) ==
    combine(s, step(initial(), r))``) the fold runs segmented over
    ``bucket_seconds`` slices of the first order column, which must then be a
    timestamp. ``hot`` lists the keys that need this, from
    :func:`tidelog.operators.running.hot_keys`; without it all keys are split.
    """
    ship_package(df.sparkSession)
    columns = df.columns
    df = df.filter(F.col(key).isNotNull())
    if combine is not None and hot:
        is_hot = F.col(key).isin([row[key] for row in hot])
        whole, split = [ordered_fold(df.where(of), key, order, initial, step, emit, output_schema, how, bucket_seconds)
                        for of, how in ((~is_hot, None), (is_hot, combine))]
        return whole.unionByName(split)
    if combine is None or hot is not None:
        def sequential(batches):
            return _fold_groups(batches, [key], columns, lambda _: initial(), step, emit, None)
        return df.repartition(key).sortWithinPartitions(key, *order).mapInPandas(sequential, output_schema)

    part = [key, BUCKET]
    # One shuffle on (key, bucket) feeds both the summaries and the re-fold.
    rows = df.withColumn(BUCKET, time_bucket(order[0], bucket_seconds)).repartition(*part)

    def summarise(batches):
        return _fold_groups(batches, part, columns, lambda _: initial(), step, None,
                            lambda g, s: {key: g[0], BUCKET: int(g[1]), _STATE: pickle.dumps(s)})

    summary_schema = T.StructType([df.schema[key], T.StructField(BUCKET, T.LongType()),
                                   T.StructField(_STATE, T.BinaryType())])
    summaries = rows.sortWithinPartitions(*part, *order).mapInPandas(summarise, summary_schema)

    def carry_ins(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BUCKET)
        acc, out = initial(), []
        for blob in pdf[_STATE]:
            out.append(pickle.dumps(acc))
            acc = combine(acc, pickle.loads(blob))
        return pd.DataFrame({key: pdf[key].values, BUCKET: pdf[BUCKET].values, _STATE: out})

    carries = summaries.groupBy(key).applyInPandas(carry_ins, summary_schema)
    with_carry = rows.join(carries, on=part, how="left").sortWithinPartitions(*part, *order)

    def refold(batches):
        return _fold_groups(batches, part, columns, pickle.loads, step, emit, None, start_col=_STATE)

    return with_carry.select(*columns, BUCKET, _STATE).mapInPandas(refold, output_schema)


def fold_onwards(df: DataFrame, key: str, order: list[str], state: T.StructType, initial: tuple,
                 step: Callable[[Any, Any, Any], tuple], earlier: DataFrame | None = None) -> DataFrame:
    """Fold rows per ``key`` in ``order``, going on from saved states; each row gets the state after it.

    ``state`` names and types the state's fields, which become columns.
    ``initial`` is the state of a new key and ``step(key, row, state)`` gives the
    next one, where ``row`` and ``state`` are named tuples. ``earlier`` has a row
    with ``key`` and the state's fields for each key seen before, as
    :func:`last_states` returns them. A step may depend on everything before it,
    so each key is folded in one task; rows stream through it in batches.
    """
    ship_package(df.sparkSession)
    fields, columns = state.names, df.columns
    rows = df.where(F.col(key).isNotNull()).withColumn(_HAS_STATE, F.lit(False))
    rows = rows.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in state.fields])
    if earlier is not None:
        known = earlier.select(key, *fields).join(rows.select(key).distinct(), key, "left_semi")
        rows = rows.unionByName(known.withColumn(_HAS_STATE, F.lit(True)), allowMissingColumns=True)
    result = T.StructType([*df.schema.fields, *state.fields])
    arrow, Row, State = to_arrow_schema(result), namedtuple("Row", columns), namedtuple("State", fields)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, now = None, State(*initial)
        for batch in batches:
            given = dict(zip(batch.schema.names, [c.to_pylist() for c in batch.columns]))
            out = []
            for name, has_state, row, saved in zip(given[key], given[_HAS_STATE], zip(*[given[c] for c in columns]),
                                                   zip(*[given[f] for f in fields])):
                if name != current:
                    current, now = name, State(*initial)
                if has_state:
                    now = State(*saved)
                else:
                    now = State(*step(name, Row(*row), now))
                    out.append((*row, *now))
            arrays = [pa.array(c, f.type) for c, f in zip(zip(*out) if out else [()] * len(arrow), arrow)]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    # The saved state comes before the key's rows.
    in_order = rows.repartition(key).sortWithinPartitions(key, F.desc(_HAS_STATE), *order)
    return in_order.mapInArrow(fold, result)


def last_states(folded: DataFrame, key: str, order: list[str], state: T.StructType) -> DataFrame:
    """Each key's state after its last row of :func:`fold_onwards`."""
    last = F.max_by(F.struct(*state.names), F.struct(*order)).alias("_last")
    return folded.groupBy(key).agg(last).select(key, "_last.*")

"""Operators against brute-force models: running scans, as-of joins, regrouping, folds."""

import random

from pyspark.sql import functions as F

from conftest import at
from tidelog.operators.asof import asof_left_join
from tidelog.operators.fold import ordered_fold
from tidelog.operators.running import Running, running_aggregates, time_bucket
from tidelog.operators.tables import changelog_to_table, latest_per_key


def _events(seed=7, n=600):
    """Random events with one hot key, ties in time, nulls and exact copies."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 9)}"
        value = None if rnd.random() < 0.1 else rnd.randint(-50, 100)
        rows.append((key, at(rnd.randint(0, 3600)), rnd.randint(0, 2), i, value))
    rows += rnd.sample(rows, 30)  # re-read copies
    return rows


def _brute(rows, inclusive=True):
    seen, out = set(), {}
    by_key = {}
    for r in sorted(set(rows), key=lambda r: (r[1], r[2], r[3])):
        if (r[2], r[3]) in seen:
            continue
        seen.add((r[2], r[3]))
        by_key.setdefault(r[0], []).append(r)
    for key, rs in by_key.items():
        total, count, mx, last = None, 0, None, None
        for r in rs:
            before = (total, count, mx, last)
            v = r[4]
            if v is not None:
                total = (total or 0) + v
                count += 1
                mx = v if mx is None else max(mx, v)
                last = v
            out[(r[2], r[3])] = (total, count, mx, last) if inclusive else before
    return out


def test_running_aggregates_match_sequential_fold(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "k string, ts timestamp, partition int, offset long, v int")
    for inclusive in (True, False):
        aggs = [Running("s", "sum", "v", inclusive), Running("c", "count", "v", inclusive),
                Running("m", "max", "v", inclusive), Running("l", "last", "v", inclusive)]
        for bucket in (None, time_bucket("ts", 300), F.lit(0)):
            got = running_aggregates(df, ["k"], ["ts", "partition", "offset"], aggs, bucket=bucket,
                                     dedupe_on=["partition", "offset"]).collect()
            expected = _brute(rows, inclusive)
            assert len(got) == len(expected)
            for r in got:
                assert (r.s, r.c, r.m, r.l) == expected[(r.partition, r.offset)]


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(3)
    stream = [(rnd.choice("abc"), at(rnd.randint(0, 500)), 0, i, rnd.randint(1, 9)) for i in range(200)]
    table = [(rnd.choice("abcd"), at(rnd.randint(0, 500)), 1, i, rnd.choice(["red", "blue", None]))
             for i in range(80)]
    s = spark.createDataFrame(stream, "name string, ts timestamp, partition int, offset long, amount int")
    t = spark.createDataFrame(table, "name string, ts timestamp, partition int, offset long, colour string")
    got = {(r.partition, r.offset): (r.colour, r.total) for r in asof_left_join(
        s, t, "name", "colour", "colour", ["ts", "partition", "offset"],
        stream_running=[Running("total", "sum", "amount")], bucket=time_bucket("ts", 60)).collect()}
    for name, ts, p, o, _ in stream:
        entries = sorted([x for x in table if x[0] == name and x[1] <= ts], key=lambda x: (x[1], x[2], x[3]))
        colour = entries[-1][4] if entries else None
        total = sum(x[4] for x in stream if x[0] == name and (x[1], x[2], x[3]) <= (ts, p, o))
        assert got[(p, o)] == (colour, total)


def test_changelog_table_applies_deletes_after_last_write(spark):
    log = [("a", "red", 1), ("a", None, 2), ("b", "blue", 3), ("c", None, 4), ("c", "green", 5),
           (None, "x", 6), ("b", "blue", 3)]
    df = spark.createDataFrame(log, "key string, value string, offset long")
    table = {r.key: r.value for r in changelog_to_table(df, "key", "value", ["offset"]).collect()}
    assert table == {"b": "blue", "c": "green"}
    latest = {r.key: r.value for r in latest_per_key(df, "key", ["value"], ["offset"]).collect()}
    assert latest == {"a": None, "b": "blue", "c": "green"}


def test_ordered_fold_carries_state_per_key(spark):
    rows = [("x", i, i % 7) for i in range(50)] + [("y", i, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, seq long, v long").repartition(3)
    out = ordered_fold(
        df, "k", ["seq"], initial=lambda: 0, step=lambda s, r: s * 2 % 1000 + r.v,
        emit=lambda r, s: {"k": r.k, "seq": r.seq, "state": s}, output_schema="k string, seq long, state long")
    got = {(r.k, r.seq): r.state for r in out.collect()}
    for k in ("x", "y"):
        s = 0
        for key, seq, v in rows:
            if key == k:
                s = s * 2 % 1000 + v
                assert got[(k, seq)] == s


def test_segmented_fold_equals_sequential(spark):
    rnd = random.Random(11)
    rows = [("hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 4)}", at(rnd.randint(0, 20000)), i,
             rnd.randint(1, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, seq long, v long")
    schema = "k string, seq long, total long, peak long"
    kwargs = dict(key="k", order=["ts", "seq"], initial=lambda: (0, 0),
                  step=lambda s, r: (s[0] + r.v, max(s[1], r.v)),
                  emit=lambda r, s: {"k": r.k, "seq": r.seq, "total": s[0], "peak": s[1]}, output_schema=schema)
    sequential = {(r.k, r.seq): (r.total, r.peak) for r in ordered_fold(df, **kwargs).collect()}
    segmented = {(r.k, r.seq): (r.total, r.peak) for r in ordered_fold(
        df, combine=lambda a, b: (a[0] + b[0], max(a[1], b[1])), bucket_seconds=600, **kwargs).collect()}
    assert segmented == sequential and len(sequential) == len(rows)

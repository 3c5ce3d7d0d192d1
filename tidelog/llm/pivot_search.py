"""Exact top-k search by inner product over an index of distances to pivots.

Vectors are keyed by their nearest pivot and their distance to it, and each
pivot's vectors are cut into annuli of near-equal size. A query first searches
the annulus it falls into, which gives it a score to beat. By the triangle
inequality an annulus can hold nothing nearer than the gap between its
distances and the query's; annuli whose gap rules out a better score are never
visited. What remains is searched in blocks, so the answer is exact.

Inner products become distances by one more coordinate that lifts all vectors
to the same length (queries have zero there).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.common import written
from tidelog.session import ship_package

TOP = 5
STEPS = 256

# The index: pivots drawn from the vectors, annuli of each pivot, and rows or queries in one block.
PIVOTS = 16
ANNULI = 8
BLOCK = 20_000


def quantised(vectors: DataFrame, vector: str, steps: int = STEPS) -> DataFrame:
    """``id`` and ``v`` (array of floor(steps * x)) of rows with an id and finite components only; repeats count once."""
    x = F.col(vector)
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return vectors.filter(F.col("id").isNotNull() & x.isNotNull() & finite) \
        .select("id", F.transform(x, lambda c: F.floor(c.cast("double") * steps)).alias("v")).distinct()


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Arrow lists of integers as rows of a matrix; shorter vectors end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(0, int)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; by floating point where no sum can lose a digit."""
    largest = lambda m: float(np.abs(m).max(initial=0))
    if largest(a) * largest(b) * max(1, a.shape[1]) < 2 ** 53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _part_of(ids: np.ndarray, parts: int) -> np.ndarray:
    """A part from 0 for each id. Ids are mixed first, as they may all be multiples of one number."""
    x = ids.astype(np.int64).view(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) % np.uint64(parts)).astype(np.int32)


def top_k(vectors: DataFrame, is_query: Column, k: int = TOP, pivots: int = PIVOTS, annuli: int = ANNULI,
          block: int = BLOCK) -> DataFrame:
    """The ``k`` largest inner products of each query with every other id, ties to the smaller id.

    ``vectors`` has ``id`` and ``v`` as :func:`quantised` gives them;
    ``is_query`` marks the queries. Returns query_id, rank, id, score. Only the
    pivots and the annuli's borders (both of fixed number) reach the driver.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    out = "query_id long, id long, score long"
    rows = written(vectors.withColumn("is_query", F.coalesce(is_query, F.lit(False))), "vectors")
    squares = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    width, longest = rows.agg(F.max(F.size("v")), F.max(squares)).first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(pivots).select("v").toArrow()
    lift = lambda m: np.sqrt(np.maximum(0, longest - (m.astype(float) ** 2).sum(1)))
    centres = _matrix(sample.column(0), width).astype(float)
    centres = np.column_stack([centres, lift(centres)])

    def to_centres(m: np.ndarray, last: np.ndarray) -> np.ndarray:
        lifted = np.column_stack([m.astype(float), last])
        square = (lifted ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * lifted @ centres.T
        return np.sqrt(np.maximum(0, square))

    def place(batches):
        for b in batches:
            m = _matrix(b.column(1), width)
            far = to_centres(m, lift(m))
            pivot = far.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(pivot.astype(np.int32)), pa.array(far[np.arange(len(m)), pivot])],
                ["id", "v", "is_query", "pivot", "distance"])

    placed = written(rows.mapInArrow(place, "id long, v array<long>, is_query boolean, pivot int, distance double"),
                     "vector-index")
    cuts = {r.pivot: sorted(set(r.cuts)) for r in placed.groupBy("pivot").agg(F.percentile_approx(
        "distance", [i / annuli for i in range(1, annuli)]).alias("cuts")).collect()}
    # The annulus of a row: how many of its pivot's borders lie below its distance.
    borders = F.element_at(F.create_map(*[F.lit(x) for p, c in cuts.items() for x in (p, F.array(*map(F.lit, c)))]),
                           F.col("pivot"))
    ring = F.size(F.filter(borders, lambda c: c < F.col("distance")))
    placed = placed.withColumn("ring", ring)
    catalogue = placed.groupBy("pivot", "ring").agg(
        F.count("*").alias("n"), F.count_if("is_query").alias("queries"),
        F.min("distance").alias("low"), F.max("distance").alias("high")).toPandas()
    n_queries = int(catalogue.queries.sum())
    # Full annuli and query sets are split, and every part of the one meets every part of the other.
    catalogue["parts"] = -(-catalogue.n // block)
    query_parts = max(1, -(-n_queries // block))
    key = ["pivot", "ring", "part", "query_part"]
    parts = reduce(lambda e, r: e.when((F.col("pivot") == int(r.pivot)) & (F.col("ring") == int(r.ring)), int(r.parts)),
                   [r for r in catalogue.itertuples() if r.parts > 1], F.when(F.lit(False), 1)).otherwise(1)
    stored = placed.select("id", "v", "pivot", "ring", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"),
                           F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))).alias("query_part"))
    low, high = catalogue.low.to_numpy(), catalogue.high.to_numpy()
    pivot, rings, counts = (catalogue[c].to_numpy() for c in ("pivot", "ring", "parts"))

    def visits(first: bool):
        """Each query with the annuli to search: its own at first, then all others that may hold a better score."""
        def choose(batches):
            for b in batches:
                m = _matrix(b.column(1), width)
                far = to_centres(m, np.zeros(len(m)))
                gap = np.maximum(0, np.maximum(low - far[:, pivot], far[:, pivot] - high))
                if first:
                    take = np.zeros(gap.shape, bool)
                    take[np.arange(len(m)), (gap + far[:, pivot] * 1e-6).argmin(1)] = True
                else:
                    best = ((m.astype(float) ** 2).sum(1)[:, None] + longest - gap ** 2) / 2
                    to_beat = b.column(2).to_numpy(zero_copy_only=False)
                    take = ~(best * (1 + 1e-9) + 1 < to_beat[:, None])
                q, a = np.nonzero(take)
                q, a = np.repeat(q, counts[a]), np.repeat(a, counts[a])
                part = np.arange(len(a)) - np.searchsorted(a + q * len(low), a + q * len(low))
                ids = b.column(0).to_numpy()
                names = {"query_id": pa.array(ids[q]), "q": b.column(1).take(pa.array(q)), "pivot": pivot[a],
                         "ring": rings[a], "part": part.astype(np.int32), "query_part": _part_of(ids[q], query_parts)}
                yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in names.values()],
                                                 list(names))
        return choose

    def search(queries: pa.Table, found: pa.Table) -> pa.Table:
        ids, asked = found.column("id").to_numpy(), queries.column("query_id").to_numpy()
        got = []
        if len(ids) and len(asked):
            order = np.argsort(ids, kind="stable")
            ids, data = ids[order], _matrix(found.column("v"), width)[order]
            q = _matrix(queries.column("q"), width)
            for at in range(0, len(q), 256):
                scores = _products(q[at:at + 256], data)
                own = asked[at:at + 256, None] == ids
                for i, row in enumerate(scores):
                    keep = np.flatnonzero(~own[i])
                    if len(keep) > k:
                        edge = np.partition(row[keep], len(keep) - k)[len(keep) - k]
                        above, level = keep[row[keep] > edge], keep[row[keep] == edge]
                        keep = np.concatenate([above, level[:k - len(above)]])
                    got.append((np.full(len(keep), asked[at + i]), ids[keep], row[keep]))
        columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in (zip(*got) if got else ([], [], []))]
        return pa.table(columns, names=["query_id", "id", "score"])

    def searched(chosen: DataFrame) -> DataFrame:
        return chosen.groupBy(*key).cogroup(stored.groupBy(*key)).applyInArrow(search, out)

    spread = "query_id long, q array<long>, pivot int, ring int, part int, query_part int"
    queries = rows.filter("is_query").select("id", "v")
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    first = searched(queries.mapInArrow(visits(True), spread))
    to_beat = first.withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") == k) \
        .select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("to_beat"))
    told = queries.join(to_beat, "id", "left").select("id", "v", F.coalesce("to_beat", F.lit(float("-inf"))).alias("to_beat"))
    return searched(told.mapInArrow(visits(False), spread)).distinct() \
        .withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest inner product of quantised components."""
    table = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    vectors = quantised(table.select(F.col("vec_id").alias("id"), "embedding"), "embedding")
    return top_k(vectors, F.col("id") % 50 == 0).withColumnRenamed("id", "vec_id")

"""SimHash near-duplicates, linked exactly by sharded vantage-point trees.

Texts with few differing shingles have fingerprints that differ in few bits.
All pairs of fingerprints within the largest distance are found like this:

1. A fingerprint is cut into three blocks. Two fingerprints within 4 bits
   differ by at most one bit in some block, so each block gets its own tree.
2. A tree deals fingerprints out by Hamming distance: at every node those
   within a set distance of the node's vantage point go one way, the others
   the other way. By the triangle inequality two blocks one bit apart can only
   part where the nearer lies on the boundary; those on it go both ways. So
   each close pair meets in at least one leaf.
3. A leaf is searched by growing clusters from one fingerprint at a time. What
   a cluster has reached is not compared again, so leaves full of copies are
   cheap, and a leaf emits a spanning forest and never all its pairs.

Trees over whole fingerprints prune almost nothing, since random 64-bit values
lie 32 +- 4 bits apart; a block's radius of one bit keeps the boundary thin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.common import read_documents, written
from tidelog.llm.components import connected
from tidelog.session import ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4

# Fingerprints per leaf that the depth of the trees aims at.
LEAF_SIZE = 400

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit i is set if over half of its shingles' XXH64 hashes (seed 42) have bit i set.

    A-Z are lower-cased. Shingles are runs of words joined by spaces, repeats
    included; a text with fewer words is one shingle, and one without words has
    fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle_words - 1:].tolist() or [len(line)]
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    hashes = np.array([xxh64_intdigest(line[a:b], 42) for a, b in zip(first, last)], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 8192):
        bits = np.unpackbits(hashes[part:part + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed long) of every row; null texts count as empty."""
    ship_package(docs.sparkSession)

    def compute(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
        return pa.array(values.view(np.int64))

    # Marked non-deterministic only so that the optimizer never runs it twice for one row.
    return docs.select("doc_id", F.arrow_udf(compute, "long").asNondeterministic()("text").alias("fingerprint"))


def _vantage_points(nodes: np.ndarray, block: int) -> np.ndarray:
    """A fixed pseudo-random fingerprint for each tree node."""
    x = (nodes.astype(np.uint64) + np.uint64(block << 40)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


def leaves(values: np.ndarray, depth: int, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """For 64-bit values, the (leaf, position in ``values``) pairs of every leaf each value belongs to."""
    blocks = 3
    radius = max_bits // blocks
    found = []
    edges = [64 * i // blocks for i in range(blocks + 1)]
    for block, (low, high) in enumerate(zip(edges, edges[1:])):
        mask = np.uint64((1 << high) - (1 << low))
        half = (high - low - 1) // 2
        at, nodes = np.arange(len(values)), np.ones(len(values), np.int64)
        for _ in range(depth):
            distance = np.bitwise_count((values[at] ^ _vantage_points(nodes, block)) & mask).astype(np.int64)
            inside = distance <= half
            # A partner outside is at most `radius` bits farther from the vantage point.
            both = inside & (distance + radius > half)
            at = np.concatenate([at, at[both]])
            nodes = np.concatenate([2 * nodes + ~inside, 2 * nodes[both] + 1])
        found.append((nodes * blocks + block, at))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def forest(values: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links (value, root) that join all distinct values connected by steps of at most ``max_bits`` bits."""
    members, roots = [], []
    rest = values
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        frontier = np.array([root])
        while len(frontier) and len(rest):
            block, frontier = frontier[:64], frontier[64:]
            near = (np.bitwise_count(block[:, None] ^ rest) <= max_bits).any(0)
            if near.any():
                reached, rest = rest[near], rest[~near]
                frontier = np.concatenate([frontier, reached])
                members.append(reached)
                roots.append(np.full(len(reached), root))
    nothing = np.zeros(0, values.dtype)
    return np.concatenate([nothing, *members]), np.concatenate([nothing, *roots])


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, leaf_size: int = LEAF_SIZE) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``max_bits`` (at most 5) bits.

    The links are a spanning forest per leaf, so two values are connected by
    them exactly when steps of at most ``max_bits`` lead from one to the other.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must lie between 0 and 5: each of three blocks is searched within one bit")
    ship_package(distinct.sparkSession)
    depth = max(0, int(np.ceil(np.log2(max(1, distinct.count()) / leaf_size))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            leaf, at = leaves(values.view(np.uint64), depth, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(values[at])], ["leaf", "fingerprint"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by leaf; the last leaf of a batch may go on in the next.
        leaf, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            leaf = np.concatenate([leaf, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy()])
            if not len(leaf):
                continue
            whole = int(np.searchsorted(leaf, leaf[-1]))
            yield from _forests(leaf[:whole], values[:whole], max_bits)
            leaf, values = leaf[whole:], values[whole:]
        yield from _forests(leaf, values, max_bits)

    return (distinct.select("fingerprint").mapInArrow(deal, "leaf long, fingerprint long")
            .repartition("leaf").sortWithinPartitions("leaf")
            .mapInArrow(search, "a long, b long").distinct())


def _forests(leaf: np.ndarray, values: np.ndarray, max_bits: int) -> Iterator[pa.RecordBatch]:
    cuts = np.flatnonzero(np.diff(leaf)) + 1
    found = [forest(part, max_bits) for part in np.split(values.view(np.uint64), cuts)]
    links = [np.concatenate(side).view(np.int64) for side in zip(*found)]
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in links], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` and ``component_id``: the smallest id reachable over links.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked.
    Equal fingerprints are one node of the graph, so copies cost nothing more.
    Rows with a null id stay in the result and never give a component its id.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    nodes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-nodes")
    links = linked_fingerprints(nodes, max_bits)
    groups = connected(links)
    named = nodes.join(groups, nodes.fingerprint == groups.node, "left") \
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = written(named.join(ids, "component").select("fingerprint", "component_id"), "fingerprint-components")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Ids may repeat or be missing, so rows get numbers of their own, which are
    written to stay the same. Rows without an id come last in their group.
    """
    # The row travels as one value, so its columns may have any names.
    rows = written(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "numbered-documents")
    key = F.struct(F.col("row.doc_id").isNull().alias("missing"), F.col("row.doc_id").alias("id"), "number")
    found = near_duplicates(rows.select(key.alias("doc_id"), F.col("row.text").alias("text")), shingle_words, max_bits)
    return rows.join(found.filter("doc_id != component_id").select("doc_id.number"), "number", "left_anti").select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, folder)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

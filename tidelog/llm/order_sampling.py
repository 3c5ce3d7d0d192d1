"""Mix sources to target weights by Pareto order sampling.

Every document gets an expected number of copies. Its whole part is certain;
the fraction left is an inclusion probability. Documents are ranked by their
random odds divided by their inclusion odds, and each source keeps the ranks
whose words add up to what its target still lacks: a sample of fixed size with
unequal probabilities. The random numbers are hashes of the ids, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.common import WORD, read_documents, written

# The default recipe: weights dealt to the sources in order of their names, the share of all
# words that the mix holds, and how often one document may be taken.
WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0

# A source's ranks are cut by two rounds of this many bins, then row by row inside one bin.
BINS = 256


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """Target size of each source, from rows of ``source`` and ``size``.

    Sources sorted by code point (null last) get the weights in turn. They
    share ``total_share`` of all sizes by weight, but none gets more than
    ``most_copies`` times its size; the excess is shared again by weight. The
    windows below see one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    everything = Window.partitionBy()
    # In order of how soon a source is full, the share per weight that remains for it and those after it.
    by_fill = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    left = F.lit(total_share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    return (sources
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place))
            .withColumn("full", F.col("source_size") * F.lit(most_copies))
            .withColumn("per_weight", left / F.sum("weight").over(after))
            # It rises while sources fill up and falls after the first that does not.
            .withColumn("level", F.max("per_weight").over(everything))
            .select("source", "source_size", F.least(F.col("full"), F.col("weight") * F.col("level")).alias("target")))


def uniform(*keys: Column, seed: int = 0) -> Column:
    """A number strictly between 0 and 1 that depends only on the keys."""
    return (F.shiftrightunsigned(F.xxhash64(*keys, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def order_sample(docs: DataFrame, expected: Column, seed: int = 0) -> DataFrame:
    """Add ``copies`` to rows of ``doc_id``, ``source`` and ``size``: how often the mix takes each.

    ``expected`` is a row's expected number of copies. Within a source the
    words taken differ from the sum of ``expected * size`` by at most half of
    one document. Ranks are cut by sums over bins, so no task holds a source.
    A null or zero expectation, or a size of zero, adds no copy by chance.
    Equal ids with equal sizes are ranked in any order, which gives the same rows.
    """
    u = uniform(F.col("doc_id"), F.col("size"), seed=seed)
    part = F.col("_expected") - F.floor("_expected")
    odds = (u / (1 - u)) / (part / (1 - part))
    ranked = (docs.withColumn("_expected", F.coalesce(expected, F.lit(0.0)))
              .withColumn("_part", F.when(F.col("size") > 0, part).otherwise(F.lit(0.0)))
              # Odds from 0 to infinity, as a number from 0 to 1 in the same order.
              .withColumn("_rank", F.when(F.col("_part") > 0, odds / (1 + odds))))
    chance = ranked.filter("_rank is not null")
    # Per source: ranks below `low` are taken and add up to `taken`; the cut lies in [low, low + width).
    cut = chance.groupBy("source").agg(F.sum(F.col("_part") * F.col("size")).alias("wanted")) \
        .select(F.col("source").alias("_source"), "wanted", F.lit(0.0).alias("low"), F.lit(0.0).alias("taken"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    width = 1.0
    for _ in range(2):
        width /= BINS
        place = F.floor((F.col("_rank") - F.col("low")) / width)
        bins = (chance.join(cut, same).withColumn("bin", place).filter(f"bin >= 0 and bin < {BINS}")
                .groupBy("_source", "bin").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"),
                                               F.first("low").alias("low"), F.first("taken").alias("taken")))
        up_to = Window.partitionBy("_source").orderBy("bin")
        bins = bins.withColumn("after", F.col("taken") + F.sum("words").over(up_to))
        # The cut is in the first bin that reaches the wanted size, or in the last bin of all.
        reached = F.struct(F.col("after") < F.col("wanted"),
                           F.when(F.col("after") < F.col("wanted"), -F.col("bin")).otherwise(F.col("bin")))
        cut = bins.groupBy("_source").agg(F.min_by(
            F.struct("wanted", (F.col("low") + F.col("bin") * width).alias("low"),
                     (F.col("after") - F.col("words")).alias("taken")), reached).alias("at")).select("_source", "at.*")
    placed = ranked.join(cut, same, "left")
    inside = F.col("_rank") - F.col("low")
    near = placed.filter((inside >= 0) & (inside < width))
    order = Window.partitionBy("_source").orderBy("_rank", "doc_id", "size")
    # A document goes in if at least half of it lies before the wanted size.
    last = near.withColumn("middle", F.col("taken") + F.sum("size").over(order) - F.col("size") / 2) \
        .filter("middle <= wanted").groupBy("_source").agg(F.max("_rank").alias("last"))
    chosen = placed.drop("_source").join(last, same, "left")
    by_chance = F.coalesce((F.col("_rank") < F.col("low")) | (F.col("_rank") <= F.col("last")), F.lit(False))
    return chosen.select(*docs.columns, (F.floor("_expected") + by_chance.cast("long")).alias("copies"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
        most_copies: float = MOST_COPIES, seed: int = 0) -> DataFrame:
    """Copies of each document in a mix of all sources, from ``doc_id``, ``source`` and ``text``.

    Returns doc_id, source, size (words; null text: 0), source_size, target
    (both of its source) and copies. An empty table gives no rows.
    """
    sizes = written(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                                .cast("long").alias("size")), "mix-sizes")
    targets = source_targets(sizes, weights, total_share, most_copies).withColumnRenamed("source", "_name")
    planned = sizes.join(targets, F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
    return order_sample(planned, F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")), seed)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by the default recipe: the words taken from each, repeats counted."""
    return mix(read_documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def mixed(docs: DataFrame, **recipe) -> DataFrame:
    """The documents of a mix: each row as often as the mix takes it, with its columns.

    ``recipe`` goes to :func:`mix`. Rows that share an id are taken alike; rows
    without one are told apart by their texts.
    """
    key = F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text"))
    copies = mix(docs.select(key.alias("doc_id"), "source", "text"), **recipe) \
        .groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").cast("int").alias("copies")).filter("copies > 0")
    # The row travels as one value, so its columns may have any names.
    taken = docs.select(F.struct("*").alias("row"), key.alias("key")).join(copies, "key")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")

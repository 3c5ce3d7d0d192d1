"""The word-count job: tokenize text lines and count words.

Lines are lowercased and split on runs of non-word characters (see
:mod:`tidelog.functions.text`); every occurrence counts, and the same line
posted again under another offset counts again. Re-read copies of a record
count once.

Scale notes:

* final counts use partial aggregation, so even the most frequent word costs
  one row per task before the shuffle;
* the per-occurrence update stream uses the time-bucketed running scan, so a
  hot word is split over many tasks;
* distinct and frequent words have sketch-based forms (HyperLogLog++ and a
  frequent-items sketch) that run in bounded memory per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.encode import decimal_text
from tidelog.functions.text import is_wordless
from tidelog.functions.text import words as split_words
from tidelog.operators.running import Running, running_aggregates
from tidelog.plans.common import TEXT_TOPIC, combine_one_row_results, read, utc_day
from tidelog.sinks.records import write_records
from tidelog.sources.topics import RECORD_ID, drop_copies, repeated_records

TOP_N = 100
# Relative standard deviation of the HyperLogLog++ distinct-word estimate;
# three deviations stay within a 3% error.
DISTINCT_RSD = 0.01
# Frequent words: report at SUPPORT of all words, never below SUPPORT / 2,
# each estimate within SUPPORT / 2 of the truth.
SUPPORT = 0.001
# Items tracked by the frequent-items sketch; its error is about 3.5 / this
# fraction of all words, far inside SUPPORT / 2.
SKETCH_ITEMS = 100_000


def tokens(text_input: DataFrame, with_time: bool = True) -> DataFrame:
    """One row per word occurrence: ``partition, offset, ts, pos, word`` (no ``ts`` without ``with_time``).

    The split is exploded directly: Spark guards every explode with an
    inferred ``size(array) > 0`` filter, and an array bound to a column
    first would be inlined into that filter and split twice.
    """
    ids = ["partition", "offset", "ts"] if with_time else ["partition", "offset"]
    records = drop_copies(text_input.select(*ids, "value"))
    return (records.select(*ids, F.posexplode(split_words(F.col("value"))).alias("pos", "word"))
            .withColumn("pos", F.col("pos").cast("int")))


def with_copies(text_input: DataFrame, *more: str) -> DataFrame:
    """Every row's ``value``, ``more`` columns, and how many ``copies`` of its record there are.

    The few repeated ids are written out first. Spark then knows their size
    when it plans the join, and leaves the lines where they are as long as the
    ids are small enough to broadcast.
    """
    repeated = write_records(text_input.sparkSession, repeated_records(text_input), "repeated-lines")
    return (text_input.select(*RECORD_ID, "value", *more).join(repeated, RECORD_ID, "left")
            .select("value", *more, F.coalesce("copies", F.lit(1)).alias("copies")))


def counts(text_input: DataFrame) -> DataFrame:
    """Occurrences per distinct word: ``word, count``."""
    return _word_counts(with_copies(text_input))


def _word_counts(lines: DataFrame, *by: str) -> DataFrame:
    # The copies of a record are equal, so their words divide evenly by their number.
    per_copies = (lines.select("copies", *by, F.explode(split_words(F.col("value"))).alias("word"))
                  .groupBy(*by, "word", "copies").agg(F.count(F.lit(1)).alias("n")))
    return per_copies.groupBy(*by, "word").agg(F.sum(F.expr("n div copies")).alias("count"))


def count_updates(text_input: DataFrame) -> DataFrame:
    """A word's running count after each occurrence, ordered by log order then position."""
    # Copies of a line give equal tokens, which meet in the scan's own shuffle; the lines are not shuffled before.
    occurrences = text_input.select("partition", "offset", "ts", F.posexplode(split_words(F.col("value"))).alias("pos", "word"))
    scanned = running_aggregates(
        occurrences.withColumn("pos", F.col("pos").cast("int")), keys=["word"], order=["ts", "partition", "offset", "pos"],
        aggs=[Running("count", "count", "pos")], dedupe_on=["partition", "offset", "pos"])
    return scanned.select("partition", "offset", "pos", "word", F.col("count").cast("long").alias("count"))


def top_words(text_input: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` most frequent words (ties by word, bytewise): ``rank, word, count``."""
    top = counts(text_input).orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def trending(text_input: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per UTC day the ``n`` words whose use rose most since the day before: ``day, rank, word, count, rise``.

    A word not used the day before rises by its whole count. The first day has
    nothing before it and no rows. Lines become counts per day and word in the
    tasks that read them; each task then ranks its own words first.
    """
    dated = text_input.withColumn("day", utc_day())
    by_day = Window.partitionBy("word").orderBy("day")
    before = F.when(F.lag("day").over(by_day) == F.date_sub("day", 1), F.lag("count").over(by_day))
    rises = (_word_counts(with_copies(dated, "day"), "day")
             .withColumn("rise", F.col("count") - F.coalesce(before, F.lit(0))).where("rise > 0"))
    # A row per day of the feed, so one small window finds the first.
    later = (dated.select("day").distinct().withColumn("first", F.min("day").over(Window.partitionBy(F.lit(0))))
             .where("day > first").select("day"))
    most_first = Window.partitionBy("day").orderBy(F.col("rise").desc(), F.col("word").asc())
    return (rises.join(later, "day", "left_semi").withColumn("rank", F.row_number().over(most_first))
            .where(F.col("rank") <= n).select("day", "rank", "word", "count", "rise"))


def input_quality(text_input: DataFrame) -> DataFrame:
    """One-row profile: rows, records, null, empty and wordless values, words, distinct words."""
    lines = with_copies(text_input)
    value = F.col("value")
    per_copies = lines.groupBy("copies").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(value.isNull()).alias("null_values"),
        F.count_if(value == "").alias("empty_values"),
        F.count_if(is_wordless(value)).alias("wordless_values"))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(F.expr(column)), F.lit(0)).cast("long")

    per_record = per_copies.agg(
        total("rows").alias("rows"), total("rows div copies").alias("records"),
        *[total(f"{c} div copies").alias(c) for c in ("null_values", "empty_values", "wordless_values")])
    words = _word_counts(lines).agg(total("count").alias("words"), F.count(F.lit(1)).alias("distinct_words"))
    return combine_one_row_results([per_record, words])


def approx_distinct(text_input: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (order independent).

    Copies cannot change a distinct count, so the records are not deduplicated
    and no shuffle of the lines is needed.
    """
    toks = text_input.select(F.explode(split_words(F.col("value"))).alias("word"))
    return toks.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def approx_frequent(text_input: DataFrame, support: float = SUPPORT, items: int = SKETCH_ITEMS) -> DataFrame:
    """Frequent words with estimated counts, from a mergeable frequent-items sketch.

    Each task keeps a bounded sketch of ``items`` counters; sketches merge in
    the final aggregate. Words whose estimate reaches ``0.75 * support`` of
    all words are reported: with the sketch error far below ``support / 4``,
    every word at ``support`` is reported and none below ``support / 2``.
    """
    max_reported = int(1 / (0.75 * support)) + 1
    toks = tokens(text_input, with_time=False).select("word")
    summary = toks.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(word, {max_reported}, {int(items)})").alias("top"))
    return (summary.select("n", F.explode("top").alias("t"))
            .select(F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("est_count"), "n")
            .where(F.col("est_count") >= F.lit(0.75 * support) * F.col("n"))
            .select("word", "est_count"))


def count_records(word_counts: DataFrame) -> DataFrame:
    """Output-topic records: key = word, value = its count as decimal text."""
    return word_counts.select(F.col("word").alias("key"), decimal_text(F.col("count")).alias("value"))


# (spark, folder) entry points ------------------------------------------------------------

def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return tokens(read(spark, folder, TEXT_TOPIC), with_time=False).select("partition", "offset", "pos", "word")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Write each word with its count as decimal text, and return the counts."""
    return word_count_records(spark, folder).select(
        F.col("key").alias("word"), F.col("value").cast("long").alias("count"))


def word_count_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Write every update (word, count as text) in order per word, and return the updates."""
    count = F.col("value").cast("long")
    updates = count_updates(read(spark, folder, TEXT_TOPIC))
    records = updates.select(F.col("word").alias("key"), decimal_text(F.col("count")).alias("value"), "partition", "offset", "pos")
    return write_records(spark, records, "word-count-updates", order=["key", count]).select(
        "partition", "offset", "pos", F.col("key").alias("word"), count.alias("count"))


def top_100_words(spark: SparkSession, folder: str) -> DataFrame:
    return top_words(read(spark, folder, TEXT_TOPIC))


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    return trending(read(spark, folder, TEXT_TOPIC))


def text_input_quality(spark: SparkSession, folder: str) -> DataFrame:
    return input_quality(read(spark, folder, TEXT_TOPIC))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct(read(spark, folder, TEXT_TOPIC))


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    return approx_frequent(read(spark, folder, TEXT_TOPIC))


def word_count_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the word-count output topic (zstd Parquet key/value records) and read it back."""
    return write_records(spark, count_records(counts(read(spark, folder, TEXT_TOPIC))), "word-count-output", out_dir)

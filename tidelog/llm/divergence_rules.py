"""Quality rules by how far a text's histograms lie from those of its language.

Two histograms describe a text: its characters by class, and its words by the
commonest words of a language. Both are compared to language references with
the Jensen-Shannon distance; the nearest language counts. The references are
sums over the corpus, less the texts farthest from a first such sum. Short texts are too noisy to compare and pass. All
work is done by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.common import WORD, read_documents, written

# Words in a window that must not repeat, and the limits of the basic rules.
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent

# Removing these leaves a class of characters: capitals, and the punctuation of prose. Symbols,
# white space and all the rest are the other classes.
OTHER_THAN = (r"\P{Lu}+", r"[^.,;:?!()\-]+")

# The commonest words of running text, by language.
COMMON_WORDS = {
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "ist", "ein"),
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "que", "est", "pour"),
}

# Languages with a reference of their own at most, the largest first.
LANGUAGES = 64
TRIMMED = 0.3  # share of texts, farthest first, that the final references leave out

# Largest Jensen-Shannon distances of a text that is kept, and the words it needs to be compared.
CLASS_DISTANCE = 0.2
WORD_DISTANCE = 0.3
WORD_GUARD = 150


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, though ``body`` may use it for every element of an array."""
    return F.element_at(F.transform(F.array(value), body), 1)


def split_words(text: Column) -> Column:
    """The words of a text. One blank to split at is much faster than a pattern, so other blanks become spaces first."""
    rare = r"[\t\x0B\f\r]"
    plain = F.when(text.rlike(rare), F.regexp_replace(text, rare, " ")).otherwise(text)
    return F.array_remove(F.split(F.replace(plain, F.lit("\n"), F.lit(" ")), " "), "")


def repeated_words(words: Column) -> Column:
    """Words covered by windows of ``WINDOW`` (8) words that occur at least twice in the array, the first included.

    Windows are compared by hashes: those of four words first, which rarely
    repeat in prose, then of two fours that follow each other.
    """
    def fours(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.lit(0), F.size(w) - 3)),
                           lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in (1, 2, 3)]))

    def of_fours(h: Column) -> Column:
        # A repeated window repeats each of its five fours.
        windows = F.transform(F.slice(h, 1, F.greatest(F.lit(0), F.size(h) - 4)),
                              lambda x, i: F.struct(F.xxhash64(x, F.get(h, i + 4)).alias("w"), i.alias("i")))
        return F.when(F.size(F.array_distinct(h)) > F.size(h) - 5, F.lit(0)).otherwise(covered(windows))

    def covered(windows: Column) -> Column:
        def twice(rows: Column) -> Column:
            same = lambda x, j: F.coalesce(F.get(rows, j)["w"] == x["w"], F.lit(False))
            return F.filter(rows, lambda x, i: same(x, i - 1) | same(x, i + 1))

        starts = F.sort_array(F.transform(let(F.sort_array(windows), twice), lambda x: x["i"]))
        # Each start covers a window of words, less what the next start covers again.
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), lambda s, i: F.struct(
            (s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])

    return let(let(words, fours), of_fours).cast("long")


def described(docs: DataFrame, common: list[str]) -> DataFrame:
    """Counts of each text: the basic ones, ``classes`` (characters) and ``common`` (words, then all others)."""
    text = F.coalesce("text", F.lit(""))
    has_word = lambda line: line.rlike(WORD)
    count_chars = lambda others: F.length(F.regexp_replace("text", others, ""))
    hits = F.filter("words", lambda w: w.isin(common))
    lines = F.filter(F.split("text", "\n"), has_word)
    rows = docs.select("doc_id", "lang", text.alias("text")) \
        .withColumn("words", split_words(F.col("text")))
    counted = rows.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.length("text").cast("long").alias("chars"), F.array(*map(count_chars, OTHER_THAN)).alias("classes"),
        let(hits, lambda h: F.transform(F.array(*map(F.lit, common)), lambda c: F.size(F.filter(h, lambda w: w == c)))).alias("common"))
    total = lambda a: F.aggregate(a, F.lit(0), lambda s, x: s + x)
    others = F.array(F.col("n_symbols").cast("int"), (F.col("chars") - F.col("word_chars")).cast("int"),
                     F.greatest(F.lit(0), (F.col("word_chars") - F.col("n_symbols") - total("classes")).cast("int")))
    return counted.withColumn("classes", F.concat("classes", others)).drop("chars") \
        .withColumn("common", F.concat("common", F.array((F.col("n_words") - total("common")).cast("int"))))


def distance(counts: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) between an array of counts and a reference histogram."""
    whole = sum(reference) or 1.0
    shares = F.array(*[F.lit(x / whole) for x in reference])

    def apart(n: Column) -> Column:
        part = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)
        each = F.zip_with(counts, shares, lambda c, q: part(c / n, (c / n + q) / 2) + part(q, (c / n + q) / 2))
        return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(each, F.lit(0.0), lambda s, x: s + x) / 2))

    return let(F.greatest(F.lit(1.0), F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)), apart)


def references(rows: DataFrame) -> list[Row]:
    """Summed ``classes`` and ``common`` counts of each language (at most ``LANGUAGES`` rows)."""
    sizes = rows.select(F.size("classes"), F.size("common")).first()
    if sizes is None:
        return []
    sums = [F.array(*[F.sum(F.col(name)[i].cast("double")) for i in range(n)]).alias(name)
            for name, n in zip(("classes", "common"), sizes)]
    return rows.filter("lang is not null").groupBy("lang").agg(F.sum("n_words").alias("n"), *sums) \
        .filter("n > 0").orderBy(F.desc("n"), "lang").limit(LANGUAGES).collect()


def _nearest(name: str, languages: list[Row]) -> Column:
    return F.least(*[distance(F.col(name), r[name]) for r in languages], F.lit(1.0), F.lit(1.0))


def judge(docs: DataFrame, common: dict[str, tuple[str, ...]] = COMMON_WORDS) -> DataFrame:
    """Basic counts of every document, and whether it is ``kept``.

    A text fails the basic rules with under ``LEAST_WORDS`` words or over
    ``MOST_REPEATED`` percent repeated words. Others are kept if some language
    is near enough in both histograms. Null texts count as empty; with no
    language in the table, only the basic rules hold.
    """
    rows = written(described(docs, sorted({w for words in common.values() for w in words})), "text-counts")
    first = references(rows)
    if first:
        far = rows.select(_nearest("classes", first).alias("a"), _nearest("common", first).alias("b")) \
            .agg(*[F.percentile_approx(c, 1 - TRIMMED) for c in "ab"]).first()
        usual = rows.filter((_nearest("classes", first) <= far[0]) & (_nearest("common", first) <= far[1]))
        first = references(usual) or first
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    near = (F.col("class_distance") <= CLASS_DISTANCE) & \
        ((F.col("n_words") < WORD_GUARD) | (F.col("word_distance") <= WORD_DISTANCE))
    return rows.withColumn("class_distance", _nearest("classes", first)).withColumn("word_distance", _nearest("common", first)) \
        .withColumn("base_failed", failed).withColumn("kept", ~failed & (near if first else F.lit(True))) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                "class_distance", "word_distance")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Basic counts and the verdict of the quality rules for every document."""
    return judge(read_documents(spark, folder))

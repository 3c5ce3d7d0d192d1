"""Allow or block web pages by their addresses.

Rules decide first: a rule names a host with all its subdomains and the start of
a path, and the longest that fits wins. All other pages are judged by what they
share with the pages that rules decide: names in host and path are cut into
words (``bluewhale`` is ``blue whale``) by the most probable split under the
word frequencies of the pages' own texts, and a multinomial naive Bayes model
scores these words.

The pages stay where they are. Tasks share the word frequencies (``VOCABULARY``
words at most; rarer ones are spelled out) and the counts of the Bayes model,
whose words are hashed into ``BUCKETS`` numbers, so neither grows with the table.

A null address, or one without ``://``, has an empty host and path. No rule fits
it, and the model judges it by the classes' sizes. Without any page that a rule
decides, the model allows everything. Repeated rows are judged alike.
"""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.common import written
from tidelog.session import ship_package

ALLOW, BLOCK = "allow", "block"
# The default rules, as host and start of path.
RULES = {"com/": ALLOW, "example.com/en/": BLOCK, "www.example.com/en/": ALLOW, "net/es/": BLOCK, "net/fr/": BLOCK}

VOCABULARY = 100_000
LONGEST_WORD = 24
BUCKETS = 1 << 18

_RUNS = re.compile(r"[^\W\d_]+|\d+")


class Rules:
    """Finds the longest rule that fits a host and a path, however many rules there are."""

    def __init__(self, verdicts: dict[str, str]):
        self.verdicts = verdicts
        self.paths: dict[str, list[str]] = {}
        for rule in sorted(verdicts, key=lambda r: (-len(r), r)):
            host, slash, path = rule.partition("/")
            self.paths.setdefault(host, []).append(slash + path)

    def find(self, host: str, path: str) -> str | None:
        labels = host.split(".")
        fitting = (h + p for i in range(len(labels)) if (h := ".".join(labels[i:])) in self.paths
                   for p in self.paths[h] if path.startswith(p))
        return min(fitting, key=lambda r: (-len(r), r), default=None)


class Segmenter:
    """Splits joined words at the most probable places, given how often each word occurs."""

    def __init__(self, counts: dict[str, int]):
        total = sum(counts.values()) + 1
        self.logs = {w: math.log(n / total) for w, n in counts.items()}
        # A piece that is no known word counts less than the rarest one, by its length.
        self.unknown = -math.log(total)
        self.seen: dict[str, tuple[str, ...]] = {}

    def split(self, name: str) -> tuple[str, ...]:
        """The words of a name. Splits are remembered, as most names come again."""
        if name in self.seen:
            return self.seen[name]
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            score, start = max((best[s] + self._log(name[s:end]), s) for s in range(max(0, end - LONGEST_WORD), end))
            best.append(score)
            back.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[back[end]:end])
            end = back[end]
        if len(self.seen) >= 50_000:
            self.seen.clear()
        self.seen[name] = tuple(reversed(words))
        return self.seen[name]

    def _log(self, piece: str) -> float:
        found = self.logs.get(piece)
        return self.unknown - 2.3 * len(piece) if found is None else found

    def words(self, host: str, path: str) -> list[str]:
        """The words of an address, marked by where they stand. Numbers all count as one word."""
        return [f"{part} {word}" for part, text in (("host", host), ("path", path.lower())) for run in _RUNS.findall(text)
                for word in (("0",) if run[0].isdigit() else self.split(run))]


def word_frequencies(pages: DataFrame, size: int = VOCABULARY) -> dict[str, int]:
    """The most frequent words of the pages' visible texts; below a count that leaves more than ``size``, none."""
    text = F.regexp_replace(F.lower("html"), "(?s)<(script|style).*?</\\1>|<[^>]*>", " ")
    words = F.explode(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0))).alias("word")
    counts = written(pages.select(words).where(F.length("word") <= LONGEST_WORD).groupBy("word").count(), "page-words")
    by_count = counts.groupBy("count").agg(F.count("*").alias("words"))
    least, kept = 0, 0
    for row in by_count.orderBy(F.desc("count")).toLocalIterator():
        kept += row["words"]
        if kept > size:
            least = row["count"]
            break
    return {r["word"]: r["count"] for r in counts.where(F.col("count") > least).collect()}


def _parts(pages: DataFrame) -> DataFrame:
    """Adds host and path."""
    address = r"://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.select("page_id", F.translate(F.regexp_extract(url, address, 1), capitals, capitals.lower()).alias("host"),
                        F.regexp_extract(url, address, 2).alias("path"))


def _bucket(word: str) -> int:
    return zlib.crc32(word.encode()) % BUCKETS


def word_weights(parts: DataFrame, rules: Rules, segmenter) -> tuple[float, np.ndarray]:
    """Naive Bayes over the addresses that rules decide: the log-odds of a block, of a page and of each word."""
    def count(batches):
        for batch in batches:
            seen = np.zeros((2, BUCKETS + 1), np.int64)  # the last number counts the pages
            for host, path in zip(*[c.to_pylist() for c in batch.columns]):
                rule = rules.find(host, path)
                if rule:
                    row = seen[int(rules.verdicts[rule] == BLOCK)]
                    row[BUCKETS] += 1
                    for word in segmenter.value.words(host, path):
                        row[_bucket(word)] += 1
            verdict, bucket = np.nonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array(verdict), pa.array(bucket), pa.array(seen[verdict, bucket])],
                                             ["verdict", "bucket", "n"])

    sums = parts.select("host", "path").mapInArrow(count, "verdict long, bucket long, n long") \
        .groupBy("verdict", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.ones((2, BUCKETS + 1))
    counts[sums.verdict, sums.bucket] += sums.n
    pages, words = counts[:, BUCKETS], counts[:, :BUCKETS]
    if pages.sum() == 2:
        return -1.0, np.zeros(BUCKETS)
    # Smoothing by one for each word seen, not for each number a word could have.
    distinct = (words.sum(0) > 2).sum()
    logs = np.log(words) - np.log(words.sum(1) - BUCKETS + distinct)[:, None]
    return float(np.log(pages[1] / pages[0])), logs[1] - logs[0]


def judge(pages: DataFrame, verdicts: dict[str, str] = RULES) -> DataFrame:
    """Judge rows of ``page_id``, ``url`` and ``html``.

    Returns page_id, host, path, the rule that fits (or null), the verdict, and
    the model's probability of a block, which decides where no rule fits.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rules, parts = Rules(verdicts), _parts(pages)
    segmenter = spark.sparkContext.broadcast(Segmenter(word_frequencies(pages)))
    prior, weights = word_weights(parts, rules, segmenter)
    shared = spark.sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("rule string, verdict string, score double")
    def decide(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        rows = []
        for host, path in zip(hosts, paths):
            rule = rules.find(host, path)
            odds = prior + sum(float(shared.value[_bucket(word)]) for word in segmenter.value.words(host, path))
            rows.append((rule, rules.verdicts[rule] if rule else BLOCK if odds > 0 else ALLOW, 0.5 + 0.5 * math.tanh(odds / 2)))
        return pd.DataFrame(rows, columns=["rule", "verdict", "score"])

    return parts.withColumn("_found", decide("host", "path")).select("page_id", "host", "path", "_found.*")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page of a folder by the default rules."""
    return judge(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet").select("page_id", "url", "html"))

"""Find fixed phrases: words that stand together more often than chance would have it.

A phrase is only as frequent as its parts, so phrases grow level by level from
frequent ones. Each level shares a double-array trie of the phrases found so
far. In every task numpy moves the trie states of all text positions on
together, one word at a time. Where two neighbouring positions both reach an
accepting state, the phrase that covers both is a candidate of the next length;
its occurrences are counted in the task and summed over all tasks.

The texts are read twice, to count their words and to write the frequent ones as
numbers; the levels then read only these numbers. Tasks share at most
``SHARED_PHRASES`` phrases. If more are frequent, phrases are counted by plain
grouping, which shares nothing and shuffles more.

Null texts count as empty, and rows without a language are taken together as
``und``. Repeated rows count again. An empty table has no phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.common import read_documents, written
from tidelog.session import ship_package

LEAST_COUNT = 100
LONGEST = 5
KEPT = 2_000
# About 16 bytes of the trie each, which every Python worker holds.
SHARED_PHRASES = 16_000_000

# Pieces end at these characters; phrases do not reach across them.
PIECE_ENDS = ".,;:!?\n\v\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A byte that UTF-8 never uses stands for the end of a piece.
_END = b"\xff"
_PLAIN = bytes.maketrans((CAPITALS + "\t" + PIECE_ENDS).encode(), (CAPITALS.lower() + " ").encode() + _END * len(PIECE_ENDS))

# Bytes of text split at once, and numbers or distinct words held before they are handed on.
_BLOCK = 1 << 22
_HELD = 1 << 22
_PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("n", pa.int64())])
# Places of the trie searched at once for room.
_WINDOW = 1 << 10


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _word_blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """Language and words of a batch's texts, block by block; every piece ends with an end mark."""
    by_lang: dict[str, list[bytes]] = {}
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        by_lang.setdefault(lang, []).append(text)
    for lang, texts in by_lang.items():
        joined = b"\n".join(texts).translate(_PLAIN)
        start = 0
        while start < len(joined):
            end = joined.find(_END, start + _BLOCK) + 1 or len(joined)
            yield lang, joined[start:end].replace(_END, b" \xff ").split() + [_END]
            start = end


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` (as bytes) and its occurrences ``n``."""
    def count(batches):
        seen: dict[str, Counter] = {}

        def told():
            for lang, words in seen.items():
                words.pop(_END, None)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.binary()),
                                                  pa.array(list(words.values()), pa.int64())], ["lang", "word", "n"])
            seen.clear()

        for batch in batches:
            for lang, words in _word_blocks(batch):
                seen.setdefault(lang, Counter()).update(words)
                if sum(map(len, seen.values())) > _HELD // 4:
                    yield from told()
        yield from told()

    ship_package(docs.sparkSession)
    return _texts(docs).mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


class PhraseTrie:
    """A double-array trie of phrases over numbered words.

    ``base[state] + symbol`` is the next state, if ``owner`` of that place is the
    state it came from. A first word leads to the state of its number plus one;
    each further word is two symbols, the digits of its number, which keeps the
    next states of a phrase close together and the arrays full. After every whole
    word the trie accepts, since all beginnings of a frequent phrase are frequent.
    """

    def __init__(self, words: int):
        self.digits = int(words ** 0.5) + 1
        self.base = np.zeros(1 + words, np.int32)
        self.owner = np.zeros(1 + words, np.int32)

    def add(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Add one word after each given state; pairs are distinct. Returns the new states."""
        high, low = np.divmod(word, self.digits)
        halves, of = np.unique(before * self.digits + high, return_inverse=True)
        return self._put(self._put(*np.divmod(halves, self.digits))[of], low)

    def _put(self, before: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Find a base for each state so that its next states fall on free places; fill the arrays from the front."""
        order = np.lexsort((symbol, before))
        before, symbol = before[order], symbol[order]
        first = np.flatnonzero(np.diff(before, prepend=-1))
        sizes = np.diff(np.append(first, len(symbol)))
        taken = np.zeros(2 * (len(symbol) + self.digits) + _WINDOW, bool)
        at, low = np.zeros(len(first), np.int64), 0
        for i in np.argsort(-sizes, kind="stable"):
            if sizes[i] == 1:
                break
            places = symbol[first[i]:first[i] + sizes[i]] - symbol[first[i]]
            while True:
                free = low + np.flatnonzero(~taken[low:low + _WINDOW])
                fits = ~taken[free[:, None] + places].any(1)
                if fits.any():
                    break
                low += _WINDOW // 2
                if low + _WINDOW + self.digits > len(taken):
                    taken = np.append(taken, np.zeros(len(taken), bool))
            at[i] = free[fits.argmax()]
            taken[at[i] + places] = True
        # States with one next state take the places left.
        single = np.flatnonzero(sizes == 1)
        free = np.append(np.flatnonzero(~taken), len(taken) + np.arange(len(single)))
        at[single] = free[:len(single)]
        bases = len(self.owner) + at - symbol[first]
        states = np.repeat(bases, sizes) + symbol
        more = int(states.max(initial=len(self.owner) - 1)) + 1 - len(self.owner)
        self.base = np.append(self.base, np.zeros(more, np.int32))
        self.owner = np.append(self.owner, np.full(more, -1, np.int32))
        self.base[before[first]], self.owner[states] = bases, before
        result = np.empty(len(order), np.int64)
        result[order] = states
        return result

    def accepted(self, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions where a known phrase of ``length`` words begins, and its state. Negative words end phrases."""
        at = np.flatnonzero(words >= 0)
        state = words[at].astype(np.int64) + 1
        for step in range(1, length):
            inside = at + step < len(words)
            at, state = at[inside], state[inside]
            word = words[at + step]
            known = word >= 0
            at, state = at[known], state[known]
            high, low = np.divmod(word[known], self.digits)
            goes_on, state = self._step(state, high)
            at, low = at[goes_on], low[goes_on]
            goes_on, state = self._step(state, low)
            at = at[goes_on]
        return at, state

    def _step(self, state: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which states go on with their symbol, and where those lead."""
        after = self.base[state].astype(np.int64) + symbol
        # Past the end this wraps to the states of first words, whose owner is the root.
        goes_on = self.owner.take(after, mode="wrap") == state
        return goes_on, after[goes_on]


def _numbered(docs: DataFrame, numbers: dict[str, dict[bytes, int]]) -> DataFrame:
    """The texts as numbers of their frequent words, -1 for what lies between; words without a frequent neighbour go."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def number(batches):
        for batch in batches:
            blocks = []
            for lang, words in _word_blocks(batch):
                get = shared.value.get(lang, {}).get
                ids = np.array([get(w, -1) for w in words], np.int32)
                known = np.concatenate([[False], ids >= 0, [False]])
                ids[~(known[:-2] | known[2:])] = -1
                kept = (ids >= 0) | (np.append(-1, ids[:-1]) >= 0)
                blocks.append(ids[kept].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], ["ids"])

    return _texts(docs).mapInArrow(number, "ids binary")


def _next_length(numbered: DataFrame, trie: PhraseTrie, length: int, least: int) -> DataFrame:
    """Frequent phrases of ``length`` words: the states of all but the last and of all but the first word, and ``n``."""
    shared = numbered.sparkSession.sparkContext.broadcast(trie)
    size = len(trie.owner)

    def count(batches):
        held: list[np.ndarray] = []

        def told():
            pairs, n = np.unique(np.concatenate(held), return_counts=True) if held else (np.zeros(0, np.int64),) * 2
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

        for batch in batches:
            for ids in batch.column(0):
                at, state = shared.value.accepted(np.frombuffer(ids.as_buffer(), np.int32), length - 1)
                both = np.flatnonzero(np.diff(at) == 1)
                held.append(state[both] * size + state[both + 1])
                if sum(map(len, held)) > _HELD:
                    yield told()
        yield told()

    return numbered.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least) \
        .select(F.expr(f"pair div {size}").alias("before"), (F.col("pair") % size).alias("after"), "n")


def frequent_phrases(docs: DataFrame, words: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST,
                     shared_phrases: int = SHARED_PHRASES) -> DataFrame:
    """``lang, phrase, n`` for every phrase of up to ``longest`` words that occurs ``least`` times; ``words`` are their counts."""
    spark = docs.sparkSession
    frequent = words.where(F.col("n") >= least)
    if frequent.count() > shared_phrases:
        return grouped_phrases(docs, least, longest)
    table = frequent.select("lang", "word", "n").toArrow().sort_by([("lang", "ascending"), ("word", "ascending")]).combine_chunks()
    lang, word, n = (table[c].combine_chunks() for c in ("lang", "word", "n"))
    numbers: dict[str, dict[bytes, int]] = {}
    for number, (of, text) in enumerate(zip(lang.to_pylist(), word.to_pylist())):
        numbers.setdefault(of, {})[text] = number
    trie = PhraseTrie(len(word))
    # The last level's phrases by their state, with the number of their last word.
    phrase, state, last = word, np.arange(len(word)) + 1, np.arange(len(word))
    found = [pa.table([lang, phrase, n], _PHRASES)]
    numbered = written(_numbered(docs, numbers), "numbered-words")
    for length in range(2, longest + 1):
        longer = written(_next_length(numbered, trie, length, least), "longer-phrases")
        rows = longer.count()
        if rows + sum(map(len, found)) > shared_phrases:
            return grouped_phrases(docs, least, longest)
        if not rows:
            break
        pairs = longer.toArrow()
        before, after = pairs["before"].to_numpy(), pairs["after"].to_numpy()
        in_order = np.argsort(state)
        start, end = (in_order[np.searchsorted(state, of, sorter=in_order)] for of in (before, after))
        last = last[end]
        lang, phrase = lang.take(pa.array(start)), pc.binary_join_element_wise(phrase.take(pa.array(start)), word.take(pa.array(last)), b" ")
        state = trie.add(before, last)
        found.append(pa.table([lang, phrase, pairs["n"]], _PHRASES))
    return spark.createDataFrame(pa.concat_tables(found)).withColumn("phrase", F.col("phrase").cast("string"))


def grouped_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """The same rows as :func:`frequent_phrases`, by grouping every phrase of the texts."""
    plain = F.translate(F.coalesce("text", F.lit("")), CAPITALS, CAPITALS.lower())
    pieces = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.explode(F.split(plain, r"[.,;:!?\x0A-\x0D]")).alias("piece")) \
        .select("lang", F.regexp_extract_all("piece", F.lit(r"[^\x20\x09]+"), F.lit(0)).alias("words")).where(F.size("words") > 0)

    def phrases(length: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size("words") - length + 1)
        return F.transform(starts, lambda at: F.array_join(F.slice("words", at, length), " "))

    lengths = F.sequence(F.lit(1), F.least(F.size("words"), F.lit(longest)))
    return pieces.select("lang", F.explode(F.flatten(F.transform(lengths, phrases))).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, kept: int = KEPT, share: int = 100,
                 shared_phrases: int = SHARED_PHRASES) -> DataFrame:
    """The phrases of each language that hold together best.

    Cut after its first k words, a phrase with ``a`` occurrences has parts with
    ``l`` and ``r`` of them; its score is 1000 a n / (l r), rounded down, at the
    cut where that is least, with ``n`` words in the language. A phrase inside a longer
    frequent one with ``share`` percent of its occurrences goes. Returns the
    first ``kept`` of each language: lang, rank, phrase, a, l, r, n, score.
    """
    words = written(word_counts(docs), "word-counts")
    phrases = written(frequent_phrases(docs, words, least, longest, shared_phrases), "frequent-phrases")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    split = phrases.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")).where(F.size("words") > 1)

    def run(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cut, size = F.col("cut"), F.size("words")
    part = lambda name, n: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    scored = (split.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
              .select("lang", "phrase", "a", "cut", run(F.lit(1), cut).alias("first"), run(cut + 1, size - cut).alias("rest"))
              .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
              .withColumn("above", (F.col("a") * 1000).cast("decimal(19,0)") * F.col("n").cast("decimal(18,0)"))
              .withColumn("below", exact("l") * F.col("r").cast("decimal(18,0)"))
              .withColumn("score", F.expr("above div below"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least")))

    starts = F.sequence(F.lit(1), size - 1)
    inner = F.flatten(F.transform(starts, lambda at: F.transform(
        F.sequence(F.lit(2), size - at + 1), lambda length: run(at, length))))
    covered = (split.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a", F.col("phrase").alias("whole"))
               .where(F.col("phrase") != F.col("whole")).groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(covered, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * share))
            .select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score")
            .withColumn("rank", F.row_number().over(best_first).cast("long")).where(F.col("rank") <= kept)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in a folder's documents."""
    return collocations(read_documents(spark, folder))

"""Language of texts, by a conditional random field that labels every word.

Texts may switch language, so each word gets its own label: a linear-chain
field scores its affixes, letter n-grams and the word itself, and learned
transitions tie it to its neighbours. Forward-backward gives each word's
probabilities, and a text's language is the one with the largest expected
number of letters. Long and short texts run side by side as rows of arrays.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.common import held_out, read_documents
from tidelog.session import ship_package

# Labelled texts the field is fitted on at most (spread over the languages), and passes over them.
SAMPLE_SIZE = 600
PASSES = 5

# Hashed features, words kept with their scores in each Python worker, and words labelled at a time.
HASHES = 1 << 16
WORDS_KEPT = 400_000
BLOCK = 1_000_000

UNKNOWN = "und"

_LETTERS = re.compile(r"[^\W\d_]+").findall


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word: itself, prefixes and suffixes to three letters, n-grams of two and three."""
    w = f"^{word}$"
    parts = [word, *(f"<{word[:n]}" for n in (1, 2, 3)), *(f">{word[-n:]}" for n in (1, 2, 3)),
             *(w[i:i + 2] for i in range(len(w) - 1)), *(w[i:i + 3] for i in range(len(w) - 2))]
    return [crc32(p.encode("utf-8", "replace")) % HASHES for p in parts]


def marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Forward-backward over many texts at once.

    ``scores`` has a row of label scores for each word, text after text;
    ``lengths`` are the texts' words (longest text first) and ``moves`` the
    transition weights, not in logarithms. Returns each word's probabilities.
    """
    starts = np.cumsum(lengths) - lengths
    local = np.exp(scores - scores.max(1, keepdims=True))
    ahead, longest = np.empty_like(local), int(lengths.max(initial=0))
    # Texts that still have a word at each step; they come first.
    alive = len(lengths) - np.searchsorted(lengths[::-1], np.arange(longest), side="right")
    state = np.ones((len(lengths), local.shape[1]), local.dtype)
    for t in range(longest):
        at = starts[:alive[t]] + t
        state = (state[:alive[t]] @ moves if t else state[:alive[t]]) * local[at]
        state /= state.sum(1, keepdims=True)
        ahead[at] = state
    back = np.ones((len(lengths), local.shape[1]), local.dtype)
    for t in range(longest - 1, 0, -1):
        at = starts[:alive[t]] + t
        step = (back[:alive[t]] * local[at]) @ moves.T
        back[:alive[t]] = step / step.sum(1, keepdims=True)
        ahead[at - 1] *= back[:alive[t]]
        # The state of the last word of each text stays as the forward pass left it.
    return ahead / ahead.sum(1, keepdims=True)


@dataclass
class LanguageField:
    """A fitted field: languages, feature weights and transition weights."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray
    _known: dict[str, int] = field(default_factory=dict, repr=False)
    _scores: np.ndarray | None = field(default=None, repr=False)

    def _rows(self, texts: list[list[str]]) -> np.ndarray:
        """Rows of ``_scores`` for all words; new words are scored first."""
        known = self._known
        if self._scores is None or len(known) > WORDS_KEPT:
            known.clear()
            self._scores = np.zeros((0, len(self.languages)), np.float32)
        new = {w for words in texts for w in words if w not in known}
        if new:
            scored = np.array([self.weights[word_features(w)].sum(0) for w in new], np.float32)
            known.update(zip(new, range(len(self._scores), len(self._scores) + len(new))))
            self._scores = np.concatenate([self._scores, scored])
        return np.fromiter((known[w] for words in texts for w in words), np.int64, sum(map(len, texts)))

    def shares(self, texts: list[list[str]]) -> np.ndarray:
        """For each text (a list of words), the expected share of its letters in each language; zeros without words."""
        lengths = np.array([len(t) for t in texts], np.int64)
        out = np.zeros((len(texts), len(self.languages)))
        order = np.argsort(-lengths, kind="stable")
        order = order[lengths[order] > 0]
        block = np.cumsum(lengths[order]) // BLOCK
        for part in np.split(order, np.flatnonzero(np.diff(block)) + 1) if len(order) else []:
            words = [texts[i] for i in part]
            sizes = np.fromiter((len(w) for ws in words for w in ws), np.float32)
            rows = self._rows(words)
            found = marginals(self._scores[rows], lengths[part], self.moves.astype(np.float32))
            mass = np.add.reduceat(found * sizes[:, None], np.cumsum(lengths[part]) - lengths[part], axis=0)
            out[part] = mass / mass.sum(1, keepdims=True)
        return out


def words_of(text: str | None) -> list[str]:
    """The runs of letters in a text, in lower case."""
    words = _LETTERS((text or "").lower())
    if not words or "".join(words).isalpha():
        return words
    # Number signs such as ² or ½ count as word characters, but they are no letters.
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


def fit_field(texts: list[str], langs: list[str], passes: int = PASSES, seed: int = 0) -> LanguageField:
    """Fit on labelled texts by gradient steps on the exact likelihood.

    Texts are strung together in random order, a few to a sequence, so that
    the field sees switches of language. Whole texts take part.
    """
    languages = sorted(set(langs))
    k = len(languages)
    words = [words_of(t) for t in texts]
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for ws in words for w in ws))}
    parts = [word_features(w) for w in vocabulary]
    of_word = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    hashed = np.array([h for p in parts for h in p], np.int64)
    rows = [np.fromiter((vocabulary[w] for w in ws), np.int64, len(ws)) for ws in words]
    label = [languages.index(x) for x in langs]
    weights, moves = np.zeros((HASHES, k)), np.zeros((k, k))
    seen_w, seen_m = np.full((HASHES, k), 1e-6), np.full((k, k), 1e-6)
    rng = np.random.default_rng(seed)
    usable = np.array([i for i in range(len(rows)) if len(rows[i])], np.int64)
    sum_by = lambda index, values, n: np.stack([np.bincount(index, values[:, j], n) for j in range(k)], 1)
    for _ in range(passes if k > 1 else 0):
        for batch in np.array_split(rng.permutation(usable), max(1, len(usable) // 200)):
            runs = sorted((batch[i:i + 4] for i in range(0, len(batch), 4)), key=lambda r: -sum(len(rows[i]) for i in r))
            at = np.concatenate([rows[i] for r in runs for i in r])
            truth = np.concatenate([np.full(len(rows[i]), label[i]) for r in runs for i in r])
            lengths = np.array([sum(len(rows[i]) for i in r) for r in runs])
            scores = sum_by(of_word, weights[hashed], len(parts))[at]
            found = marginals(scores, lengths, np.exp(moves))
            wrong = found.copy()
            wrong[np.arange(len(at)), truth] -= 1
            slope = sum_by(hashed, sum_by(at, wrong, len(parts))[of_word], HASHES) / len(at) + 1e-7 * weights
            seen_w += slope ** 2
            weights -= 0.3 * slope / np.sqrt(seen_w)
            # Expected transitions, from the neighbours' own probabilities, against those in the labels.
            inner = np.setdiff1d(np.arange(len(at) - 1), np.cumsum(lengths) - 1)
            slope = found[inner].T @ found[inner + 1]
            np.subtract.at(slope, (truth[inner], truth[inner + 1]), 1)
            slope = slope / len(at) + 1e-4 * moves
            seen_m += slope ** 2
            moves -= 0.1 * slope / np.sqrt(seen_m)
    return LanguageField(languages, weights, np.exp(moves))


def train(docs: DataFrame, sample_size: int = SAMPLE_SIZE) -> LanguageField | None:
    """Fit on at most ``sample_size`` texts with a language, as many of each as there are; None without any.

    The sample follows a hash of the ids. Its texts are what the driver holds.
    """
    labelled = docs.filter("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    # Each language's share of the ids that gives its part of the sample; `limit` only guards against bad luck.
    range_, part = 1 << 30, sample_size / len(sizes) * 0.9
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(range_ * min(1.0, part / n)))])
    drawn = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(range_)) < share[F.col("lang")])
    sample = drawn.limit(sample_size).toPandas().sort_values(["doc_id", "lang", "text"])
    return fit_field(sample.text.tolist(), sample.lang.tolist()) if len(sample) else None


def predict(docs: DataFrame, model: LanguageField | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (expected share of the text's letters) of every row.

    Texts that are null or have no letter, and all texts without a model, are
    ``und`` with score 0. Of equal shares the first language by name wins.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches):
        for batch in batches:
            texts = [words_of(t) for t in batch.column(1).to_pylist()]
            field_ = shared.value
            names = np.array([*(field_.languages if field_ else []), UNKNOWN], object)
            shares = field_.shares(texts) if field_ else np.zeros((len(texts), 1))
            score = shares.max(1)
            best = np.where(score > 0, shares.argmax(1), len(names) - 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(label, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned outside the held-out fifth of the ids."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang")
    kept_out = held_out(F.col("doc_id"), 5, 0)
    return predict(docs, train(docs.filter(~kept_out))).select(
        "doc_id", kept_out.alias("held_out"), "lang_pred", "score")

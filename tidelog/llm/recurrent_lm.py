"""Log-likelihood of whole texts under a gated recurrent language model.

The model reads a text word by word. A gated recurrent unit carries its state
over the whole text; the next word is predicted in two steps, first its class,
then the word within the class. It knows the most frequent words. All others
fall into a few shapes (case, ending, letters), and the word within a shape
follows its count in the corpus.

Word counts cover every training text. Frequent words and their counts are
broadcast, up to a fixed number; the counts of rarer words are joined in.
The network learns from every training text by truncated backpropagation, each
task from its own texts; the weights are averaged between rounds.
"""

from __future__ import annotations

import random
import re
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.common import held_out, read_documents, written
from tidelog.session import ship_package

# Words the network predicts one by one, classes of words, and the size of its state.
VOCABULARY = 2_000
CLASSES = 45
STATE = 24

# Words whose counts every task holds; rarer words are looked up by a join.
SHARED_WORDS = 100_000

# Training: places read side by side at most, windows they leave at least, words per backpropagation.
STREAMS = 512
STEPS = 100
WINDOW = 32
# The eighths of the texts that each round learns from, and the words a task learns from at once.
ROUNDS = (1, 1, 2, 4)
STREAM_WORDS = 2_000_000

# Symbols whose probabilities are worked out at once, so that they stay in the processor's cache.
BLOCK = 2048
# Exponentials of numbers up to this size, and their sums, are exact enough in single precision.
_SAFE = 60

# Texts that are encoded at once.
_TEXTS = 2000

END = b" "  # no word is blank
_KINDS = tuple(re.compile(p.encode()).search for p in ("ß|ö|ä|ü", "ñ|ó|í|á", "é|è|ê|ç", r"[^\w\x80-\xff.,]{2}|\d"))
SHAPES = 15


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row with A-Z in lower case, and how many each text has. Six ASCII blanks part words."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), "")))
    words = lists.flatten().cast(pa.binary())
    # Blanks at either end of a text leave an empty word there.
    real = pc.binary_length(words).to_numpy() > 0
    sizes = np.diff(np.append(0, np.cumsum(real))[lists.offsets.to_numpy() - lists.offsets[0].as_py()])
    return (words if real.all() else words.filter(pa.array(real))), sizes


def words_of(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case."""
    return _split(pa.array([text], pa.string()))[0].to_pylist()


def shape(word: bytes) -> int:
    """The shape of a word outside the vocabulary: which letters or symbols it has, and how it ends."""
    if word.isalpha():  # ASCII letters only
        return 0
    kind = next((i for i, found in enumerate(_KINDS, 1) if found(word)), 0)
    return 3 * kind + (1 if word[-1:] == b"." else 2 if word[-1:] == b"," else 0)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word``, its ``shape`` and its count ``n`` over all texts; one end per text counts as a word."""
    ship_package(docs.sparkSession)

    def count(batches):
        for batch in batches:
            if batch.num_rows:
                words, n = _split(batch.column(0))[0].value_counts().flatten()
                yield pa.RecordBatch.from_arrays([pa.concat_arrays([words, pa.array([END])]), pa.concat_arrays([n, pa.array([batch.num_rows])])],
                                                 ["word", "n"])

    def add_shape(batches):
        for batch in batches:
            shapes = pa.array([shape(w) for w in batch.column(0).to_pylist()], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), shapes, batch.column(1)], ["word", "shape", "n"])

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.mapInArrow(add_shape, "word binary, shape int, n long")


def _softmax(x: np.ndarray, chosen: np.ndarray, slopes: bool, safe: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the chosen row in each column, and the loss's slopes if wanted; ``x`` is used up.

    ``safe`` says that no number in ``x`` is too large for its exponential.
    """
    columns = np.arange(x.shape[1])
    if not safe:
        x -= x.max(0)
    found = x[chosen, columns]
    total = np.exp(x, out=x).sum(0)
    if slopes:
        x /= total
        x[chosen, columns] -= 1
    return found - np.log(total), x


class Network:
    """The recurrent unit and its two-step output over ``counts`` (occurrences of each symbol)."""

    def __init__(self, counts: np.ndarray, classes: int = CLASSES, state: int = STATE, seed: int = 0):
        rng = np.random.default_rng(seed)
        size = len(counts)
        self.edges = np.linspace(0, size, min(classes, size) + 1).astype(int)
        self.class_of = np.searchsorted(self.edges, np.arange(size), side="right") - 1
        small = lambda *shape_: rng.normal(0, 0.1, shape_).astype(np.float32)
        logs = np.log(counts + 1.0)
        totals = np.add.reduceat(counts + 1.0, self.edges[:-1])
        self.p = {"inputs": small(size, 3 * state), "turn": small(state, 3 * state) * 2,
                  "classes": small(state, len(totals)) * 0.1, "class_bias": np.log(totals).astype(np.float32),
                  "words": small(state, size) * 0.1, "word_bias": logs.astype(np.float32)}

    def read(self, before: np.ndarray, h: np.ndarray, keep: list | None = None, end: int | None = None) -> np.ndarray:
        """The state after each step's input; ``keep`` collects what backpropagation needs, with steps as columns.

        An input of ``end`` closes a text, and the next one starts from nothing.
        """
        k = h.shape[1]
        turned, states = np.ascontiguousarray(self.p["turn"].T), np.empty((*before.shape, k), np.float32)
        h = np.ascontiguousarray(h.T)
        for t, row in enumerate(before):
            if end is not None:
                h = h * (row != end)
            x, u = np.ascontiguousarray(self.p["inputs"][row].T), turned @ h
            gates = x[:2 * k]
            gates += u[:2 * k]
            np.exp(np.negative(gates, out=gates), out=gates)
            gates += 1
            np.reciprocal(gates, out=gates)
            z, r, new = gates[:k], gates[k:], x[2 * k:]
            new += r * u[2 * k:]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((h, z, r, new, u[2 * k:]))
            h = new + z * (h - new)
            states[t] = h.T
        return states

    def log_probabilities(self, states: np.ndarray, symbols: np.ndarray, slopes: dict | None = None) -> np.ndarray:
        """Natural log-probability of each symbol given its state; ``slopes`` receives the loss's slopes.

        Steps stand side by side in columns, ordered by class, so that each class is one block.
        """
        p = self.p
        of = self.class_of[symbols].astype(np.int16)
        order = np.argsort(of, kind="stable")
        of, within = of[order], symbols[order] - self.edges[of[order]]
        columns = np.ascontiguousarray(states[order].T)
        found, learn = np.empty(len(of), np.float32), slopes is not None
        # States lie between -1 and 1, which bounds what their products can reach.
        safe = all((np.abs(p[n]).sum(0) + np.abs(p[bias])).max() < _SAFE for n, bias in (("classes", "class_bias"), ("words", "word_bias")))
        if learn:
            back = np.empty_like(columns)
            slopes |= {n: np.zeros_like(p[n]) for n in ("classes", "class_bias", "words", "word_bias")}
        to_classes = np.ascontiguousarray(p["classes"].T)
        for start in range(0, len(of), BLOCK):
            block, part = columns[:, start:start + BLOCK], slice(start, start + BLOCK)
            x = to_classes @ block
            x += p["class_bias"][:, None]
            found[part], wrong = _softmax(x, of[part], learn, safe)
            if learn:
                back[:, part] = p["classes"] @ wrong
                slopes["classes"] += block @ wrong.T
                slopes["class_bias"] += wrong.sum(1)
        ends = np.searchsorted(of, np.arange(len(self.edges)))
        for low, high, first, end in zip(self.edges[:-1], self.edges[1:], ends[:-1], ends[1:]):
            words, bias = p["words"][:, low:high], p["word_bias"][low:high, None]
            for start in range(first, end, BLOCK):
                part = slice(start, min(start + BLOCK, end))
                block = columns[:, part]
                x = words.T @ block
                x += bias
                logs, wrong = _softmax(x, within[part], learn, safe)
                found[part] += logs
                if learn:
                    slopes["words"][:, low:high] += block @ wrong.T
                    slopes["word_bias"][low:high] += wrong.sum(1)
                    back[:, part] += words @ wrong
        result = np.empty_like(found)
        result[order] = found
        if learn:
            slopes["states"] = np.empty_like(states)
            slopes["states"][order] = back.T
        return result

    def slopes(self, before: np.ndarray, after: np.ndarray, h: np.ndarray, end: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Slopes of the summed loss over one window of steps, and the state after it. ``end`` sets the state back."""
        k, keep, slopes = h.shape[1], [], {}
        states = self.read(before, h, keep, end)
        self.log_probabilities(states.reshape(-1, k), after.ravel(), slopes)
        out = slopes.pop("states").reshape(states.shape)
        by_row = np.empty((3 * k, *before.shape), np.float32)
        back, slopes["turn"] = np.zeros_like(keep[0][0]), np.zeros_like(self.p["turn"])
        for t in range(len(before) - 1, -1, -1):
            was, z, r, new, u = keep[t]
            back = back + out[t].T
            moved, to_inputs = back * (1 - z), np.empty((3 * k, before.shape[1]), np.float32)
            to_new = moved * (1 - new * new)
            to_inputs[:k] = moved * (was - new) * z
            to_inputs[k:2 * k] = to_new * u * r * (1 - r)
            to_inputs[2 * k:] = to_new * r
            slopes["turn"] += was @ to_inputs.T
            back = (back * z + self.p["turn"] @ to_inputs) * (before[t] != end)
            by_row[:2 * k, t], by_row[2 * k:, t] = to_inputs[:2 * k], to_new
        order = np.argsort(before.ravel().astype(np.int16), kind="stable")
        symbols = before.ravel()[order]
        first = np.flatnonzero(np.diff(symbols, prepend=-1))
        slopes["inputs"] = np.zeros_like(self.p["inputs"])
        slopes["inputs"][symbols[first]] = np.add.reduceat(by_row.reshape(3 * k, -1).take(order, 1), first, 1).T
        return slopes, states[-1]

    def fit(self, stream: np.ndarray, end: int, rate: float = 0.01, moments: dict | None = None) -> None:
        """Truncated backpropagation over a stream of symbols in which ``end`` closes each text.

        The stream is read at several places side by side: as many as leave
        ``STEPS`` windows, ``STREAMS`` at most. ``moments`` carries the optimizer on
        from one stream to the next.
        """
        lanes = max(1, min(STREAMS, len(stream) // (WINDOW * STEPS)))
        length = len(stream) // lanes
        columns = stream[:length * lanes].reshape(lanes, length).T
        moments = {} if moments is None else moments
        if not moments:
            moments |= {"step": 0, "mean": {n: np.zeros_like(v) for n, v in self.p.items()},
                        "square": {n: np.zeros_like(v) for n, v in self.p.items()}}
        h = np.zeros((lanes, self.p["turn"].shape[0]), np.float32)
        for at in range(0, length - 1, WINDOW):
            before, after = columns[at:at + WINDOW][:length - 1 - at], columns[at + 1:at + 1 + WINDOW]
            slopes, h = self.slopes(before, after, h, end)
            moments["step"] += 1
            step = moments["step"]
            pace = rate * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
            for n, slope in slopes.items():
                slope *= 1 / after.size
                np.clip(slope, -1, 1, out=slope)
                mean, square = moments["mean"][n], moments["square"][n]
                mean *= 0.9
                mean += 0.1 * slope
                square *= 0.999
                slope *= slope
                slope *= 0.001
                square += slope
                change = np.sqrt(square, out=slope)
                change += 1e-6
                np.divide(mean, change, out=change)
                change *= pace
                self.p[n] -= change

    def score(self, texts: list[np.ndarray], end: int, window: int = 64, texts_at_once: int = 500) -> np.ndarray:
        """Natural log-probability of each text (its symbols with the end). States go on from window to window."""
        total = np.zeros(len(texts))
        lengths = np.array([len(t) for t in texts], int)
        order = np.argsort(-lengths, kind="stable")
        for group in np.split(order, range(texts_at_once, len(order), texts_at_once)):
            flat, sizes = np.concatenate([texts[i] for i in group]) if len(group) else np.zeros(0, int), lengths[group]
            starts = np.cumsum(sizes) - sizes
            h = np.zeros((len(group), self.p["turn"].shape[0]), np.float32)
            for at in range(0, sizes.max(initial=0), window):
                alive = int((sizes > at).sum())
                steps = np.arange(at, min(at + window, sizes[0]))[:, None]
                inside = steps < sizes[:alive]
                places = np.where(inside, starts[:alive] + steps, 0)
                before = np.where(inside & (steps > 0), flat[places - 1], end)
                states = self.read(before, h[:alive])
                h = states[-1]
                logs = self.log_probabilities(states[inside], flat[places[inside]])
                total[group[:alive]] += np.bincount(np.nonzero(inside)[1], logs, alive)
        return total


@dataclass
class Model:
    """A network with its vocabulary: the shared words, in the order of ``table``, and the sizes of the shapes.

    A row of ``table`` holds the word's symbol, log10(count + 1), and the same again
    if the word is outside the network's vocabulary. Its last row is the end of a text.
    """

    network: Network
    words: pa.Array
    table: np.ndarray
    shape_size: np.ndarray  # log10 of the occurrences and words of each shape, plus one

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
        """How many symbols each text has, and for each: log10(count + 1) of its shared words; log10 of their shares of
        their shapes, for words without a symbol; its rarer words; its symbols."""
        words, sizes = _split(texts)
        places = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy()
        unknown = np.flatnonzero(places < 0)
        rare = words.take(pa.array(unknown))
        found = self.table[places]
        found[unknown] = 0
        found[unknown, 0] = [*map(shape, rare.to_pylist())]
        ends = np.cumsum(sizes)
        found = np.insert(found, ends, self.table[-1], 0)
        sizes, symbols = sizes + 1, found[:, 0].astype(np.int16)
        found[:, 2] -= np.append(self.shape_size, 0)[np.minimum(symbols, SHAPES)]
        logs, within = np.add.reduceat(found[:, 1:], np.cumsum(sizes) - sizes).T
        return sizes, [pa.array(logs), pa.array(within),
                       pa.ListArray.from_arrays(pa.array(np.append(0, np.searchsorted(unknown, ends)), pa.int32()), rare),
                       pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(np.append(0, 2 * np.cumsum(sizes)).astype(np.int32)),
                                                                       pa.py_buffer(symbols)])]


def vocabulary(counts: DataFrame) -> Model:
    """An untrained model for the words in ``counts``."""
    # Words more frequent than the count that leaves about SHARED_WORDS; the limit only guards the driver.
    rows = counts.count()
    least = counts.agg(F.percentile_approx("n", max(0.0, 1 - SHARED_WORDS / rows), 100_000)).first()[0] \
        if rows > SHARED_WORDS else 0
    top = counts.filter(F.col("n") > least).orderBy(F.desc("n"), "word").limit(SHARED_WORDS).toPandas()
    words, n, shapes = [bytes(w) for w in top.word], top.n.to_numpy(), top["shape"].to_numpy()
    known = [i for i, w in enumerate(words) if w != END][:VOCABULARY]
    # Occurrences and words of each shape, without those the network knows by themselves.
    sizes = np.zeros((SHAPES, 2))
    for r in counts.filter(F.col("word") != F.lit(END)).groupBy("shape").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        sizes[r["shape"]] = r["n"], r["v"]
    np.subtract.at(sizes, shapes[known], np.stack([n[known], np.ones(len(known))], 1))
    # Symbols: the shapes, the end, then the vocabulary by frequency.
    ends = counts.filter(F.col("word") == F.lit(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    network = Network(np.concatenate([sizes[:, 0], [ends], n[known]]))
    logs = np.log10(n + 1.0)
    table = np.stack([shapes, logs, logs], 1)
    table[known, 0], table[known, 2] = SHAPES + 1 + np.arange(len(known)), 0
    # Every text has an end, however many words are more frequent.
    table = np.append(table, [[SHAPES, np.log10(ends + 1.0), 0]], 0)
    return Model(network, pa.array(words, pa.binary()), table, np.log10(sizes.sum(1) + 1))


def _learned(texts: DataFrame, network: Network, rate: float) -> Network:
    """The network after every task has learned from its own texts; the weights are averaged by words read."""
    spark = texts.sparkSession
    shared, names = spark.sparkContext.broadcast(network), list(network.p)

    def learn(batches):
        own, moments, held, read, waiting = deepcopy(shared.value), {}, [np.array([SHAPES], np.int16)], 0, 0

        def fit():
            nonlocal held, read, waiting
            stream = np.concatenate(held)
            read += len(stream) - 1
            own.fit(stream.astype(np.int64), SHAPES, rate, moments)
            held, waiting = [stream[-1:]], 0

        for batch in batches:
            for text in batch.column(0):
                held.append(np.frombuffer(text.as_buffer(), np.int16))
                waiting += len(held[-1])
                if waiting > STREAM_WORDS:
                    fit()
        if len(held) > 1:
            fit()
        if read:
            weights = np.concatenate([own.p[n].ravel() for n in names]).astype(np.float64) * read
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([read]), pa.array([weights.tobytes()])],
                                             ["task", "read", "weights"])

    def add(tasks: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(w.as_buffer()) for w in tasks.column("weights"))
        return pa.table({"read": [sum(tasks.column("read").to_pylist())], "weights": [total.tobytes()]})

    # Sums of sums: neither a task nor the driver gets more than the square root of all.
    groups = int(texts.rdd.getNumPartitions() ** 0.5) + 1
    sums = texts.select("symbols").mapInArrow(learn, "task long, read long, weights binary") \
        .groupBy(F.col("task") % groups).applyInArrow(add, "read long, weights binary").collect()
    read = sum(r["read"] for r in sums)
    if read:
        mean, at = sum(np.frombuffer(r["weights"]) for r in sums) / read, 0
        for n in names:
            size = network.p[n].size
            network.p[n] = mean[at:at + size].reshape(network.p[n].shape).astype(np.float32)
            at += size
    return network


def train(texts: DataFrame, network: Network, rate: float = 0.01) -> Network:
    """Learn from every text once, in rounds; ``texts`` has their ``symbols`` and a random long ``row``.

    In a round each task runs truncated backpropagation over its own part,
    starting from the weights that all tasks agreed on in the round before.
    """
    eighth, start = F.pmod("row", F.lit(8)), 0
    for size in ROUNDS:
        network = _learned(texts.where((eighth >= start) & (eighth < start + size)), network, rate)
        start, rate = start + size, rate / 2
    return network


def likelihoods(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text by a model learned from the rows where ``training`` holds.

    Returns doc_id, n_tokens (words and the end), n_known (those that occur in
    training), train_tokens, base_score (log10-likelihood by counts plus one)
    and score (log10-likelihood by the network). Null texts count as empty. An
    empty training set gives an untrained network and a base score of zero.
    """
    spark = docs.sparkSession
    counts = written(word_counts(docs.filter(training)), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model = vocabulary(counts)
    shared = spark.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["row", "doc_id", "learns", "n_tokens", "known", "logs", "within", "rare", "symbols"]

    def encode(batches):
        model = shared.value
        for batch in batches:
            for part in (batch.slice(at, _TEXTS) for at in range(0, batch.num_rows, _TEXTS)):
                # Words outside the vocabulary: the network gives their shape, the counts the word within it.
                sizes, (logs, within, rare, symbols) = model.encode(part.column(1))
                known = sizes - rare.value_lengths().to_numpy() - (tokens == 0)
                columns = [pa.array([random.getrandbits(62) for _ in sizes]), part.column(0), part.column(2), pa.array(sizes), pa.array(known),
                           logs, within, rare, symbols]
                yield pa.RecordBatch.from_arrays(columns, names)

    encoded = written(docs.select("doc_id", "text", training.alias("learns")).mapInArrow(
        encode, f"row long, doc_id {kind}, learns boolean, n_tokens long, known long, logs double, within double, rare array<binary>, "
                "symbols binary"), "encoded-texts")
    network = spark.sparkContext.broadcast(train(encoded.where("learns").select("row", "symbols"), model.network))

    def score(batches):
        for batch in batches:
            if batch.num_rows:
                texts = [np.frombuffer(s.as_buffer(), np.int16).astype(np.int64) for s in batch.column(0)]
                found = pa.array(network.value.score(texts, SHAPES) / np.log(10))
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], found], [*batch.schema.names[1:], "model"])

    scored = encoded.select("symbols", "row", "doc_id", "n_tokens", "known", "logs", "within").mapInArrow(
        score, f"row long, doc_id {kind}, n_tokens long, known long, logs double, within double, model double")
    # Counts of the rarer words, summed for each text.
    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts, "word") \
        .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs"))
    more = F.coalesce("more_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * F.log10(F.lit(tokens + distinct + 1.0))).alias("base_score"),
        (F.col("model") + F.col("within") + more).alias("score"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document, learned outside the held-out seventh of the ids."""
    kept_out = held_out(F.col("doc_id"), 7, 2)
    scored = likelihoods(read_documents(spark, folder).select("doc_id", "text"), ~kept_out)
    return scored.select("doc_id", kept_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

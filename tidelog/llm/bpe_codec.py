"""Byte-pair encoding of whole texts by backtracking over longest matches, and decoding by an offset table.

The encoder never replays merges. An Aho-Corasick automaton gives the longest
vocabulary token at every byte; a candidate is kept only if it may stand next
to the token before it, and otherwise gives way to its next shorter prefix.
Which neighbours are compatible follows from the merge table alone, so the
result equals that of applying all merges in order, in linear time.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.common import read_documents
from tidelog.session import ship_package

TOKENIZER_FILE = "byte_bpe_50k.json"

# The split pattern of byte-level BPE vocabularies, given its classes of letters, numbers and white
# space: contractions, words, numbers, symbols, white space.
SPLIT = "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{L}{N}{S}]+|[{S}]+(?![^{S}])|[{S}]+"

# Scripts whose letters and digits every Unicode version classes alike. Texts with other
# characters are split by the tokenizer library itself, which may know an older version.
STABLE = "[\x00-՗Ḁ-῾ -⁯ぁ-ゖァ-ヺ一-鿕가-힣]*"

# Distinct words kept with their ids in each Python worker; beyond it the memory starts anew.
WORDS_KEPT = 100_000


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies spell bytes as printable letters; this maps each letter to its byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _splitter():
    """``findall`` of the split pattern for texts of stable characters.

    The standard ``re`` module has no Unicode classes but is the faster one,
    so the classes are spelled out as ranges.
    """
    import regex

    stable = "".join(re.findall(STABLE[:-1], "".join(map(chr, range(0xD7A4)))))

    def ranges(category: str) -> str:
        runs = regex.findall(rf"{category}+", stable)
        parts = [p for run in runs for p in _unbroken(run)]
        return "".join(f"{re.escape(a)}-{re.escape(b)}" for a, b in parts)

    return re.compile(SPLIT.format(L=ranges(r"\p{L}"), N=ranges(r"\p{N}"), S=ranges(r"\s"))).findall


def _unbroken(run: str) -> list[tuple[str, str]]:
    """First and last characters of the stretches of consecutive code points in a sorted run."""
    cuts = [0, *[i for i in range(1, len(run)) if ord(run[i]) != ord(run[i - 1]) + 1], len(run)]
    return [(run[a], run[b - 1]) for a, b in zip(cuts, cuts[1:])]


def _vocabulary(spec: dict) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of the ordinary tokens by their bytes, and of the special tokens by their text."""
    letters = _byte_letters()
    tokens = {_spell(t, letters): i for t, i in spec["model"]["vocab"].items() if all(c in letters for c in t)}
    return tokens, {t["content"]: t["id"] for t in spec.get("added_tokens", [])}


def _spell(token: str, letters: dict[str, int]) -> bytes:
    return bytes(letters[c] for c in token)


class BpeDecoder:
    """Decoder for one byte-level BPE vocabulary (the text of a tokenizer JSON file)."""

    def __init__(self, definition: str):
        tokens, special = _vocabulary(json.loads(definition))
        # Offset table: all tokens' bytes in one run, and where each begins.
        texts = {i: t for t, i in tokens.items()} | {i: t.encode() for t, i in special.items()}
        pieces = [texts.get(i, b"") for i in range(1 + max(texts))]
        self._bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self._offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids; bytes that are not UTF-8 become replacement characters."""
        ids = np.frombuffer(ids, "<u4")
        starts = self._offsets[ids]
        lengths = self._offsets[ids + 1] - starts
        ends = np.cumsum(lengths)
        if not len(ids):
            return ""
        places = np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
        return self._bytes[places].tobytes().decode("utf-8", "replace")


class BpeEncoder:
    """Encoder for one byte-level BPE vocabulary (the text of a tokenizer JSON file)."""

    def __init__(self, definition: str):
        import ahocorasick
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        letters = _byte_letters()
        vocab, self._special = _vocabulary(spec)
        size = 1 + max([*vocab.values(), *self._special.values()])

        # Merge table: the pair each token is made of, and when (rank) that merge happens.
        self._rank, self._parts, self._made = {}, {}, [-1] * size
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (_spell(t, letters) for t in (merge.split(" ") if isinstance(merge, str) else merge))
            pair = vocab[left], vocab[right]
            token = vocab[left + right]
            if token not in self._parts:
                self._parts[token], self._made[token] = pair, rank
            self._rank[pair] = rank
        usable = {t: i for t, i in vocab.items() if len(t) == 1 or i in self._parts and self._reachable(i)}
        self._automaton = ahocorasick.Automaton()
        for token, i in usable.items():
            self._automaton.add_word(token.decode("latin-1"), (len(token) - 1, i))
        self._automaton.make_automaton()
        self._whole = {t.decode("latin-1"): array("I", [i]).tobytes() for t, i in usable.items()}
        self._length = [0] * size
        self._shorter = [-1] * size
        for token, i in usable.items():
            self._length[i] = len(token)
            self._shorter[i] = next((usable[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in usable), -1)

        self._find = _splitter()
        self._stable = re.compile(STABLE).fullmatch
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")") \
            if self._special else None
        no_model = {"model": spec["model"] | {"vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None}
        self._splitter = Tokenizer.from_str(json.dumps(spec | no_model)).pre_tokenizer
        self._known: dict[str, bytes] = {}
        self._adjacent: dict[int, bool] = {}

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge ranked before ``until`` crosses the border between two tokens.

        Takes both tokens apart again at the border, the later merge first. At
        each step the two border pieces stood side by side until the next
        merge took one of them; a merge of the two before that moment would
        have joined them. Of equal merges the leftmost happens first.
        """
        made, parts, rank = self._made, self._parts, self._rank
        left_until = right_until = until
        while True:
            joined = rank.get((left, right))
            if joined is not None and joined < left_until and joined <= right_until:
                return False
            if made[left] > made[right]:
                left_until, left = made[left], parts[left][1]
            elif made[right] >= 0:
                right_until, right = made[right], parts[right][0]
            else:
                return True

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` as neighbours (answers are kept in a table)."""
        key = left << 32 | right
        known = self._adjacent.get(key)
        if known is None:
            if len(self._adjacent) > WORDS_KEPT:
                self._adjacent.clear()
            known = self._adjacent[key] = self._stay_apart(left, right, len(self._rank))
        return known

    def _reachable(self, token: int) -> bool:
        """Whether merging a token's own text gives that token."""
        return self._made[token] < 0 or self._stay_apart(*self._parts[token], self._made[token])

    def _encode_word(self, word: str) -> bytes:
        text = word.encode().decode("latin-1")
        size = len(text)
        if (whole := self._whole.get(text)) is not None:
            return whole
        longest = [-1] * size
        for end, (before, token) in self._automaton.iter(text):
            longest[end - before] = token
        length, adjacent = self._length, self._adjacent
        tokens: list[int] = []
        dead = set()
        at, token, last = 0, longest[0], -1
        while at < size:
            while token >= 0:
                end = at + length[token]
                if end not in dead:
                    if last < 0:
                        break
                    fits = adjacent.get(last << 32 | token)
                    if self._compatible(last, token) if fits is None else fits:
                        break
                token = self._shorter[token]
            if token >= 0:
                tokens.append(token)
                at, last = end, token
                if at < size:
                    token = longest[at]
            elif tokens:  # no token fits here: the one before must be shorter
                dead.add(at)
                token = tokens.pop()
                at -= length[token]
                token, last = self._shorter[token], tokens[-1] if tokens else -1
            else:
                raise ValueError(f"the vocabulary cannot spell {word!r}")
        return array("I", tokens).tobytes()

    def _encode_plain(self, text: str) -> bytes:
        known = self._known
        words = self._find(text) if self._stable(text) else \
            [text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text)]
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > WORDS_KEPT:
                known.clear()
            for w in words:
                if w not in known:
                    known[w] = self._encode_word(w)
            return b"".join([known[w] for w in words])

    def encode(self, text: str) -> bytes:
        """Token ids of a text, packed as little-endian unsigned 32-bit integers."""
        if self._cut is None or not any(s in text for s in self._special):
            return self._encode_plain(text)
        return b"".join(array("I", [self._special[p]]).tobytes() if p in self._special else self._encode_plain(p)
                        for p in self._cut.split(text) if p)


# One of each per Python worker; one that only decodes holds no automaton.
@lru_cache(maxsize=1)
def _encoder(definition: str) -> BpeEncoder:
    return BpeEncoder(definition)


@lru_cache(maxsize=1)
def _decoder(definition: str) -> BpeDecoder:
    return BpeDecoder(definition)


class Bpe:
    """Column functions for one tokenizer file, read once on the driver and broadcast (a few MB)."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        ship_package(spark)
        with open(tokenizer_file, encoding="utf-8") as f:
            definition = spark.sparkContext.broadcast(f.read())

        def encode(texts: pa.Array) -> pa.Array:
            codec = _encoder(definition.value)
            return pa.array([codec.encode(t.as_py() or "") for t in texts], pa.binary())

        def decode(ids: pa.Array) -> pa.Array:
            codec = _decoder(definition.value)
            return pa.array([None if i is None else codec.decode(i) for i in ids.to_pylist()], pa.string())

        def there_and_back(texts: pa.Array) -> pa.Array:
            # The small decoder comes first: the encoder then reuses the memory that reading the file took.
            decoder, encoder = _decoder(definition.value), _encoder(definition.value)
            ids = [encoder.encode(t.as_py() or "") for t in texts]
            decoded = pa.array(map(decoder.decode, ids), pa.string())
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["token_ids", "decoded"])

        # Marked non-deterministic only so that the optimizer never runs them twice for one row.
        self._encode = F.arrow_udf(encode, "binary").asNondeterministic()
        self._decode = F.arrow_udf(decode, "string").asNondeterministic()
        self._both = F.arrow_udf(there_and_back, "struct<token_ids: binary, decoded: string>").asNondeterministic()

    def encode(self, text: Column) -> Column:
        """Packed little-endian 32-bit token ids (binary); a null text counts as empty."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The text that packed token ids spell; null for null."""
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """``token_ids`` as :meth:`encode` gives them and the text ``decoded`` from them, by one worker instead of two."""
        return self._both(text)


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """The byte-level vocabulary in a tokenizer folder (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids`` (packed ids) and ``n_tokens`` to documents.

    Null and empty texts have no ids; other columns stay, and columns of those
    two names are replaced.
    """
    bpe = Bpe(docs.sparkSession, tokenizer_file)
    return docs.withColumn("token_ids", bpe.encode(F.col("text"))) \
        .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both directions."""
    bpe = Bpe(spark, tokenizer_path())
    both = read_documents(spark, folder).select("doc_id", bpe.round_trip(F.col("text")).alias("both")).select("doc_id", "both.*")
    return both.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))

"""Phrase mining against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidelog.llm import phrase_mining


def expected(rows, least, longest, kept):
    """Collocations by the definition, with Python's whole numbers."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", plain):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= f[p[i:j]]}
        rows = []
        for p, a in frequent.items():
            if p not in inner:
                score, cut = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        found += [(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:kept], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few words, so that phrases repeat; with odd rows."""
    rng = random.Random(5)
    words = ["the", "The", "new", "york", "times", "été", "a_b", "x\x01y", "ß", "of", "日本", "rare"]
    weights = [9, 3, 5, 5, 4, 2, 1, 1, 1, 6, 2, 0.1]
    rows = [("".join(rng.choices(words, weights)[0] + rng.choice([" "] * 9 + ["  ", "\t", ". ", "\n", ", "]) for _ in range(rng.randint(0, 60))),
             rng.choice(["en", "en", "fr", None])) for _ in range(300)]
    return rows + [(None, "en"), ("", None), ("new york times " * 3000, "en"), ("...", "xx"), ("new york", "xx")] + rows[:5]


@pytest.mark.parametrize("shared", [1_000_000, 20, 0])
def test_phrases_equal_plain_count(spark, texts, shared):
    docs = spark.createDataFrame([(*r, 1) for r in texts], "text string, lang string, n int").repartition(5)
    found = phrase_mining.collocations(docs, least=8, kept=40, shared_phrases=shared)
    assert sorted(map(tuple, found.collect())) == expected(texts, 8, 5, 40)


def test_no_rows_no_phrases(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrase_mining.collocations(docs).collect() == []


def test_trie_finds_what_was_added():
    rng = np.random.default_rng(1)
    trie = phrase_mining.PhraseTrie(50)
    pairs = {tuple(p) for p in rng.integers(0, 50, (400, 2)).tolist()}
    before, word = np.array(sorted(pairs)).T
    states = trie.add(before + 1, word)
    assert len(set(states)) == len(pairs)
    words = rng.integers(-1, 50, 5000).astype(np.int32)
    at, _ = trie.accepted(words, 2)
    assert at.tolist() == [i for i in range(4999) if (words[i], words[i + 1]) in pairs]


def test_tasks_can_share_the_phrases_of_a_billion_words():
    """Texts of 1.6 billion words have over two million frequent phrases; their trie must still fit every worker."""
    rng = np.random.default_rng(2)
    trie, words = phrase_mining.PhraseTrie(50_000), 50_000
    pairs = np.unique(rng.zipf(1.3, 400_000) % words * words + rng.zipf(1.3, 400_000) % words)
    trie.add(pairs // words + 1, pairs % words)
    each = (trie.base.nbytes + trie.owner.nbytes) / (words + len(pairs))
    assert phrase_mining.SHARED_PHRASES >= 10_000_000
    assert each * phrase_mining.SHARED_PHRASES < 300_000_000

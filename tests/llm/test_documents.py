"""The document operators against brute force, exact round trips and held-out rows, odd rows included."""

import collections
import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidelog.llm import (bpe_codec, divergence_rules, license_sentences, order_sampling, pivot_search, quality_ranking,
                         recurrent_lm, secret_forest, simhash_trees, word_language)
from tidelog.llm.components import connected

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string"
PROSE = "the old house of the river is quiet and it was that way for a long time in the rain "


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: repeats, nulls, empty and very long texts, and columns whose names the operators use themselves."""
    rng = random.Random(1)
    words = PROSE.split() + ["bridge", "stone,", "light.", "boat", "winter", "été", "naïve", "日本"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [None, "", " \n\t", "one", "one", prose(6_000), "!!! ###", *(prose(rng.randint(5, 120)) for _ in range(60))]
    texts += [texts[-1] + " more", texts[-1], PROSE * 6]
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 4}", None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def empty(docs):
    return docs.limit(0)


def test_bpe_matches_the_tokenizer_library(spark, docs):
    from tokenizers import Tokenizer
    path = bpe_codec.tokenizer_path()
    library = Tokenizer.from_file(path)
    definition = open(path, encoding="utf-8").read()
    encoder, decoder = bpe_codec.BpeEncoder(definition), bpe_codec.BpeDecoder(definition)
    rng = random.Random(2)
    parts = ["a", "the", "ing", " ", "  ", "\n", "é", "日", "😀", "12", "!", "'s", "<|endoftext|>", "\x85", "ab", "--", "zz", "Ġ", "՘"]
    for _ in range(3_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert decoder.decode(encoder.encode(text)) == text
    encoded = bpe_codec.encode_documents(docs, path)
    decoded = encoded.select("doc_id", "text", bpe_codec.Bpe(spark, path).decode(F.col("token_ids")).alias("back")).collect()
    assert all(r.back == (r.text or "") for r in decoded) and len(decoded) == docs.count()
    assert bpe_codec.encode_documents(empty(docs), path).count() == 0


def test_simhash_groups_equal_brute_force(docs):
    found = {r.doc_id: r for r in simhash_trees.near_duplicates(docs).collect()}
    prints = {i: simhash_trees.fingerprint(t) for i, t in texts_of(docs).items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    assert {i: r.component_id for i, r in found.items()} == group
    assert simhash_trees.keep_first(docs).count() == len(set(group.values()))
    assert simhash_trees.near_duplicates(empty(docs)).count() == 0


def test_one_document_of_each_group_stays_when_ids_repeat(spark):
    rows = [(1, PROSE * 3)] * 3 + [(2, PROSE * 3), (None, PROSE * 3)] + [(None, "quite another text about stones")] * 2
    kept = simhash_trees.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, PROSE * 3), (None, "quite another text about stones")]


def test_vantage_trees_lose_no_close_pair():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 2 ** 64, 300, dtype=np.uint64)
    near = np.array([v ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, 4, replace=False))) for v in values], np.uint64)
    leaf, at = simhash_trees.leaves(np.concatenate([values, near]), 9)
    of = collections.defaultdict(set)
    for x, i in zip(leaf.tolist(), at.tolist()):
        of[i].add(x)
    assert all(of[i] & of[300 + i] for i in range(300))


def test_components_of_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(-5, -9), (-9, -7)], "a long, b long")
    found = {r.node: r.component for r in connected(links).collect()}
    assert found == {i: 0 for i in range(201)} | {-5: -9, -9: -9, -7: -9}


def test_basic_counts_equal_plain_python(docs):
    def counts(text):
        w = re.findall(r"[^ \t-\r]+", text)
        at = collections.defaultdict(list)
        for i in range(len(w) - 7):
            at[tuple(w[i:i + 8])].append(i)
        covered = {j for v in at.values() if len(v) > 1 for i in v for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
        return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)
    rows = divergence_rules.judge(docs).collect()
    assert {r.doc_id: tuple(r[1:6]) for r in rows} == {i: counts(t) for i, t in texts_of(docs).items()}
    assert divergence_rules.judge(empty(docs)).count() == 0


def test_mix_meets_its_targets(docs):
    rows = order_sampling.mix(docs).collect()
    sources = collections.defaultdict(list)
    for r in rows:
        assert 0 <= r.copies <= 2
        sources[r.source].append(r)
    assert sum(v[0].target for v in sources.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for found in sources.values():
        assert abs(sum(r["size"] * r.copies for r in found) - found[0].target) <= max(r["size"] for r in found) / 2 + 1
    assert {tuple(r) for r in rows} == {tuple(r) for r in order_sampling.mix(docs.repartition(5)).collect()}
    assert order_sampling.mixed(docs).count() == sum(r.copies for r in rows)
    assert order_sampling.mix(empty(docs)).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(0, 0.2, 16).tolist()) for i in range(150)] + [(200 + i, [0.1] * 16) for i in range(20)]
    odd = [(900, None), (901, [None] * 16), (902, [float("nan")] * 16), (None, [0.1] * 16), vectors[0]]
    table = spark.createDataFrame(vectors + odd, "id long, e array<double>")
    found = pivot_search.top_k(pivot_search.quantised(table, "e"), F.col("id") % 10 == 0, annuli=3, block=40).collect()
    exact = {i: [math.floor(256 * x) for x in v] for i, v in vectors}
    expected = set()
    for q in (i for i in exact if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(exact[q], exact[i])), i) for i in exact if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert pivot_search.top_k(pivot_search.quantised(table.limit(0), "e"), F.lit(True)).count() == 0


def test_query_parts_are_even_for_multiples():
    for parts in (2, 5, 10, 50):
        sizes = np.bincount(pivot_search._part_of(np.arange(0, 500_000, 50), parts), minlength=parts)
        assert sizes.min() > 0.7 * 10_000 / parts


def test_secrets_are_found_and_masked(spark):
    # Credentials made up for the test.
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    rows = [(i, f'{PROSE} token = "{key[i:] + key[:i]}" {PROSE}') for i in range(30)] + \
        [(100 + i, f"{PROSE} {4111111111111111 + 7 * i} {PROSE}") for i in range(30)] + [(300, None), (301, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in secret_forest.secrets(table).filter("secret").collect()} == set(range(30))
    masked = {r.doc_id: r.text for r in secret_forest.redact(table).collect()}
    assert len(masked) == len(rows) and masked[0] == f'{PROSE} token = "[SECRET]" {PROSE}' and masked[300] is None
    assert secret_forest.secrets(table.limit(0)).count() == 0


def test_secrets_are_masked_in_rows_without_an_id(spark):
    # Credentials made up for the test.
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    rows = [(None if i % 2 else 7, f'{PROSE} token = "{key[i:] + key[:i]}" {PROSE}') for i in range(10)] + [(None, None), (None, PROSE)]
    masked = secret_forest.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(masked) == len(rows)
    assert sum(f'token = "[SECRET]" {PROSE}' in (r.text or "") for r in masked) == 10


def test_every_secret_of_a_word_is_masked(spark):
    # Credentials made up for the test.
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    forms = {
        f"aws_secret_access_key={key}": "aws_secret_access_key=[SECRET]",
        f"GITHUB_TOKEN={key} and the token": "GITHUB_TOKEN=[SECRET] and the token",
        f'{{"client_secret":"{key}","size":12,"api_key":"{key[::-1]}","password":"pa(ss"}}':
            '{"client_secret":"[SECRET]","size":12,"api_key":"[SECRET]","password":"[SECRET]"}',
        "DB_PASSWORD=river by the river": "DB_PASSWORD=[SECRET] by the river",
        "password: river\nthe river": "password: [SECRET]\nthe river",
        'the "password" : "river" of': 'the "password" : "[SECRET]" of',
        "token=eyJhbGciOi.eyJzdWIiOi.c2lnbmF0dXJl end": "token=[SECRET] end",
        "token = lexer.next(text) password=None author: Smith": "token = lexer.next(text) password=None author: Smith"}
    rows = [(i, f"{PROSE}{t}") for i, t in enumerate(forms)] + [(100 + i, f"{PROSE} {4111111111111111 + 7 * i} {PROSE}") for i in range(30)]
    masked = {r.doc_id: r.text for r in secret_forest.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [masked[i] for i in range(len(forms))] == [PROSE + t for t in forms.values()]


def test_placeholders_are_no_secrets(spark):
    # Credentials made up for the test.
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    false = ["password: required", "token: example", 'api_key = "YOUR_API_KEY_HERE"', "secret=changeme", "token: xxxxxxxxxxxxxxxx"]
    rows = [(i, f"{PROSE} {t} {PROSE}") for i, t in enumerate(false)] + \
        [(100 + i, f'{PROSE} token = "{key[i:] + key[:i]}" {PROSE}') for i in range(30)] + \
        [(200 + i, f"{PROSE} {4111111111111111 + 7 * i} {PROSE}") for i in range(30)]
    for some in (rows, rows[:35]):  # with and without findings that are no credentials by their place
        table = spark.createDataFrame(some, "doc_id long, text string")
        masked = {r.doc_id: r.text for r in secret_forest.redact(table).collect()}
        assert {i for i, t in some if masked[i] != t} == set(range(100, 130))


def test_stages_take_columns_of_any_name(spark):
    # Credentials made up for the test.
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    names = ["doc_id", "text", "source", "_id", "_row", "_score", "_copies", "_values", "row", "number", "copies", "key", "a.b"]
    rows = [(i if i % 3 else None, f'{PROSE} {i * 7919} token = "{key[i:] + key[:i]}"', "s", *[f"{n}{i}" for n in names[3:]]) for i in range(30)]
    table = spark.createDataFrame(rows + rows[:2], ", ".join(f"`{n}` {'long' if n == 'doc_id' else 'string'}" for n in names))
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    others = {r[3:] for r in rows}
    for stage in (secret_forest.redact, order_sampling.mixed, lambda t: simhash_trees.keep_first(t, 4, 0), lambda t: quality_ranking.keep_good(t, labels)):
        found = stage(table)
        assert found.columns == names and {tuple(r)[3:] for r in found.collect()} <= others
    assert "[SECRET]" in secret_forest.redact(table).first().text


def test_mixed_rows_without_ids_reach_their_target(spark):
    rows = [(None, f"word{i} " * (i % 40 + 1), "ab"[i % 3 == 0]) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = {r.source: r.target for r in order_sampling.mix(table).collect()}
    taken = {"a": 0, "b": 0}
    for r in order_sampling.mixed(table).collect():
        taken[r.source] += len(r.text.split())
    assert all(abs(taken[s] - targets[s]) <= 40 for s in taken)


def test_licences_follow_the_order_of_sentences(spark):
    s = license_sentences.SENTENCES
    bsd = [s["bsd-grant"], s["bsd-source"], s["bsd-binary"]]
    rows = [(1, "Intro.\nReleased under the MIT License."), (2, ".\n".join(x.capitalize() for x in bsd)),
            (3, ".\n".join(reversed(bsd))), (4, ".\n".join([*bsd, s["bsd-names"]])), (5, None), (6, "A licence to print money.")]
    found = license_sentences.licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.licences for r in found} == {1: ["MIT"], 2: ["BSD-2-Clause"], 3: [], 4: ["BSD-3-Clause"]}


# Notices as they are published, wrapped and behind comment marks.
NOTICES = {
    "Apache-2.0": """/*
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 *
 * Unless required by applicable law or agreed to in writing, software
 * distributed under the License is distributed on an "AS IS" BASIS,
 * WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
 */""",
    "GPL-3.0": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or
modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2
of the License, or (at your option) any later version.""",
    "LGPL-2.1": """// This library is free software; you can redistribute it and/or
// modify it under the terms of the GNU Lesser General Public
// License as published by the Free Software Foundation; either
// version 2.1 of the License, or (at your option) any later version.""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
    "MIT": "Some words\nThis project is licensed under the MIT License.",
    "AGPL-3.0": "// SPDX-License-Identifier: AGPL-3.0-or-later\nint main;",
}


def test_published_notices_are_recognised(spark):
    rows = [(name, text) for name, text in NOTICES.items()] + [("none", "A licence to print money " * 50_000), ("empty", "")]
    found = license_sentences.licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.doc_id: r.licences for r in found} == {name: [name] for name in NOTICES}
    assert license_sentences.licences(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(5)
    lengths, scores, moves = np.array([4, 3, 1]), rng.normal(size=(8, 3)), np.exp(rng.normal(size=(3, 3)))
    found, at = word_language.marginals(scores, lengths, moves), 0
    for n in lengths:
        expected = np.zeros((n, 3))
        for path in itertools.product(range(3), repeat=int(n)):
            weight = math.exp(sum(scores[at + i, x] for i, x in enumerate(path))) * math.prod(moves[a, b] for a, b in zip(path, path[1:]))
            expected[range(n), path] += weight
        assert np.allclose(expected / expected.sum(1, keepdims=True), found[at:at + n])
        at += n


def test_languages_of_held_out_documents(spark, data_dir, docs):
    found = word_language.document_languages(spark, f"{data_dir}/sf0.01").filter("held_out")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    assert found.join(truth, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = {r.doc_id: r for r in word_language.predict(docs, word_language.train(docs)).collect()}
    assert odd[0].lang_pred == odd[1].lang_pred == odd[6].lang_pred == "und" and odd[3].lang_pred == "en"
    assert word_language.predict(empty(docs), word_language.train(empty(docs))).count() == 0


def test_quality_of_held_out_documents(spark, data_dir, docs):
    found = quality_ranking.document_quality(spark, f"{data_dir}/sf0.01").filter("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    assert found.join(labels, "doc_id").select(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9
    unlabelled = labels.limit(0)
    assert quality_ranking.keep_good(docs, unlabelled).columns == docs.columns


def test_likelihoods(docs):
    training = F.col("doc_id") % 3 != 0
    texts, seen = texts_of(docs), collections.Counter()
    for i, t in texts.items():
        if i % 3:
            seen.update([*recurrent_lm.words_of(t), recurrent_lm.END])
    n, v = sum(seen.values()), len(seen)
    rows = recurrent_lm.likelihoods(docs, training).collect()
    for r in rows:
        words = [*recurrent_lm.words_of(texts[r.doc_id]), recurrent_lm.END]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(seen[w] > 0 for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in words))
        assert r.score < 0
    assert recurrent_lm.likelihoods(empty(docs), training).count() == 0


def test_end_counts_where_many_words_are_more_frequent(spark, monkeypatch):
    monkeypatch.setattr(recurrent_lm, "SHARED_WORDS", 3)
    texts = spark.createDataFrame([(1, "a b c d e " * 9), (2, "a b c d e " * 9)], "doc_id long, text string")
    for r in recurrent_lm.likelihoods(texts, F.lit(True)).collect():
        assert r.n_known == r.n_tokens == 46
        assert r.base_score == pytest.approx(45 * math.log10(19 / 99) + math.log10(3 / 99))


def test_texts_are_encoded_together_as_one_by_one():
    texts = ["  The cat\x0b sat. ", None, "", " ", "A b\x1cc THE", "x" * 50 + " the \u00c9t\u00e9 the"]
    table = np.array([[recurrent_lm.SHAPES + 1, 0.5, 0], [0, 0.25, 0.25], [recurrent_lm.SHAPES, 0.125, 0]])
    model = recurrent_lm.Model(None, pa.array([b"the", b"cat"]), table, np.arange(recurrent_lm.SHAPES) / 8 + 1)
    sizes, columns = model.encode(pa.array(texts))
    assert sizes.tolist() == [4, 1, 1, 1, 4, 5]
    assert columns[2].to_pylist() == [[b"sat."], [], [], [], [b"a", b"b\x1cc"], [b"x" * 50, "\u00c9t\u00e9".encode()]]
    for i, text in enumerate(texts):
        alone = model.encode(pa.array([text], pa.string()))
        assert [sizes[i], *[c[i].as_py() for c in columns]] == [alone[0][0], *[c[0].as_py() for c in alone[1]]]


def test_blocks_change_no_probability(monkeypatch):
    network = recurrent_lm.Network(np.array([5.0, 3, 2, 7, 1, 1]), classes=2, state=4)
    states, symbols = np.random.default_rng(1).uniform(-1, 1, (40, 4)).astype(np.float32), np.arange(40) % 6
    whole, found = {}, {}
    expected = network.log_probabilities(states, symbols, whole)
    for block, safe in ((7, 60), (7, 0)):
        monkeypatch.setattr(recurrent_lm, "BLOCK", block)
        monkeypatch.setattr(recurrent_lm, "_SAFE", safe)
        assert np.allclose(network.log_probabilities(states, symbols, found), expected, atol=1e-5)
        assert all(np.allclose(found[n], whole[n], atol=1e-5) for n in whole)


def test_recurrent_network_slopes():
    """Backpropagated output slopes agree with differences of the loss, and windows do not change a score."""
    network = recurrent_lm.Network(np.array([5.0, 3, 2, 7, 1, 1]), classes=2, state=4)
    texts = [np.array([1, 2, 3, 0]), np.array([4, 0])]
    assert np.allclose(network.score(texts, 0, window=2), network.score(texts, 0, window=50), atol=1e-5)
    states, symbols, slopes = np.random.default_rng(6).normal(size=(6, 4)), np.arange(6), {}
    network.log_probabilities(states, symbols, slopes)
    step = np.zeros((6, 4))
    step[2, 1] = 1e-3
    change = (network.log_probabilities(states - step, symbols) - network.log_probabilities(states + step, symbols)).sum() / 2e-3
    assert change == pytest.approx(slopes["states"][2, 1], abs=1e-3)
    # Every kind of weight, over a window in which texts end.
    before, after = np.random.default_rng(7).integers(0, 6, (2, 9, 3))
    network.p = {n: v * 5 for n, v in network.p.items()}
    h = np.full((3, 4), 0.3, np.float32)
    slopes, _ = network.slopes(before, after, h, 0)

    def loss():
        now, total = h, 0.0
        for row, target in zip(before, after):
            now = network.read(row[None], now * (row != 0)[:, None])[0]
            total -= network.log_probabilities(now, target).sum()
        return total

    for name, slope in slopes.items():
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        network.p[name][place] += 0.01
        above = loss()
        network.p[name][place] -= 0.02
        assert (above - loss()) / 0.02 == pytest.approx(slope[place], rel=0.02), name
        network.p[name][place] += 0.01


def test_every_text_teaches_the_network(spark):
    """A pattern that only the last tenth of the texts holds makes its own kind of text likelier, at equal word counts."""
    rng = random.Random(4)
    plain = [" ".join(rng.choices("abcdefgh", k=40)) for _ in range(1800)]
    pattern = " ".join("abcdefgh" * 5)
    rows = list(enumerate(plain + [pattern] * 200))
    texts = spark.createDataFrame(rows + [(5000, pattern), (5001, " ".join(sorted(pattern.split())))], "doc_id long, text string")
    score = lambda learned: {r.doc_id: r.score for r in recurrent_lm.likelihoods(texts, learned).where("doc_id >= 5000").collect()}
    all_, without = score(F.col("doc_id") < 5000), score(F.col("doc_id") < 1800)
    assert all_[5000] > without[5000] + 2 and all_[5000] > all_[5001] + 2


def test_language_words_are_letters_in_full():
    assert word_language.words_of("x² ½ ① Été-3") == ["x", "été"]
    assert word_language.words_of("² ½ ①") == [] == word_language.words_of(None)
    long = "".join(chr(0x4E00 + i) for i in range(300))
    assert len(set(word_language.word_features(long))) > 500

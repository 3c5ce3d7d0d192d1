"""Recognise licences by the order of their sentences.

Texts are cut into sentences, without comment marks and line breaks. Each is
normalised, and the core phrases of known licence sentences in it give its ids.
What remains of a text is a sequence of sentence ids; a licence is found where
one of its rules, an ordered run of ids, occurs in it. All work is done by
Spark's own functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.common import read_documents
from tidelog.llm.divergence_rules import let

# Core phrases of the sentences in licence texts and notices, normalised: lower case, words and numbers only.
SENTENCES = {
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-as-is": "unless required by applicable law or agreed to in writing software distributed under the license",
    "mit-notice": "released under the mit license",
    "mit-notice-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                 "documentation files the software to deal in the software without restriction",
    "mit-include": "the above copyright notice and this permission notice shall be included in all copies or substantial "
                   "portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
                 "granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that "
                 "the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the "
                  "following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
                  "following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl-notice-2": "licensed under the gnu general public license version 2",
    "gpl-notice-3": "licensed under the gnu general public license version 3",
    "gpl-terms": "under the terms of the gnu general public license as published by the free software foundation",
    "lgpl-terms": "under the terms of the gnu lesser general public license as published by the free software foundation",
    "agpl-terms": "under the terms of the gnu affero general public license as published by the free software foundation",
    "version-2": "version 2 of the license",
    "version-2-1": "version 2 1 of the license",
    "version-3": "version 3 of the license",
    "mpl-2": "subject to the terms of the mozilla public license v",
    "cc-by-nc-4": "licensed under cc by nc 4 0",
    "cc-by-4": "licensed under cc by 4 0",
    "cc-by-sa-4": "licensed under cc by sa 4 0",
}

# Ordered runs of sentences that make a licence, by its SPDX identifier.
RULES = {
    "Apache-2.0": (("apache-notice",), ("apache-comply", "apache-copy", "apache-as-is")),
    "MIT": (("mit-notice",), ("mit-notice-licensed",), ("mit-grant", "mit-include")),
    "ISC": (("isc-grant",),),
    "BSD-2-Clause": (("bsd-grant", "bsd-source", "bsd-binary"),),
    "BSD-3-Clause": (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"),),
    "GPL-2.0": (("gpl-notice-2",), ("gpl-terms", "version-2")),
    "GPL-3.0": (("gpl-notice-3",), ("gpl-terms", "version-3")),
    "LGPL-2.1": (("lgpl-terms", "version-2-1"),),
    "LGPL-3.0": (("lgpl-terms", "version-3"),),
    "AGPL-3.0": (("agpl-terms", "version-3"),),
    "MPL-2.0": (("mpl-2",),),
    "CC-BY-NC-4.0": (("cc-by-nc-4",),),
    "CC-BY-4.0": (("cc-by-4",),),
    "CC-BY-SA-4.0": (("cc-by-sa-4",),),
}
# Every licence may also be named by an SPDX line.
SENTENCES |= {f"spdx-{name}": "spdx license identifier " + re.sub("[^a-z0-9]+", " ", name.lower()) for name in RULES}
RULES = {name: (*runs, (f"spdx-{name}",)) for name, runs in RULES.items()}

# A text without any of these words has no known sentence.
HINT = r"(?i)licen[sc]e|permission|redistribution"

# What comment lines begin with, indents included.
_MARKS = r"(?m)^[ \t/*#;%<!>-]+"


def sentences(text: Column) -> Column:
    """A text's sentences, normalised. They end at . ! ? before a blank and at empty lines, comment marks aside."""
    parts = F.split(F.regexp_replace(text, _MARKS, ""), r"\n\s*\n|(?<=[.!?])\s+")
    plain = lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " "))
    return F.transform(F.filter(parts, lambda s: s.rlike(HINT)), plain)


def licences(docs: DataFrame, known: dict[str, str] = SENTENCES,
             rules: dict[str, tuple[tuple[str, ...], ...]] = RULES) -> DataFrame:
    """Every document with a known licence sentence: doc_id, ``sentences`` (ids in order) and ``licences``.

    Sentences that are not known are passed over, so a rule matches across
    them. A licence whose rule is part of a longer matched one is left out.
    ``licences`` may be empty. Null and empty texts give no row.
    """
    def ids(sentence: Column) -> Column:
        """The known phrases in a sentence, in their order."""
        padded = F.concat(F.lit(" "), sentence, F.lit(" "))
        places = let(padded, lambda s: F.array(*[
            F.struct(F.locate(f" {phrase} ", s).alias("at"), F.lit(name).alias("id")) for name, phrase in known.items()]))
        return F.transform(F.array_sort(F.filter(places, lambda p: p["at"] > 0)), lambda p: p["id"])

    found = F.flatten(F.transform(sentences(F.col("text")), ids))
    rows = docs.filter(F.col("text").rlike(HINT)).select("doc_id", found.alias("sentences")).filter(F.size("sentences") > 0)
    line = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    runs = sorted(((run, name) for name, all_ in rules.items() for run in all_), key=lambda r: -len(r[0]))

    def holds(run: tuple[str, ...]) -> Column:
        return F.contains(line, F.lit(f" {' '.join(run)} "))

    def inside(short: tuple[str, ...], long: tuple[str, ...]) -> bool:
        return len(long) > len(short) and f" {' '.join(short)} " in f" {' '.join(long)} "

    verdicts = []
    for run, name in runs:
        longer = [r for r, other in runs if other != name and inside(run, r)]
        part_of_longer = F.lit(False)
        for r in longer:
            part_of_longer = part_of_longer | holds(r)
        verdicts.append(F.when(holds(run) & ~part_of_longer, F.lit(name)))
    return rows.withColumn("licences", F.array_sort(F.array_distinct(F.array_compact(F.array(*verdicts)))))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences stated in each document, one row per document that states any."""
    return licences(read_documents(spark, folder)).select("doc_id", "sentences", "licences")

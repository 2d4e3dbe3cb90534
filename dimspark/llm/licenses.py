"""Find license notices by matching template markup against a text's words.

A template is a license wording with two kinds of markup: `[ ... ]` encloses words that
may be left out, and `{n}` stands for up to n words of any kind, such as a version or a
holder's name.  Each template is compiled into an automaton over words.  A text is
accepted when all mandatory words follow each other exactly as the template has them.
Plain phrases that name a license family are found besides.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimspark.llm.tokens import encode

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0 [the license you may not use this file except in compliance with the license]",
    "gpl-2.0": "licensed under [the terms of] the gnu general public license version 2 [0] [or any later version]",
    "gpl-3.0": "licensed under [the terms of] the gnu general public license version 3 [0] [or any later version]",
    "cc-by-4.0": "licensed under [a] cc by 4 0",
    "cc-by-nc-4.0": "licensed under [a] cc by nc 4 0",
    "cc-by-sa-4.0": "licensed under [a] cc by sa 4 0",
    "mit-notice": "released under the [terms of the] mit license",
    "mit-text": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction including without limitation the"
        " rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit"
        " persons to whom the software is furnished to do so subject to the following conditions the above copyright notice"
        " and this permission notice [including the next paragraph] shall be included in all copies or substantial portions"
        " of the software"
    ),
    "isc-text": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
        " provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "bsd-text": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the"
        " following conditions are met [1] redistributions of source code must retain the above copyright notice this list of"
        " conditions and the following disclaimer [2] redistributions in binary form must reproduce the above copyright notice"
        " this list of conditions and the following disclaimer in the documentation and or other materials provided with the"
        " distribution [[3] neither the name of {12} nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission]"
    ),
}

RESULT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

# ASCII capitals become small letters, every other ASCII character but digits and letters a space.
_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def license_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return encode(text).translate(_WORDS).split()


@dataclass
class Automaton:
    """States are positions between template words; `steps[state]` holds (word or None for any, next state)."""

    steps: list[list[tuple[bytes | None, int]]] = field(default_factory=lambda: [[]])
    free: list[list[int]] = field(default_factory=lambda: [[]])  # moves that take no word
    depth: list[int] = field(default_factory=lambda: [0])  # mandatory words up to the state

    @staticmethod
    def compiled(template: str) -> Automaton:
        made, opened = Automaton(), []

        def add(word: bytes | None, mandatory: bool) -> None:
            made.steps[-1].append((word, len(made.steps)))
            made.steps.append([])
            made.free.append([])
            made.depth.append(made.depth[-1] + mandatory)

        for part in template.replace("[", " [ ").replace("]", " ] ").split():
            if part == "[":
                opened.append(len(made.steps) - 1)
            elif part == "]":
                made.free[opened.pop()].append(len(made.steps) - 1)
            elif part[0] == "{":
                first = len(made.steps) - 1
                for _ in range(int(part[1:-1])):
                    add(None, False)
                for state in range(first, len(made.steps) - 1):
                    made.free[state].append(len(made.steps) - 1)
            else:
                add(part.encode(), not opened)
        return made

    def reached(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.free[todo.pop()]:
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def openings(self) -> set[bytes | None]:
        return {word for state in self.reached({0}) for word, _ in self.steps[state]}

    def match(self, words: list[bytes], start: int) -> float:
        """Share of the mandatory words matched from `start` on; 1 if the template is accepted."""
        states, furthest, last = self.reached({0}), 0, len(self.steps) - 1
        for at in range(start, len(words)):
            if last in states:
                return 1.0
            states = self.reached({to for s in states for word, to in self.steps[s] if word is None or word == words[at]})
            if not states:
                break
            furthest = max(furthest, max(self.depth[s] for s in states))
        return 1.0 if last in states else min(furthest / self.depth[-1], 0.99)


def scan(text: str | None, automata: dict[str, Automaton]) -> tuple:
    """The columns of `RESULT` for one text; null counts as empty."""
    words = license_words(text)
    joined = b" ".join([b"", *words, b""])
    places, base = [], set()
    for phrase, label in PHRASES.items():
        sought = b" " + phrase.encode() + b" "
        at, counted, word = joined.find(sought), 0, 0
        while at >= 0:
            word += joined.count(b" ", counted, at)  # on from the last place, so a long text is read once
            places.append(word)
            base.add(label)
            at, counted = joined.find(sought, at + 1), at
    labels, score = set(base), 0.0
    for label, automaton in automata.items():
        openings = automaton.openings()
        best = max((automaton.match(words, i) for i, word in enumerate(words) if word in openings), default=0.0)
        score = max(score, best)
        if best == 1:
            labels.add(label)
    ends = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), score


def with_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, out: str = "license") -> DataFrame:
    """Add a struct column `out` with the fields of `RESULT`, from the column text.

    `score` is 1 where a template is accepted, else the largest share of a template's
    mandatory words that the text has in a row from the template's start.
    """
    names = [part.split()[0] for part in RESULT.split(", ")]
    automata = {label: Automaton.compiled(template) for label, template in templates.items()}

    @F.pandas_udf(RESULT)
    def scanned(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scan(text, automata) for text in texts], columns=names)
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn(out, scanned("text"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, word count, where license phrases stand, the licenses found, and a score."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_licenses(docs).select("doc_id", "license.*")

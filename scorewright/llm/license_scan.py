"""Licence notices in texts, found with a suffix automaton of licence wordings.

All wordings form one generalised suffix automaton. A text streamed through it gives, at
every word, the longest run of words shared with any wording. Long runs of one wording
that follow each other closely and in order are chained into a span; a span that covers
enough of the wording carries its label, if it holds the words that tell this licence
from its siblings. Short base phrases are found word for word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.automaton import PhraseAutomaton, words_of
from scorewright.llm.store import Shared

#: Phrases that name a licence wherever their words stand consecutively.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Notices that licences ask to put into files, and common one-line grants.
WORDINGS = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
     documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
     to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""),
    ("apache-2", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
     with the License. You may obtain a copy of the License at"""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
     following conditions are met"""),
    ("gpl-2", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
     License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version"""),
    ("gpl-3", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
     License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"""),
    ("lgpl-2.1", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public
     License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"""),
    ("lgpl-3", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public
     License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"""),
    ("agpl-3", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public
     License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"""),
    ("gpl-2", "licensed under the GNU General Public License, version 2"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("lgpl-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("lgpl-3", "licensed under the GNU Lesser General Public License, version 3"),
    ("agpl-3", "licensed under the GNU Affero General Public License, version 3"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nd", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc-sa", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("cc-by-nc-nd", "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
]

#: Phrases that tell a licence from its siblings: a span without all of them does not get the label.
TELLING = {
    "gpl-2": ["GNU General Public License", "version 2"],
    "gpl-3": ["GNU General Public License", "version 3"],
    "lgpl-2.1": ["Lesser General Public License", "version 2.1"],
    "lgpl-3": ["Lesser General Public License", "version 3"],
    "agpl-3": ["Affero General Public License", "version 3"],
    "cc-by": ["Attribution 4.0"],
    "cc-by-sa": ["Attribution-ShareAlike 4.0"],
    "cc-by-nd": ["Attribution-NoDerivatives 4.0"],
    "cc-by-nc": ["Attribution-NonCommercial 4.0"],
    "cc-by-nc-sa": ["NonCommercial-ShareAlike 4.0"],
    "cc-by-nc-nd": ["NonCommercial-NoDerivatives 4.0"],
}


class LicenseMatcher:
    """Finds base phrases and spans of wordings in word sequences."""

    def __init__(self, base: dict[str, str], wordings: list[tuple[str, str]], least_run: int = 4,
                 most_gap: int = 6, least_share: float = 0.8, telling: dict[str, list[str]] = TELLING):
        self.telling = {label: [self._line(words_of(t.encode())) for t in phrases] for label, phrases in telling.items()}
        self.labels = [*base.values(), *(label for label, _ in wordings)]
        self.phrases = [words_of(t.encode()) for t in (*base, *(text for _, text in wordings))]
        self.n_base, self.least_run, self.most_gap, self.least_share = len(base), least_run, most_gap, least_share
        self.automaton = PhraseAutomaton(self.phrases)
        self.least = min([least_run, *(len(p) for p in self.phrases[: len(base)])])

    @staticmethod
    def _line(words: list[bytes]) -> bytes:
        return b" " + b" ".join(words) + b" "

    def earns_label(self, span: tuple[str, int, int, float], words: list[bytes]) -> bool:
        """True if a span covers enough of its wording and holds the phrases that tell its licence from others."""
        label, start, end, share = span
        return share >= self.least_share and all(t in self._line(words[start:end]) for t in self.telling.get(label, ()))

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[str, int, int, float]]]:
        """Places of base phrases (start, label), and spans of wordings (label, start, end, share covered)."""
        places: list[tuple[int, str]] = []
        runs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)  # by wording: start, end, end in the wording
        last = None
        for i, state, length in self.automaton.stream(words, self.least):
            places += [(i + 1 - n, self.labels[k]) for k, n in self.automaton.whole_phrases(state, length) if k < self.n_base]
            if last and (i, length) != (last[0] + 1, last[2] + 1):
                self._close(runs, *last)
            last = (i, state, length)
        if last:
            self._close(runs, *last)
        spans = [(self.labels[k], *s) for k, found in runs.items() for s in self._chains(found, len(self.phrases[k]))]
        return sorted(set(places)), sorted(spans, key=lambda s: s[1:])

    def _close(self, runs: dict, i: int, state: int, length: int) -> None:
        """Note a run that the next word does not lengthen, for every wording that holds it."""
        if length >= self.least_run:
            for k, end in self.automaton.ends[state].items():
                if k >= self.n_base:
                    runs[k].append((i + 1 - length, i + 1, end))

    def _chains(self, runs: list[tuple[int, int, int]], size: int) -> Iterator[tuple[int, int, float]]:
        start = stop = at = covered = 0
        for s, e, end in [*runs, (len(runs) and runs[-1][1] + self.most_gap + 1, 0, 0)]:
            if covered and (s - stop > self.most_gap or end <= at):
                yield start, stop, min(1.0, covered / size)
                covered = 0
            if not covered:
                start = stop = s
            covered, stop, at = covered + e - max(s, stop), e, end


def scan_licenses(df: DataFrame, key: str = "doc_id", text: str = "text", base: dict[str, str] | None = None,
                  wordings: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per row of ``df``: key, ``n_words``, ``n_base`` (places of base phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start, else null), ``base_labels``, ``labels`` (sorted,
    comma-joined), ``score`` (largest share of a wording that a span covers; 1 for a base phrase) and
    ``spans`` (label, start, end, share) of the wordings covered well enough for a label.

    Null and empty texts have no words and no labels. Other columns are ignored; nothing is shuffled.
    """
    matcher = Shared(df.sparkSession,  # as large as the wordings
        LicenseMatcher(BASE_PHRASES if base is None else base, WORDINGS if wordings is None else wordings))
    kinds = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(), "base_labels": pa.string(),
             "labels": pa.string(), "score": pa.float64(),
             "spans": pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())]))}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = matcher.value
        for b in batches:
            out: dict[str, list] = {name: [] for name in kinds}
            for t in b.column("text"):
                words = words_of(t.as_py())
                places, spans = m.scan(words)
                full = [s for s in spans if m.earns_label(s, words)]
                named = {label for _, label in places}
                row = (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
                       ",".join(sorted(named)), ",".join(sorted(named | {s[0] for s in full})),
                       1.0 if places else max((s[3] for s in spans), default=0.0),
                       [dict(zip(("label", "start", "end", "share"), s)) for s in full])
                for name, value in zip(kinds, row):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays([b.column("id"), *(pa.array(out[n], k) for n, k in kinds.items())], ["id", *kinds])

    rows = df.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
                                 "score double, spans array<struct<label:string,start:long,end:long,share:double>>").withColumnRenamed("id", key)

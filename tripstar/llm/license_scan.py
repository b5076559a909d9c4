"""Licenses named or quoted in texts, by an exact set-similarity join with license notices.

A text block matches a notice if it holds at least the share ``containment`` of the
notice's different words.  Each notice sees a text in blocks of twice its own length,
one starting at every length, so a copy of it always lies whole in one block.

The words of notices and blocks are put in one global order, the rarest in the corpus
first.  Three filters then leave few blocks to compare, and lose none that matches:

* prefix: of a notice with ``n`` words, ``k`` of which must be there, one of the rarest
  ``n - k + 1`` is in every match, so blocks without any of these are never looked at;
* length: a match has at least ``k`` words that notices know;
* position: what follows the first common word on either side must still suffice.

Short names such as "mit license" are found wherever their words stand in a row.

Notices are a small, fixed input and travel with the tasks; documents stay where they
are.  Only word counts of the notices' vocabulary are gathered first.

Words are runs of ASCII letters and digits and of all characters outside ASCII; A-Z
count as a-z.  Null and empty texts have no words and no matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.decontaminate import FOLD
from tripstar.llm.texts import text_column

#: Names that mark a license by themselves, and their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: License notices as authors paste them into their works, and their labels.
NOTICES = {
    "licensed under the GNU General Public License, version 3": "gpl-3.0",
    "Apache License, Version 2.0": "apache-2.0",
    "CC BY-NC 4.0": "cc-by-nc-4.0",
    "CC BY-SA 4.0": "cc-by-sa-4.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without restriction,
    including without limitation the rights to use, copy, modify, merge, publish, distribute,
    sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
    furnished to do so, subject to the following conditions""": "mit",
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. Unless required by applicable law or agreed to in writing, software
    distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
    OF ANY KIND, either express or implied.""": "apache",
    """This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU General Public License as published by the Free Software Foundation, either version 3 of the
    License, or (at your option) any later version.""": "gpl",
    """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer.""": "bsd",
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice appear
    in all copies.""": "isc",
    """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
    the MPL was not distributed with this file, You can obtain one""": "mpl-2.0",
}


def words_of(content: bytes) -> list[bytes]:
    return content.translate(FOLD).split()


def _word_counts(docs: DataFrame, text: str, vocabulary: list[bytes]) -> np.ndarray:
    """How often the corpus holds each word of a vocabulary."""
    numbers = {word: i for i, word in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(numbers) + 1, np.int64)
        for batch in batches:
            for content in batch.column(0):
                words = words_of(content.as_py() or b"")
                found = np.fromiter(map(numbers.get, words, repeat(len(numbers))), np.int64, len(words))
                total += np.bincount(found, minlength=len(total))
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(numbers)), "n": total[:-1]})

    counts = docs.select(F.col(text).cast("binary")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n"))
    total = np.zeros(len(vocabulary), np.int64)
    for word, n in counts.collect():  # as many rows as the notices have words
        total[word] = n
    return total


class Notice:
    """A notice's different words in global order, and what a block must have of them."""

    def __init__(self, label: str, words: list[int], vocabulary: int, containment: float):
        self.label, self.step, self.words = label, len(words), np.unique(words)
        self.least = math.ceil(containment * len(self.words) - 1e-9)
        self.prefix = np.zeros(vocabulary, bool)
        self.prefix[self.words[: len(self.words) - self.least + 1]] = True

    def blocks(self, words: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Start, length and containment of every block of a text that matches."""
        near = known[self.prefix[words[known]]] // self.step
        for start in np.unique(np.maximum([near, near - 1], 0)) * self.step:
            block = words[start : start + 2 * self.step]
            found = np.unique(block[block >= 0])
            if len(found) < self.least:
                continue
            first = int(np.isin(self.words[: len(self.words) - self.least + 1], found).argmax())
            if len(found) - np.searchsorted(found, self.words[first]) < self.least:
                continue
            common = int(np.isin(self.words[first:], found).sum())
            if common >= self.least:
                yield int(start), len(block), common / len(self.words)


def licenses(
    docs: DataFrame,
    *,
    notices: dict[str, str] = NOTICES,
    names: dict[str, str] = NAMES,
    containment: float = 0.9,
    text: str = "text",
) -> Column:
    """A struct column for ``docs``: n_words, and places (label, named, start_word, words, score).

    ``named`` tells places that hold a name from blocks that match a notice; ``score``
    is the share of the notice's words that the block has, 1 for a name.
    """
    split = {entry: words_of(entry.encode()) for entry in [*notices, *names]}
    vocabulary = sorted({word for words in split.values() for word in words})
    rarest = np.argsort(_word_counts(docs, text, vocabulary), kind="stable")
    order = {vocabulary[number]: place for place, number in enumerate(rarest.tolist())}
    ordered = {entry: [order[word] for word in words] for entry, words in split.items()}
    matched = [Notice(label, ordered[entry], len(order), containment) for entry, label in notices.items() if ordered[entry]]
    named = [(label, ordered[entry]) for entry, label in names.items() if ordered[entry]]
    telling = np.logical_or.reduce([notice.prefix for notice in matched] + [np.zeros(len(order), bool)])
    telling[[min(words) for _, words in named]] = True

    def start():
        def of(content: bytes) -> dict:
            text = words_of(content)
            words = np.fromiter(map(order.get, text, repeat(-1)), np.int32, len(text))
            known = np.flatnonzero(words >= 0)
            known = known[telling[words[known]]]
            places = []
            if len(known):
                for label, name in named:
                    rare = name.index(min(name))
                    at = known[words[known] == name[rare]] - rare
                    at = at[(at >= 0) & (at <= len(words) - len(name))]
                    for i, word in enumerate(name):
                        at = at[words[at + i] == word]
                    places += [(label, True, first, len(name), 1.0) for first in at.tolist()]
                for notice in matched:
                    places += [(notice.label, False, *block) for block in notice.blocks(words, known)]
            return {"n_words": len(text), "places": [dict(zip(PLACE.names, place, strict=True)) for place in places]}

        return of

    kind = "n_words long, places array<struct<label: string, named: boolean, start_word: long, words: long, score: double>>"
    return text_column(text, kind, start, pa.struct([("n_words", pa.int64()), ("places", pa.list_(PLACE))]))


PLACE = pa.struct(
    [("label", pa.string()), ("named", pa.bool_()), ("start_word", pa.int64()), ("words", pa.int64()), ("score", pa.float64())]
)

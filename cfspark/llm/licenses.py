"""Licence notices in texts, by their similarity to templates.

Texts are reduced to word pairs (lower case, letters and digits only).  Windows
of every length are compared with each template by the Dice coefficient of the
sets of pairs, 2 * shared / (size + template size).  A coefficient of at least t
needs sizes within a factor of (2 - t) / t of each other, so a window ends there
at the latest, and one that shares too few pairs is never looked at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cfspark.llm.storage import read_documents, texts_of
from cfspark.llm.word_hash import Texts, shingle_hashes, split_words, text_chunks

MIN_DICE = 0.8

#: Notices by which texts name their licence, and the permission texts of short licences.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0.
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This software is licensed under the MIT License."),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (
        "GPL-2.0",
        """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
        option) any later version.""",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    (
        "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    (
        "BSD-2-Clause",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    ),
]

_GAPS = np.array([chr(b).isascii() and not chr(b).isalnum() for b in range(256)])


def _pairs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of word pairs, where each pair begins and ends, and the bounds of each text's pairs."""
    words = split_words(texts, fold_case=True, gaps=_GAPS)
    hashes, bounds = shingle_hashes(words, 2)
    at = np.arange(len(hashes)) + np.repeat(words.bounds[:-1] - bounds[:-1], np.diff(bounds))
    return hashes, words.starts[at], words.ends[np.minimum(at + 1, len(words.ends) - 1)], bounds


def _pair_hashes(texts: list[str]) -> list[np.ndarray]:
    hashes, _, _, bounds = _pairs(next(text_chunks(pa.array(texts), 1 << 40)))
    return [hashes[a:b] for a, b in zip(bounds, bounds[1:])]


def _versions(name: str, text: str) -> list[str]:
    """The word pairs of a template that end in its licence's version, if its name ends in one."""
    version = re.search(r"-([0-9]+)\.[0-9]+$", name)
    words = re.findall("[a-z0-9]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:]) if version and b == version[1]]


class LicenceTemplates:
    """Word-pair sets of the templates, with an index of all their pairs."""

    def __init__(self, templates: list[tuple[str, str]], min_dice: float = MIN_DICE):
        self.names = [name for name, _ in templates]
        pairs = _pair_hashes([text for _, text in templates])
        self.all = np.unique(np.concatenate(pairs))
        self.has = np.stack([np.isin(self.all, p) for p in pairs])
        self.sizes = self.has.sum(axis=1)
        self.versions = [np.concatenate([np.zeros(0, np.uint64), *_pair_hashes(_versions(*t))]) if _versions(*t) else None for t in templates]
        self.min_dice, reach = min_dice, (2 - min_dice) / min_dice
        self.longest = np.ceil([len(p) * reach for p in pairs]).astype(np.int64)
        self.least = np.ceil(self.sizes / reach - 1e-9).astype(np.int64)

    def _best_end(self, window: np.ndarray, k: int) -> tuple[float, int]:
        """Highest coefficient of the windows that begin where ``window`` does, and the last pair of that one."""
        first = np.zeros(len(window), dtype=bool)
        first[np.unique(window, return_index=True)[1]] = True
        shared = np.cumsum(first & np.isin(window, self.all[self.has[k]]))
        dice = 2 * shared / (np.cumsum(first) + self.sizes[k])
        if self.versions[k] is not None:
            dice[np.cumsum(np.isin(window, self.versions[k])) == 0] = 0
        return float(dice.max()), int(dice.argmax())

    def scan(self, texts: Texts) -> Iterator[tuple[int, int, float, int, int]]:
        """Yield (text, template, dice, start, end) for windows that reach the least coefficient."""
        hashes, starts, ends, bounds = _pairs(texts)
        found = np.minimum(np.searchsorted(self.all, hashes), len(self.all) - 1)
        hits = np.flatnonzero(self.all[found] == hashes)
        for k in range(len(self.names)):
            own = hits[self.has[k, found[hits]]]
            text = np.searchsorted(bounds, own, side="right") - 1
            stop = np.minimum(own + self.longest[k], bounds[text + 1])
            shared = np.searchsorted(own, stop) - np.arange(len(own))
            for i in np.flatnonzero(shared >= self.least[k]).tolist():
                dice, last = self._best_end(hashes[own[i] : stop[i]], k)
                if dice >= self.min_dice:
                    offset = texts.bounds[text[i]]
                    yield int(text[i]), k, dice, int(starts[own[i]] - offset), int(ends[own[i] + last] - offset)


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """List the licences that documents name or contain.

    Returns ``doc_id``, ``licence``, ``dice`` and the part's ``start_byte`` and
    ``end_byte`` in the text's UTF-8 bytes: one row for each document and
    licence, of the part that is most similar.  Notices are found wherever they
    stand in a text; where a licence's name ends in a version, the part must
    name that version.  Null and empty texts have none; ids may be null or
    repeat; other columns are ignored; an empty table gives no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LicenceTemplates(templates)
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                best: dict = {}
                for text, k, dice, start, end in known.scan(texts):
                    found = (dice, -start, -end)
                    best[text, known.names[k]] = max(best.get((text, known.names[k]), found), found)
                if best:
                    ids = batch.column(0).slice(texts.first, len(texts)).to_pylist()
                    rows = [(ids[t], name, dice, -start, -end) for (t, name), (dice, start, end) in best.items()]
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(("doc_id", "licence", "dice", "start_byte", "end_byte"), row)) for row in rows],
                        schema=pa.schema(
                            [("doc_id", pa.int64()), ("licence", pa.string()), ("dice", pa.float64()), ("start_byte", pa.int64()), ("end_byte", pa.int64())]
                        ),
                    )

    return texts_of(docs).mapInArrow(scan, "doc_id long, licence string, dice double, start_byte long, end_byte long")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences in the whole ``documents`` table."""
    return find_licences(read_documents(spark, tables_dir))

"""Find license notices by conditional compression.

Wherever a text has most words of a known wording close together, the place is
compressed alone and with the wording as a raw zstandard dictionary.  Wordings are
ranked by the bytes that they save: the longest one that the place repeats comes
first.  A winner is confirmed by comparing its words with the place one by one.  A
different name, version or condition, such as "Affero", "4.0" or "BY-ND", is another
license, so the wording is dropped however much it saves; other differences are
reported with the notice.

Defined results: null and empty texts have no notices; a place that matches no
wording closely is not reported; every occurrence of a notice is reported, wrapped
lines and comment signs included.  Case and punctuation around words don't matter.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame

MIN_COVERAGE = 0.8
# Words with a letter or digit; comment signs at the start of lines are none.
NOTICE_WORD = re.compile(r"\S*\w\S*")

# Words that tell one license from another, besides those with a digit.
DECISIVE = set(
    "mit isc bsd apache mozilla eclipse gnu affero lesser library general cc by by-sa by-nc by-nd by-nc-sa by-nc-nd "
    "sharealike noncommercial noderivatives noderivs attribution later newer only".split()
)

# Common wordings of license notices, by SPDX identifier.
WORDINGS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ),
    ("MIT", "Distributed under the terms of the MIT license."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-or-later", "This work is licensed under the GNU General Public License, version 2 or later."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This work is licensed under the GNU General Public License, version 3 or later."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("AGPL-3.0-only", "Licensed under the GNU Affero General Public License, version 3."),
    (
        "GPL-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or any later version.",
    ),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
    ),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "This work is released into the public domain under CC0 1.0."),
]
TAGS = [(name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(name for name, _ in WORDINGS)]
NOTICES = WORDINGS + TAGS


def plain_word(word: str) -> str:
    """A word as it is compared: in lower case, without punctuation around it."""
    return word.lower().strip(".,;:!?()[]{}<>\"'`*/#")


@lru_cache(maxsize=1)
def _compressors():
    import zstandard

    plain = zstandard.ZstdCompressor(level=9)
    raw = zstandard.DICT_TYPE_RAWCONTENT
    primed = [zstandard.ZstdCompressor(level=9, dict_data=zstandard.ZstdCompressionDict(t.encode(), dict_type=raw)) for _, t in NOTICES]
    return plain, primed


def reduction(place: str, i: int) -> tuple[int, float]:
    """Bytes of the compressed size of ``place`` that wording ``i`` saves, and their share."""
    plain, primed = _compressors()
    data = place.encode()
    size = len(plain.compress(data))
    saved = size - len(primed[i].compress(data))
    return saved, saved / size


def is_decisive(word: str) -> bool:
    return word in DECISIVE or any(c.isdigit() for c in word)


def differences(expected: list[str], found: list[str]) -> tuple[float, list[str], int, int]:
    """Share of the wording's words found in order, what is changed within them, and where they begin and end."""
    steps = SequenceMatcher(None, expected, found, autojunk=False).get_opcodes()
    if all(step[0] != "equal" for step in steps):
        return 0.0, [], 0, 0
    while steps[0][0] == "insert":
        steps = steps[1:]
    while steps[-1][0] == "insert":
        steps = steps[:-1]
    same = sum(e - s for kind, s, e, _, _ in steps if kind == "equal")
    changes = [f"{' '.join(expected[s:e])} -> {' '.join(found[x:y])}" for kind, s, e, x, y in steps if kind != "equal"]
    return same / len(expected), changes, steps[0][3], steps[-1][4]


@lru_cache(maxsize=1)
def _wordings() -> tuple[list[list[str]], dict[str, list[int]]]:
    """The words of each wording, and the wordings that have a word."""
    wordings, having = [[plain_word(w) for w in text.split()] for _, text in NOTICES], defaultdict(list)
    for i, expected in enumerate(wordings):
        for word in set(expected):
            having[word].append(i)
    return wordings, dict(having)


def find_notices(text: str) -> list[tuple[int, int, str, float, list[str]]]:
    """Start, end, license, size reduction and wording differences of each notice in the text."""
    wordings, having = _wordings()
    spans = [m.span() for m in NOTICE_WORD.finditer(text)]
    found, places = [plain_word(text[s:e]) for s, e in spans], defaultdict(list)
    for k, word in enumerate(found):
        for i in having.get(word, ()):
            places[i].append(k)
    candidates = []
    for i, at in places.items():
        expected = wordings[i]
        needed, reach, k = math.ceil(MIN_COVERAGE * len(expected)), 2 * len(expected), 0
        while k + needed <= len(at):
            first, k = at[k], k + 1
            if at[k + needed - 2] - first >= reach:
                continue
            coverage, changes, begin, end = differences(expected, found[first : first + reach])
            if begin and coverage >= MIN_COVERAGE:
                # Words before the notice took some of its reach.
                first += begin
                coverage, changes, begin, end = differences(expected, found[first : first + reach])
            if coverage >= MIN_COVERAGE:
                saved, share = reduction(text[spans[first + begin][0] : spans[first + end - 1][1]], i)
                if saved > 0:
                    candidates.append((-saved, len(changes), -coverage, first + begin, first + end, i, share, changes))
                k = max(k, bisect_left(at, first + end))
    chosen = []
    for _, _, _, begin, end, i, share, changes in sorted(candidates):
        other_license = any(is_decisive(word) for change in changes for word in change.split())
        if not other_license and all(end <= b or e <= begin for b, e, *_ in chosen):
            chosen.append((begin, end, NOTICES[i][0], share, changes))
    return [(spans[b][0], spans[e - 1][1], *rest) for b, e, *rest in sorted(chosen)]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row for each notice: ``doc_id, start, end, license, reduction, differences``; positions in characters."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                rows += [(doc_id, *notice) for notice in find_notices(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "end", "license", "reduction", "differences"])

    schema = "doc_id long, start long, end long, license string, reduction double, differences array<string>"
    return docs.select("doc_id", "text").where("text != ''").mapInPandas(run, schema)

"""Find license notices in documents, also where words were changed, added or left out.

Word trigrams of the known notices are winnowed, and the chosen ones form an inverted
index.  Where a document has them, the notice is a candidate, and a sequence alignment
in a band around that place tells which of its words are there, and where.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from hirelake.llm.text import annotate, words

GRAM_WORDS = 3
# Of so many trigrams in a row one is indexed at least.
WINNOW = 2
# Words that may be added or left out before an alignment loses track.
BAND = 8
COVERAGE = 0.8
# In notices of fewer words each one may tell licenses apart, so all must be there.
SHORT_WORDS = 12

_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met")
_BSD_CLAUSES = (": Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
                "list of conditions and the following disclaimer in the documentation and/or other materials provided "
                "with the distribution.")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted")
_GNU = [("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
        ("LGPL-2.0", "Library General", "2"), ("LGPL-2.0", "Lesser General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
        ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
_CREATIVE_COMMONS = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]

# Usual notices and statements, by SPDX identifier.  LicenseRef-BSD is the sentence that the
# BSD licenses share, where no clauses follow that tell which one it is.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the "
                   "License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, "
                   "either express or implied."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software"),
    ("MIT", _MIT + ", subject to the following conditions"),
    ("MIT-0", _MIT),
    ("LicenseRef-BSD", _BSD),
    ("BSD-2-Clause", _BSD + _BSD_CLAUSES),
    ("BSD-3-Clause", _BSD + _BSD_CLAUSES + " Neither the name of the copyright holder nor the names of its contributors "
                     "may be used to endorse or promote products derived from this software without specific prior "
                     "written permission"),
    *[(license, text.format(name=name, version=version)) for license, name, version in _GNU for text in (
        "licensed under the GNU {name} Public License, version {version}",
        "licensed under the GNU {name} Public License v{version}",
        "you can redistribute it and/or modify it under the terms of the GNU {name} Public License version {version} as "
        "published by the Free Software Foundation",
        "you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the "
        "Free Software Foundation, either version {version} of the License, or (at your option) any later version")],
    *[(f"EPL-{version}", f"Eclipse Public License{sign}{version}")
      for version in ("1.0", "2.0") for sign in (" ", " v", " v. ", ", Version ")],
    ("MPL-1.1", "subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("ISC", _ISC + ", provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", _ISC),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
                  "modify, publish, use, compile, sell, or distribute this software, either in source code form or as a "
                  "compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software."),
    *[(f"CC-{short}-{version}", text) for short, name in _CREATIVE_COMMONS
      for version, where in (("4.0", "International"), ("3.0", "Unported"))
      for text in (f"Licensed under CC {short} {version}", f"Creative Commons {name} {version} {where}")],
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work"),
    # Short statements and the headings of whole licenses.
    *[(license, f"licensed under {text}") for license, text in (
        ("MIT", "the terms of the MIT license"), ("Apache-2.0", "the Apache License 2.0"), ("Apache-2.0", "Apache 2.0"),
        ("Apache-2.0", "the terms of the Apache License, Version 2.0"), ("MPL-2.0", "the Mozilla Public License 2.0"))],
    *[(f"{name}-{version}.0", text.format(name=name, version=version))
      for name, version in (("GPL", 2), ("GPL", 3), ("LGPL", 3), ("AGPL", 3))
      for text in ("licensed under {name}v{version}", "licensed under the {name}v{version}", "licensed under the {name} v{version}",
                   "licensed under the GNU {name}v{version}")],
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
]
NOTICES += [(license, f"SPDX-License-Identifier: {license}")
            for license in dict.fromkeys(license for license, _ in NOTICES) if not license.startswith("LicenseRef")]

# Words that tell a license from its relatives, besides version numbers.
_GNU_NAMES = {b"lesser", b"library", b"affero"}
_TELLING = _GNU_NAMES | {b"endorse"}
_VERSION = re.compile(rb"v?[0-9]+")

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _grams(found: list[bytes]) -> list[bytes]:
    return [b" ".join(found[i:i + GRAM_WORDS]) for i in range(len(found) - GRAM_WORDS + 1)]


def _winnowed(grams: list[bytes]) -> dict[int, bytes]:
    """The least gram of each ``WINNOW`` in a row, by place."""
    return {at: grams[at] for first in range(max(1, len(grams) - WINNOW + 1))
            for at in [min(range(first, min(first + WINNOW, len(grams))), key=lambda i: (grams[i], i))]}


def align(notice: list[bytes], text: list[bytes], shift: int, band: int = BAND) -> list[int]:
    """Places in ``text`` of the longest common subsequence with ``notice``.

    Word ``i`` of the notice is looked for within ``band`` words of ``i + shift``.
    """
    width = 2 * band + 1
    best = [[0] * (width + 1)]
    for i, word in enumerate(notice):
        row, before = [0] * (width + 1), best[-1]
        for j in range(width):
            place = i + shift + j - band
            if 0 <= place < len(text) and text[place] == word:
                row[j] = before[j] + 1
            else:
                row[j] = max(before[j + 1], row[j - 1] if j else 0)
        best.append(row)
    i, j, places = len(notice), max(range(width), key=lambda j: best[-1][j]), []
    while i and best[i][j]:
        place = i - 1 + shift + j - band
        if 0 <= place < len(text) and text[place] == notice[i - 1]:
            places.append(place)
            i -= 1
        elif j and best[i][j - 1] == best[i][j]:
            j -= 1
        else:
            i, j = i - 1, j + 1
    return places[::-1]


def _telling(notice: list[bytes]) -> Counter:
    """The words of a notice without which it may be that of a related license."""
    found, after = Counter(), False
    for word in notice:
        number = _VERSION.fullmatch(word) and (after or word.startswith(b"v"))
        if number or word in _TELLING:
            found[word] += 1
        after = number or word in (b"version", b"v", b"license")
    return found


class NoticeSearch:
    """Searches texts for notices, given as pairs of a license and its text."""

    def __init__(self, notices: list[tuple[str, str]], coverage: float = COVERAGE):
        self.notices = [(license, words(text)) for license, text in notices]
        self.telling = [_telling(found) for _, found in self.notices]
        self.coverage = coverage
        self.index: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, found) in enumerate(self.notices):
            if len(found) < GRAM_WORDS:
                raise ValueError(f"a notice needs {GRAM_WORDS} words or more")
            for at, gram in _winnowed(_grams(found)).items():
                self.index[gram].append((number, at))

    def _candidates(self, found: list[bytes]) -> Iterator[tuple[int, int]]:
        """Notices and how far their words are shifted, once for each place."""
        shifts: dict[int, set[int]] = defaultdict(set)
        for place, gram in enumerate(_grams(found)):
            if gram in self.index:
                for number, at in self.index[gram]:
                    shifts[number].add(place - at)
        for number, of_notice in shifts.items():
            last = None
            for shift in sorted(of_notice):
                if last is None or shift > last + BAND // 2:
                    last = shift
                    yield number, shift

    def _distinct(self, number: int, found: list[bytes], places: list[int]) -> bool:
        """Whether the aligned words rule out the related licenses."""
        notice = self.notices[number][1]
        if not self.telling[number] <= Counter(found[place] for place in places):
            return False
        return b"gnu" not in notice or _GNU_NAMES.isdisjoint(set(found[places[0]:places[-1]]) - set(notice))

    def find(self, text: str | None) -> list[dict]:
        """Each notice found: license, start and end (code points), and coverage.

        Coverage is the share of the notice's words, or of the words between its first and
        last one if these are more.  Words that tell related licenses apart must be there.  Of
        notices that overlap, the one with the most words there stays.
        """
        found, matches = words(text), []
        for number, shift in self._candidates(found):
            license, notice = self.notices[number]
            places = align(notice, found, shift)
            if places:
                covered = len(places) / max(len(notice), places[-1] - places[0] + 1)
                if (covered >= (self.coverage if len(notice) >= SHORT_WORDS else 1)
                        and self._distinct(number, found, places)):
                    matches.append((-len(places), -covered, license, places[0], places[-1]))
        if not matches:
            return []
        spans, kept = [match.span() for match in _WORD.finditer(text)], []
        for _, covered, license, first, last in sorted(matches):
            at = {"license": license, "start": spans[first][0], "end": spans[last][1], "coverage": -covered}
            if all(at["end"] <= other["start"] or other["end"] <= at["start"] for other in kept):
                kept.append(at)
        return sorted(kept, key=lambda match: match["start"])


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, *, text: str = "text",
                  coverage: float = COVERAGE, keep: list[str] | None = None) -> DataFrame:
    """Add ``licenses``: the notices of which a whole text has at least ``coverage``.

    An array of ``license``, ``start``, ``end`` (code points, end exclusive) and
    ``coverage``, by place; empty for null texts and texts without a notice.  A column of
    that name is replaced; ``keep`` limits the others.
    """
    wanted = NOTICES if notices is None else notices
    match = StructType([StructField("license", StringType()), StructField("start", IntegerType()),
                        StructField("end", IntegerType()), StructField("coverage", DoubleType())])

    def start():
        search = NoticeSearch(wanted, coverage)
        return lambda texts: [[search.find(value) for value in texts]]

    return annotate(docs, StructType([StructField("licenses", ArrayType(match))]), start, [text], keep)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each license notice in a document: its place and how much of it is there."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_licenses(docs, keep=["doc_id"]).select("doc_id", F.inline("licenses"))

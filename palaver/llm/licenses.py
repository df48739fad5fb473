"""Licence statements in documents, named by conditional compression.

Stretches of words that differ from a licence template in few words are aligned
with it, wherever they stand in a text. Each is compressed alone and with the
template as a raw zstandard dictionary; of templates that fit the same place, the
one that saves most names the licence. The differing words are returned, so that a
reader can see what was changed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.sources.tables import read_table

# GNU licences under SPDX identifiers, with their kind and version.
GNU = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
    " that the following conditions are met."
)
BSD_CLAUSES = (
    " Redistributions of source code must retain the above copyright notice, this list of conditions and the"
    " following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
BSD_ADVERTISING = (
    " All advertising materials mentioning features or use of this software must display the following"
    " acknowledgement: This product includes software developed by the organization."
)
BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission."
)
BSD_DISCLAIMER = (
    ' This software is provided by the copyright holders and contributors "as is" and any express or implied'
    " warranties, including, but not limited to, the implied warranties of merchantability and fitness for a"
    " particular purpose are disclaimed."
)


def _gnu_notices(kind: str, version: str, later: bool) -> list[str]:
    name = f"GNU {kind} Public License"
    header = f"This program is free software: you can redistribute it and/or modify it under the terms of the {name}"
    published = "as published by the Free Software Foundation"
    if later:
        return [
            f"Licensed under the {name} v{version} or later.",
            f"This work is licensed under the {name}, version {version} or later.",
            f"This work is licensed under the {name}, version {version}, or (at your option) any later version.",
            f"{header} {published}, either version {version} of the License, or (at your option) any later version.",
        ]
    return [
        f"Licensed under the {name} v{version}.",
        f"This work is licensed under the {name}, version {version}.",
        f"{header} {published}, version {version} of the License.",
        f"{header} version {version} {published}.",
    ]


# Notices by which texts state their licence, under SPDX identifiers.
TEMPLATES = {
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache 2.0 License.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'
        " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", BSD_START + BSD_CLAUSES + BSD_DISCLAIMER],
    # the first sentence alone is taken for the most common of these licences
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", BSD_START, BSD_START + BSD_CLAUSES + BSD_NAMES],
    "BSD-4-Clause": [BSD_START + BSD_CLAUSES + BSD_ADVERTISING + BSD_NAMES],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
        " The above copyright notice and this permission notice shall be included in all copies or substantial portions"
        " of the Software.",
    ],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1."],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to"
        " alter it and redistribute it freely, subject to the following restrictions."
    ],
}
for _name, _kind in GNU.items():
    TEMPLATES[f"{_name}-only"] = _gnu_notices(*_kind, later=False)
    TEMPLATES[f"{_name}-or-later"] = _gnu_notices(*_kind, later=True)
for _version in ("1.1", "1.2", "1.3"):
    TEMPLATES[f"GFDL-{_version}-or-later"] = [
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free"
        f" Documentation License, Version {_version} or any later version published by the Free Software Foundation."
    ]
for _code, _title in CREATIVE_COMMONS.items():
    for _version, _port in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        TEMPLATES[f"CC-{_code}-{_version}"] = [
            f"Licensed under CC {_code} {_version}.",
            f"This work is licensed under a Creative Commons {_title} {_version} {_port} License.",
        ]

# A text is searched when it has one of these word beginnings.
CANDIDATE = r"(?i)licen[sc]|copyright|redistribut|permission|unencumbered"

# Most differing words for each word of the template.
MOST_DIFFERENCE = 0.2

# "GNU Library" is one word, as it names another licence than GNU alone; v3 is read as 3.
WORD = re.compile(r"(?i)gnu\W+library\b|(?!v\d)[^\W_]+(?:\.\d+)*")
LINE_BREAK = re.compile(r"\r\n|[\n\r]")

# A text that adds or lacks one of these words states another licence.
TERMS = {"nc", "nd", "sa", "by", "noncommercial", "non", "noderivatives", "noderivs", "no", "sharealike", "share"}
TERMS |= {"affero", "gnu library", "lesser", "later"}

# A text that lacks one of these does not name the licence.
NAMES = {"apache", "boost", "bsd", "cc", "cc0", "commons", "documentation", "eclipse", "isc", "mit", "mozilla", "unencumbered"}

# The cost of such a change: more than any template allows.
NEVER = 1 << 20


def _word(found: str) -> str:
    """In lower case, with one space inside, and 3.0 as 3."""
    return re.sub(r"(?<=\d)(?:\.0)+$", "", re.sub(r"[^\w.]+", " ", found.lower()))


def _costs(words: list[str], terms: set[str], numbers: bool = True) -> np.ndarray:
    """What it costs to leave out or put in each word."""
    return np.array([NEVER if w in terms or numbers and w[0].isdigit() else 1 for w in words], np.int64)


def _rows(notice: list[str], words: np.ndarray, costs: np.ndarray) -> Iterator[np.ndarray]:
    """For each beginning of the notice, its least difference from a stretch that ends before each word."""
    before = np.concatenate(([0], np.cumsum(costs)))
    row = np.zeros(len(words) + 1, np.int64)
    yield row
    for word, cost in zip(notice, _costs(notice, TERMS | NAMES), strict=True):
        best = row + cost
        best[1:] = np.where(words == word, np.minimum(row[:-1], best[1:]), best[1:])
        row = np.minimum.accumulate(best - before) + before
        yield row


def _differences(notice: list[str], words: np.ndarray, costs: np.ndarray) -> tuple[int, list[str], list[str]]:
    """Where the stretch at the end of the words starts, and what it lacks of and adds to the notice."""
    rows = list(_rows(notice, words, costs))
    missing, added, i, j = [], [], len(notice), len(words)
    while i:
        if j and words[j - 1] == notice[i - 1] and rows[i][j] == rows[i - 1][j - 1]:
            i, j = i - 1, j - 1
        elif j and rows[i][j] == rows[i][j - 1] + costs[j - 1]:
            j -= 1
            added.append(str(words[j]))
        else:
            i -= 1
            missing.append(notice[i])
    return j, missing[::-1], added[::-1]


class LicenseMatcher:
    """Aligns the templates with a text and ranks those that fit by what they save."""

    def __init__(self) -> None:
        options = {"level": 19, "write_content_size": False, "write_dict_id": False}
        self.alone = zstandard.ZstdCompressor(**options)
        self.templates = []
        for name, notices in TEMPLATES.items():
            for notice in notices:
                content = zstandard.ZstdCompressionDict(notice.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                self.templates.append((name, [_word(w) for w in WORD.findall(notice)], zstandard.ZstdCompressor(dict_data=content, **options)))

    def find(self, text: str) -> list[tuple[int, int, str, float, list[str], list[str]]]:
        """Start, end, licence, size reduction, and the words missing from and added to the notice, in text order."""
        spans = [m.span() for m in WORD.finditer(text)]
        words = np.array([_word(text[a:b]) for a, b in spans], object)
        present, found = set(words), []
        # numbers in a notice without a version only count its clauses
        choices = _costs(words, TERMS, numbers=False), _costs(words, TERMS)
        for name, notice, compressor in self.templates:
            most = int(MOST_DIFFERENCE * len(notice))
            # words that the text has nowhere are missing in any alignment
            if sum(c for w, c in zip(notice, _costs(notice, TERMS | NAMES), strict=True) if w not in present) > most:
                continue
            costs = choices[any(w[0].isdigit() for w in notice)]
            *_, least = _rows(notice, words, costs)
            ends = np.flatnonzero(least <= most)
            for run in np.split(ends, np.flatnonzero(np.diff(ends) > 1) + 1) if len(ends) else []:
                last = int(run[np.argmin(least[run])])
                first = max(0, last - len(notice) - most)
                start, missing, added = _differences(notice, words[first:last], costs[first:last])
                a, b = spans[first + start][0], spans[last - 1][1]
                b += text.startswith(".", b)
                raw = text[a:b].lower().encode()
                size, reduced = len(self.alone.compress(raw)), len(compressor.compress(raw))
                found.append((reduced - size, len(missing) + len(added), a, b, name, 1 - reduced / size, missing, added))
        kept = []
        for _, _, a, b, *hit in sorted(found):
            if all(b <= start or end <= a for start, end, *_ in kept):
                kept.append((a, b, *hit))
        return sorted(kept)


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per licence statement.

    Covered are the usual notices of Apache 2.0, BSD (0, 2, 3 and 4 clauses), Boost 1.0,
    CC0 1.0, Creative Commons 2.0 to 4.0, Eclipse 2.0, GNU GPL, LGPL, AGPL and FDL, ISC,
    MIT, Mozilla 1.1 and 2.0, Unlicense and zlib (see TEMPLATES); others give no rows.

    Columns: doc_id, block (the number of the line on which the statement starts, from
    0), license, reduction (part of the compressed size that the template saves),
    missing and added (words that differ from the template), text (the statement).
    A statement may run over several lines, also with comment signs before each, and
    other text may stand around it. Null and empty texts give no rows, nor does an
    empty table; repeated rows give repeated results.
    """

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenseMatcher()
        names = ["doc_id", "block", "license", "reduction", "missing", "added", "text"]
        words = pa.list_(pa.string())
        kinds = [pa.int64(), pa.int32(), pa.string(), pa.float64(), words, words, pa.string()]
        for rows in batches:
            found = []
            for doc_id, text in zip(*(rows.column(i).to_pylist() for i in range(2)), strict=True):
                for a, b, *hit in matcher.find(text):
                    found.append((doc_id, len(LINE_BREAK.findall(text, 0, a)), *hit, text[a:b]))
            if found:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)

    texts = docs.where(F.col("text").rlike(CANDIDATE)).select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        match, "doc_id long, block int, license string, reduction double, missing array<string>, added array<string>, text string"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in the folder's documents."""
    return find_licenses(read_table(spark, folder, "documents"))

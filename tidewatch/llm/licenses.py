"""Recognise licences by the sentences of their texts and notices.

Texts are compared by their words, without case, punctuation, line breaks and
comment marks.  Known sentences, and notices that name a licence, are found
wherever they stand and get an identifier.  A rule is an ordered list of such
identifiers; it matches where a document has them one after another, whatever
other sentences lie between two of them within a short distance.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import raw_text

#: SPDX identifiers with the names that notices call them by.
NAMES = {
    "MIT": ["MIT License", "MIT licence", "MIT"],
    "ISC": ["ISC License"],
    "0BSD": ["Zero-Clause BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "2-clause BSD license"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "3-clause BSD license"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPLv3"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "Unlicense": ["The Unlicense"],
}
#: Openings of a notice that names a licence.
OPENINGS = ["Licensed under", "Released under", "Distributed under", "Available under", "Published under",
            "Licenses this file to you under", "SPDX-License-Identifier:"]
#: Words that may stand between an opening and a name.
BETWEEN = ["the terms of the", "the terms of", "the", "a", "an"]
#: Words after the name of a GNU licence that allow its later versions too.
LATER = ["or later", "or any later version", "or (at your option) any later version", "or newer"]
#: What a reservation of all rights is called where no licence is near.
RESERVED = "LicenseRef-All-Rights-Reserved"

#: Sentences of full licence texts and of their standard notices, by identifier.
SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and '
                 'associated documentation files (the "Software"), to deal in the Software without restriction, '
                 'including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, '
                 'and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, '
                 'subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                  "portions of the Software.",
    "mit-liability": "In no event shall the authors or copyright holders be liable for any claim, damages or other "
                     "liability, whether in an action of contract, tort or otherwise, arising from, out of or in "
                     "connection with the Software or the use or other dealings in the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                 "that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                  "the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                 "promote products derived from this software without specific prior written permission.",
    "apache-use": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "gnu-warranty": "is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
    "rights-reserved": "All rights reserved.",
}
#: GNU licences whose notices differ only in the licence's name and version.
GNU = {"GPL-1.0": ("", "1"), "GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.0": ("Library ", "2"),
       "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3")}
for _licence, (_kind, _version) in GNU.items():
    _grant = (f"you can redistribute it and/or modify it under the terms of the GNU {_kind}General Public License as "
              "published by the Free Software Foundation, ")
    SENTENCES[f"{_licence}-only"] = f"{_grant}version {_version} of the License."
    SENTENCES[f"{_licence}-or-later"] = (f"{_grant}either version {_version} of the License, or (at your option) any "
                                         "later version.")
#: (licence, ordered sentences); where one rule's sentences begin another's, the longer match counts.
#: A notice that names a licence is a sentence "names:" with its identifier.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "mit-liability"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["names:Apache-2.0", "apache-use", "apache-copy"]),
    ("Apache-2.0", ["names:Apache-2.0", "apache-use"]),
    *((f"{licence}-{reach}", [f"{licence}-{reach}", *warranty])
      for licence in GNU for reach in ("only", "or-later") for warranty in (["gnu-warranty"], [])),
    ("MPL-2.0", ["mpl-terms"]),
    ("Unlicense", ["unlicense-free"]),
    (RESERVED, ["rights-reserved"]),
]
#: Most unknown sentences between two of a rule.
GAP = 3
_END = re.compile(rb"[.!?;:]+(?=\s|$)|\n[ \t]*\n")
_PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())


class Mark(NamedTuple):
    """A known sentence or notice in a text, with the numbers of the text's sentences that it begins and ends in."""

    name: str
    start: int
    end: int
    first: int
    last: int


def words(text: str) -> bytes:
    """The text's lower-case words without punctuation."""
    return b" ".join(text.encode().translate(_PLAIN).split())


def one_of(texts: list[str]) -> bytes:
    """A pattern for any of the texts, the longest that fits, with any gaps between words."""
    return b"(?:" + b"|".join(w.replace(b" ", b" +") for w in sorted({*map(words, texts)}, key=len, reverse=True)) + b")"


class Known:
    """Patterns of the known sentences and notices, for texts without case and punctuation."""

    def __init__(self):
        self.licences = {words(name): licence for licence, names in NAMES.items()
                         for name in (licence, licence.removesuffix("-only"), *names)}
        self.sentences = {words(text): name for name, text in SENTENCES.items()}
        name = b"(" + one_of([n.decode() for n in self.licences]) + b")(?: +licen[sc]e)?( +" + one_of(LATER) + b")?(?![^ ])"
        self.all = re.compile(b"(?<![^ ])(?:" + one_of(OPENINGS) + b" +(?:" + one_of(BETWEEN) + b" +)?" + name
                              + b"|" + one_of([*SENTENCES.values()]) + b"(?![^ ]))")
        self.another = re.compile(b" +(?:or|and)(?: +the)? +" + name)

    def marks(self, raw: bytes) -> Iterator[tuple[str, int, int]]:
        """(identifier, start byte, end byte) of each known sentence and named licence, in order."""
        plain = raw.translate(_PLAIN)
        for match in self.all.finditer(plain):
            if not match[1]:
                yield self.sentences[b" ".join(match[0].split())], *match.span()
            elif not plain.endswith(b" not ", 0, match.start()):
                while match:
                    licence = self.licences[b" ".join(match[1].split())]
                    if match[2] or raw[match.end():match.end() + 1] == b"+":
                        licence = licence.replace("-only", "-or-later")
                    yield f"names:{licence}", *match.span()
                    match = self.another.match(plain, match.end())


def follow(marks: list[Mark], at: int, rule: list[str]) -> list[int]:
    """Places of the rule's sentences from ``at`` on, none unless all are there within the distance."""
    if marks[at].name != rule[0]:
        return []
    places = [at]
    for part in rule[1:]:
        last = marks[at].last
        at += 1
        while at < len(marks) and marks[at].name != part and marks[at].first - last <= GAP + 1:
            at += 1
        if at == len(marks) or marks[at].first - last > GAP + 1:
            return []
        places.append(at)
    return places


def licences(raw: bytes, known: Known) -> list[tuple[str, int, int, int]]:
    """(licence, start byte, end byte, sentences) of each rule that the text meets, in order."""
    named = list(known.marks(raw))
    if not named:
        return []
    ends = [m.start() for m in _END.finditer(raw)]
    marks = [Mark(name, start, end, bisect_left(ends, start), bisect_left(ends, end)) for name, start, end in named]
    found, used = [], set()
    for at, mark in enumerate(marks):
        if at in used:
            continue
        licence, places = max(((licence, follow(marks, at, rule)) for licence, rule in RULES), key=lambda x: len(x[1]))
        if not places and mark.name.startswith("names:"):
            licence, places = mark.name[6:], [at]
        if places:
            used.update(places)
            found.append((licence, mark, marks[places[-1]], len(places)))
    # beside a licence, reserved rights only belong to the copyright line
    granted = {number for licence, a, b, _ in found if licence != RESERVED
               for number in range(a.first - GAP - 1, b.last + GAP + 2)}
    return [(licence, a.start, b.end, n) for licence, a, b, n in found if licence != RESERVED or a.first not in granted]


def licence_matches(docs: DataFrame) -> DataFrame:
    """One row per licence found in a document: doc_id, licence (SPDX identifier), first_byte, end_byte, n_sentences.

    Whole texts are read.  A document without a known sentence, and a null or
    empty text, has no row; a document that names several licences has one
    for each place.  Repeated rows repeat their matches.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Known()
        names = ["doc_id", "licence", "first_byte", "end_byte", "n_sentences"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            rows = [(doc_id, *match) for doc_id, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                    for match in licences(raw or b"", known)]
            columns = list(zip(*rows, strict=True)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return docs.select(F.col("doc_id").cast("long"), raw_text()).mapInArrow(
        run, "doc_id long, licence string, first_byte long, end_byte long, n_sentences long")

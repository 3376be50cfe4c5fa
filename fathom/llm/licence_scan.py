"""Find licence texts by digest: normalise, hash, join.

A licence can be a whole document, a paragraph, or a single notice line, so each
of these units is normalised as a whole and joined to the digests of known texts.
Longer texts also stand below a title, inside a README or in the comment above
source code. Wherever the first words of such a text occur, the passage of its
length is hashed and joined too. Normalising folds case, punctuation, white space
and equivalent spellings. Units leave out copyright lines, which name an owner
and not a licence.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from importlib import resources
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.shared import read_table
from fathom.session import ship_package

#: Words that count as the same; an empty one is left out.
EQUIVALENTS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense", "distributed": "licensed",
    "released": "licensed", "published": "licensed", "available": "licensed", "authorisation": "authorization", "favour": "favor",
    "noncommercial": "nc", "holder": "owner", "holders": "owners", "v1": "1", "v2": "2", "v3": "3", "v4": "4", "the": "", "version": "", "v": "",
}
#: Runs of bytes that are neither ASCII letters or digits nor part of a longer character, and typographic marks.
_BREAKS = re.compile(rb"(?:[^a-z0-9\x80-\xff]|\xe2\x80[\x90-\xaf]|\xc2[\xa0-\xbf])+")
_COPYRIGHT = re.compile(rb"^\W*(?:copyright\b|\(c\)|\xc2\xa9)[^\n]*$", re.MULTILINE)

_PERMISSIVE_TERMS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

#: Full texts of short licences, without their copyright lines.
FULL_TEXTS = {
    "MIT": f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
{_PERMISSIVE_TERMS}""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
}

#: Files of this package with whole licences, and the words where the part that is the same in every copy starts and ends.
TERMS = {
    "Apache-2.0": ("1. Definitions.", "END OF TERMS AND CONDITIONS"),
    "MPL-2.0": ("1. Definitions", "Exhibit A - Source Code Form"),
    "GPL-2.0": ("0. This License applies", "END OF TERMS AND CONDITIONS"),
    "GPL-3.0": ("0. Definitions.", "END OF TERMS AND CONDITIONS"),
    "LGPL-3.0": ("This version of the GNU Lesser", None),
    "CC0-1.0": ("Statement of Purpose", None),
}
_GNU = """redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either
version {} of the License"""
#: What the standard headers of source files say, up to addresses and other parts that differ.
HEADERS = {
    "Apache-2.0": """under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at""",
    "GPL-2.0": _GNU.format("General Public License", 2),
    "GPL-3.0": _GNU.format("General Public License", 3),
    "LGPL-3.0": _GNU.format("Lesser General Public License", 3),
    "AGPL-3.0": _GNU.format("Affero General Public License", 3),
}
#: The paragraph by which a Creative Commons licence of version 4.0 is accepted; only the name differs.
_ACCEPTANCE = """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this
Creative Commons {} 4.0 International Public License ("Public License"). To the extent this Public License may be interpreted as a
contract, You are granted the Licensed Rights in consideration of Your acceptance of these terms and conditions, and the Licensor
grants You such rights in consideration of benefits the Licensor receives from making the Licensed Material available under these
terms and conditions."""
COMMONS = {"CC-BY-4.0": "Attribution", "CC-BY-SA-4.0": "Attribution-ShareAlike", "CC-BY-NC-4.0": "Attribution-NonCommercial"}

#: How notices name each licence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "MPL 2.0"],
    "GPL-2.0": ["GNU General Public License, Version 2", "GNU GPL v2", "GPL v2"],
    "GPL-3.0": ["GNU General Public License, Version 3", "GNU GPL v3", "GPL v3"],
    "LGPL-3.0": ["GNU Lesser General Public License, Version 3", "LGPL v3"],
    "AGPL-3.0": ["GNU Affero General Public License, Version 3", "AGPL v3"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
_SUBJECTS = ["", *(f"{this} {thing} is " for this in ("this", "the") for thing in ("work", "file", "software", "program", "project", "document", "text", "code"))]


def licence_file(name: str) -> str:
    """A whole licence as its publisher words it."""
    return resources.files("fathom.llm").joinpath("licences", f"{name}.txt").read_text("utf-8")


def _between(text: str, start: str, end: str | None) -> str:
    at = text.index(start)
    return text[at : text.index(end, at) if end else None]


def long_texts() -> list[tuple[str, str]]:
    """(licence, text) for full texts and standard headers.

    BSD texts name their owner in the last condition and the disclaimer, so they
    are known by all conditions before that and the words that follow. The AGPL
    shares the sections before its section 13 with the GPL, except for its name.
    """
    terms = {name: _between(licence_file(name), *ends) for name, ends in TERMS.items()}
    shared = _between(terms["GPL-3.0"], "0. Definitions.", "13. Use with")
    affero = shared.replace("version 3 of the GNU General", "version 3 of the GNU Affero General")
    numbered = _between(licence_file("BSD-3-Clause"), "Redistribution and use", "3. Neither")
    bsd = []
    for conditions, third in ((numbered, "3. "), (re.sub(r"(?m)^\d\.", "", numbered), "")):
        bsd.append(("BSD-2-Clause", f"{conditions} THIS SOFTWARE IS PROVIDED"))
        bsd += [("BSD-3-Clause", f"{conditions} {third}{no}{names} of") for no in ("Neither the ", "The ") for names in ("name", "names")]
    commons = [(name, _ACCEPTANCE.format(said)) for name, said in COMMONS.items()]
    return [*FULL_TEXTS.items(), *terms.items(), ("AGPL-3.0", affero), *bsd, *commons, *HEADERS.items()]


def known_texts() -> list[tuple[str, str]]:
    """(licence, text) for full texts, standard headers, notice lines built from ``NAMES``, and SPDX tags."""
    notices = [(name, f"{subject}licensed under {said}") for name, ways in NAMES.items() for said in ways for subject in _SUBJECTS]
    notices.append(("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License")'))
    return [*long_texts(), *notices, *((name, f"SPDX-License-Identifier: {name}") for name in NAMES)]


_WORDS = {a.encode(): b.encode() for a, b in EQUIVALENTS.items()}
_LAYOUT = "id long, unit string, line int, digest binary"
#: Known texts of at least so many words are also found inside other text, by their first words.
PASSAGE_WORDS, OPENING_WORDS = 15, 8


def normal_form(text: bytes) -> bytes:
    """The words of lower-cased text, with one space between them."""
    words = [_WORDS.get(w, w) for w in _BREAKS.sub(b" ", text).split()]
    return b" ".join(w for w in words if w)


def digest(normal: bytes) -> bytes | None:
    """The digest of text in normal form, or null if no word is left."""
    return hashlib.blake2b(normal, digest_size=16).digest() if normal else None


def _lowered(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").lower()


def known_forms(text: str | None) -> set[bytes]:
    """Normal forms of a known text, with and without its copyright lines."""
    data = _lowered(text)
    return {normal_form(data), normal_form(_COPYRIGHT.sub(b"", data))} - {b""}


def openings(texts: Iterable[str | None]) -> dict[bytes, list[int]]:
    """The first words of the longer known texts, each with the lengths of the texts that start so."""
    found: dict[bytes, set[int]] = {}
    for normal in (n for text in texts for n in known_forms(text)):
        words = normal.split(b" ", PASSAGE_WORDS)
        if len(words) >= PASSAGE_WORDS:
            found.setdefault(b" %b " % b" ".join(words[:OPENING_WORDS]), set()).add(len(normal))
    return {opening: sorted(sizes) for opening, sizes in found.items()}


def _words_up_to_lines(data: bytes) -> list[int]:
    """For each line, how many words it and all lines before it hold."""
    normals = map(normal_form, data.split(b"\n"))
    return list(accumulate(normal.count(b" ") + 1 if normal else 0 for normal in normals))


def passages(data: bytes, normal: bytes, starts: dict[bytes, list[int]]) -> Iterator[tuple[str, int, bytes]]:
    """(unit, first line, digest) wherever a longer known text may start."""
    padded = b" %b " % normal
    upto: list[int] = []
    for opening, sizes in starts.items():
        at, counted, word = padded.find(opening), 0, 0
        while at >= 0:
            ends = [end for size in sizes if padded[(end := at + 1 + size) : end + 1] == b" "]
            if ends:
                upto = upto or _words_up_to_lines(data)
                word, counted = word + padded.count(b" ", counted, at), at
                line = bisect_right(upto, word)
                yield from (("passage", line if line < len(upto) else 0, digest(padded[at + 1 : end])) for end in ends)
            at = padded.find(opening, at + 1)


def unit_digests(text: str | None, starts: dict[bytes, list[int]]) -> list[tuple[str, int, bytes]]:
    """(unit, first line, digest) of a text as a whole, of its paragraphs, lines and possible passages."""
    data = _lowered(text)
    normal, bare = normal_form(data), _COPYRIGHT.sub(b"", data)
    units, at = [("document", 0, digest(normal if bare == data else normal_form(bare))), *passages(data, normal, starts)], 0
    for paragraph in data.split(b"\n\n"):
        lines = paragraph.split(b"\n")
        if len(lines) > 1:
            units.append(("paragraph", at, digest(normal_form(_COPYRIGHT.sub(b"", paragraph)))))
        units += [("line", at + k, digest(normal_form(line))) for k, line in enumerate(lines)]
        at += len(lines) + 1
    return [u for u in units if u[2]]


def _digests(batches: Iterator[pa.RecordBatch], starts: dict[bytes, list[int]]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.string(), pa.int32(), pa.binary()]
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            rows = [(key, *u) for key, text in zip(part.column(0).to_pylist(), part.column(1), strict=True) for u in unit_digests(text.as_py(), starts)]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["id", "unit", "line", "digest"])


def _known_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(name, digest(n)) for name, text in zip(*(c.to_pylist() for c in batch.columns), strict=True) for n in known_forms(text)]
        names, digests = zip(*rows, strict=True) if rows else ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(digests, pa.binary())], names=["licence", "digest"])


def scan_licences(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences in whole texts: columns id, unit (document, paragraph, line or passage), line (from 0) and licence.

    ``known`` (licence, text) replaces the built-in texts. Texts without a known
    licence, null and empty ones give no rows; repeated rows give theirs again. A
    long text that fills a whole unit is reported as that unit and as a passage.
    The first words of the longer known texts are held in every task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    if known is None:
        texts = known_texts()
        known, starts = spark.createDataFrame(texts, "licence string, text string"), openings(text for _, text in texts)
    else:
        starts = openings(row["text"] for row in known.select("text").toLocalIterator())
    digests = known.select("licence", "text").mapInArrow(_known_digests, "licence string, digest binary").distinct()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string"))
    found = rows.mapInArrow(lambda batches: _digests(batches, starts), _LAYOUT)
    return found.join(digests, "digest").select(F.col("id").alias(id_col), "unit", "line", "licence")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence text and notice found in the documents."""
    return scan_licences(read_table(spark, sf_dir, "documents"))

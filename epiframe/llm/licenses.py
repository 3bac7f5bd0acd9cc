"""License notices in documents, found by how well a known wording helps to compress them.

Around each licensing word, across line breaks, runs of words are compared with
each template's wording. A run that holds enough of it is compressed alone and
then with the template as a raw zstandard dictionary. The template that saves most
bytes wins, if the exact differences in wording do not make it another license,
and the search goes on after it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def gnu_wordings(name: str, version: str, title: str) -> list[str]:
    """How a license of the GNU family is named and granted."""
    program, under = "This program is free software", f"you can redistribute it and/or modify it under the terms of the {name}"
    return [
        f"{name}, version {version}",
        f"This work is licensed under the {name}, version {version}.",
        f"{program}: {under} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
        "later version.",
        f"{program}: {under} version {version} as published by the Free Software Foundation.",
        title,
    ]


#: Wordings of public license notices by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": gnu_wordings("GNU Affero General Public License", "3", "GNU Affero General Public License Version 3, 19 November 2007"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at. Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
        "See the License for the specific language governing permissions and limitations under the License.",
        "Apache License Version 2.0, January 2004",
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted."],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
    ],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution. Neither the name of the "
        "copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "CC0 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Creative Commons Attribution 4.0 International Public License",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Creative Commons Attribution-NonCommercial 4.0 International Public License",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Creative Commons Attribution-ShareAlike 4.0 International Public License",
    ],
    "GPL-2.0": gnu_wordings("GNU General Public License", "2", "GNU General Public License Version 2, June 1991"),
    "GPL-3.0": gnu_wordings("GNU General Public License", "3", "GNU General Public License Version 3, 29 June 2007"),
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": gnu_wordings("GNU Lesser General Public License", "2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    "LGPL-3.0": gnu_wordings("GNU Lesser General Public License", "3", "GNU Lesser General Public License Version 3, 29 June 2007"),
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, '
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included "
        "in all copies or substantial portions of the Software.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at.",
        "Mozilla Public License Version 2.0 1. Definitions",
    ],
}
CUES = (
    r"(?i)licen[cs]e|redistribution\W+and\W+use|all\W+rights\W+reserved|permission\W+(is\W+hereby\W+granted|to\W+use)"
    r"|program\W+is\W+free\W+software|\bcc0\b|waived\W+all\W+copyright"
)
#: A notice must hold this share of the template's words, in order.
COVERED = 0.75
#: Words that tell licenses apart, of which a notice may lack none.
TELLING = re.compile(r"\d|^(by|nc|sa|nd|mit|apache|gnu|mozilla|attribution)\b")
#: Words that make a license another one where a notice has them and the template doesn't.
CHANGING = re.compile(r"^(affero|lesser|library|attribution-\w+|noncommercial|sharealike|noderivatives|nc|sa|nd)\b")
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
_CUE = re.compile(CUES)


class Notice(NamedTuple):
    """A license notice in a text, and its differences from the template."""

    start: int
    notice: str
    license: str
    bytes_saved: int
    covered: float
    missing: list[str]
    added: list[str]


def _words(text: str) -> tuple[list[str], list[int], list[int], list[int]]:
    """A text's words in lower case, where they start and stop, and which of them begin a cue."""
    found = [(m.group().lower(), m.start(), m.end()) for m in _WORD.finditer(text)]
    words, starts, stops = map(list, zip(*found)) if found else ([], [], [])
    return words, starts, stops, [bisect_right(starts, m.start()) - 1 for m in _CUE.finditer(text)]


@lru_cache(maxsize=1)
def _templates() -> list[tuple]:
    """Each template's license, words, cues and compressor."""
    import zstandard

    kind = zstandard.DICT_TYPE_RAWCONTENT
    made = []
    for license_, wordings in TEMPLATES.items():
        names = [license_ + end for end in (("", "-only", "-or-later") if "GPL" in license_ else ("",))]
        for wording in [*wordings, *(f"{label}: {name}" for name in names for label in ("SPDX-License-Identifier", "License"))]:
            words, _, _, cues = _words(wording)
            known = zstandard.ZstdCompressionDict(wording.encode(), dict_type=kind)
            made.append((license_, words, set(words), cues, zstandard.ZstdCompressor(19, dict_data=known)))
    return made


def _aligned(wanted: list[str], words: list[str]) -> tuple[int, int, int, list[str], list[str]] | None:
    """Where ``words`` hold a template: first and last place, words found, missing and added. None if too few are found."""
    blocks = [b for b in SequenceMatcher(None, wanted, words, autojunk=False).get_matching_blocks() if b.size]
    found = {i for b in blocks for i in range(b.a, b.a + b.size)}
    missing = [w for i, w in enumerate(wanted) if i not in found]
    if len(found) < COVERED * len(wanted) or any(map(TELLING.search, missing)):
        return None
    low, high = blocks[0].b, blocks[-1].b + blocks[-1].size
    inside = {i for b in blocks for i in range(b.b, b.b + b.size)}
    added = [words[i] for i in range(low, high) if i not in inside]
    if any(map(CHANGING.search, added)) or (added and len(wanted) <= 2):
        return None
    return low, high, len(found), missing, added


def match_notices(text: str) -> list[Notice]:
    """All license notices of a text in order, none overlapping another."""
    import zstandard

    alone = zstandard.ZstdCompressor(19)
    words, starts, stops, cues = _words(text)
    out, done = [], 0
    for cue in cues:
        if cue < done:
            continue
        best = None
        for license_, wanted, distinct, places, known in _templates():
            slack = 2 + len(wanted) // 4
            for place in places:
                first = max(done, cue - place - slack)
                block = words[first : cue - place + len(wanted) + slack]
                # each distinct word that the block lacks is at least one word missing
                if len(distinct.difference(block)) > (1 - COVERED) * len(wanted) or not (found := _aligned(wanted, block)):
                    continue
                low, high, n, missing, added = found
                if not first + low <= cue < first + high:
                    continue
                start, stop = starts[first + low], stops[first + high - 1]
                while stop < len(text) and text[stop] in ".!;)\"'":
                    stop += 1
                data = text[start:stop].encode()
                saved = len(alone.compress(data)) - len(known.compress(data))
                rank = (saved, n - len(added))
                if saved > 0 and (best is None or rank > best[0]):
                    best = rank, first + high, Notice(start, text[start:stop], license_, saved, n / len(wanted), missing, added)
        if best:
            done = best[1]
            out.append(best[2])
    return out


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(doc.as_py(), *n) for doc, text in zip(batch.column("id"), batch.column("text")) for n in match_notices(text.as_py())]
        if rows:
            types = [batch.schema.field("id").type, pa.int64(), pa.string(), pa.string(), pa.int64(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["id", *Notice._fields])


def find_license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every known license notice in ``docs``, on one line or several.

    Returns the document's id, the notice's ``start`` (characters before it),
    its text as ``notice``, its ``license``, ``bytes_saved``, the share of the
    wording ``covered``, and the words ``missing`` and ``added``. Null and empty
    texts give no rows; repeated rows give theirs again.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").rlike(CUES))
    kind = texts.schema["id"].dataType.simpleString()
    columns = f"id {kind}, start long, notice string, license string, bytes_saved long, covered double, missing array<string>, added array<string>"
    return texts.mapInArrow(_scan, columns).withColumnRenamed("id", id_col)

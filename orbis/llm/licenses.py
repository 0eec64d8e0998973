"""Licence notices in documents.

Documents that share five successive words with a notice are searched for it.
Their words are read in overlapping windows, each as long as a
notice and at most an eighth of it after the last. A window and a notice become a
candidate pair if they agree in one of eight one-row MinHash bands over their
five-word shingles. If a passage holds four fifths of a notice, the nearest
window has a Jaccard similarity of at least 0.58 with it, so it is missed in
at most one of 1,000 cases. The share of the notice's shingles that stand in
the passage then settles the match exactly, and the phrases that tell like
licences apart decide between them. Only letters and digits count, so comment
marks, quotes and line breaks within a notice don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from orbis.llm.text import joined_words, map_rows, shingle_hashes, table, word_hashes

SHINGLE = 5
BANDS = 8
MAX_STRIDE = 32
CONTAINMENT = 0.8
MATCHES = "doc_id bigint, license string, start bigint, end bigint, containment double"

MARKS = "“”„‘’«»–—•·©"
NO_WORD = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
PLAIN_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def without_marks(text: str) -> str:
    """``text`` with a space for each punctuation mark beyond ASCII."""
    if not text.isascii():
        for mark in MARKS:
            text = text.replace(mark, " ")
    return text


def plain_words(text: str | None) -> list[bytes]:
    """Runs of letters and digits, with A-Z in lower case, as UTF-8."""
    return without_marks(text or "").encode("utf-8", "replace").lower().translate(NO_WORD).split()


def plain_word_spans(text: str) -> list[tuple[int, int]]:
    """Where the words of :func:`plain_words` stand in ``text``, in code points."""
    return [m.span() for m in PLAIN_WORD.finditer(without_marks(text))]


def gnu_notices(license: str, version: str, subject: str = "program") -> list[str]:
    """The notices that a GNU licence asks for, as a whole and cut after the version."""
    opening = (
        f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the GNU "
        f"{license} as published by the Free Software Foundation, either version {version} of the License"
    )
    whole = (
        f"{opening}, or (at your option) any later version. This {subject} is distributed in the hope that it will be "
        "useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
        f"PARTICULAR PURPOSE. See the GNU {license} for more details. You should have received a copy of the GNU "
        f"{license} along with this {subject}"
    )
    return [
        opening,
        f"{whole}. If not, see <https://www.gnu.org/licenses/>.",
        f"{whole}; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, "
        "MA 02110-1301 USA.",
        f"This work is licensed under the GNU {license}, version {version}.",
    ]


def gnu_title(license: str, version: str, date: str, year: str) -> str:
    """The head of a GNU licence's own text."""
    return (
        f"GNU {license} Version {version}, {date} Copyright (C) {year} Free Software Foundation, Inc. Everyone is "
        "permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."
    )


AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
)
MIT_OPENING = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction'
)
APACHE_OPENING = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at"
)
BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met:"
)
BSD_CONDITIONS = (
    f"{BSD_OPENING} 1. Redistributions of source code must retain the above copyright notice, this list of conditions "
    "and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, "
    "INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
    "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN "
    "ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)


def creative_commons(kind: str) -> str:
    return f"This work is licensed under a Creative Commons {kind} 4.0 International License."


# Public notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        APACHE_OPENING,
        f"{APACHE_OPENING} http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
        "REPRODUCTION, AND DISTRIBUTION",
    ],
    "MIT": [
        "Released under the MIT License.",
        MIT_OPENING,
        f"{MIT_OPENING}, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do "
        "so, subject to the following conditions: The above copyright notice and this permission notice shall be "
        f"included in all copies or substantial portions of the Software. {AS_IS}AUTHORS OR COPYRIGHT HOLDERS BE LIABLE "
        "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
        "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "GPL-2.0": [
        *gnu_notices("General Public License", "2"),
        gnu_title("General Public License", "2", "June 1991", "1989, 1991"),
    ],
    "GPL-3.0": [
        *gnu_notices("General Public License", "3"),
        gnu_title("General Public License", "3", "29 June 2007", "2007"),
    ],
    "LGPL-2.0": gnu_notices("Library General Public License", "2", "library"),
    "LGPL-2.1": [
        *gnu_notices("Lesser General Public License", "2.1", "library"),
        gnu_title("Lesser General Public License", "2.1", "February 1999", "1991, 1999"),
    ],
    "LGPL-3.0": [
        *gnu_notices("Lesser General Public License", "3"),
        *gnu_notices("Lesser General Public License", "3", "library")[:3],
        gnu_title("Lesser General Public License", "3", "29 June 2007", "2007"),
    ],
    "AGPL-3.0": [
        *gnu_notices("Affero General Public License", "3"),
        gnu_title("Affero General Public License", "3", "19 November 2007", "2007"),
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", creative_commons("Attribution")],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", creative_commons("Attribution-ShareAlike")],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", creative_commons("Attribution-NoDerivatives")],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", creative_commons("Attribution-NonCommercial")],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.", creative_commons("Attribution-NonCommercial-ShareAlike")],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0.", creative_commons("Attribution-NonCommercial-NoDerivatives")],
    "BSD-2-Clause": [f"{BSD_CONDITIONS} {BSD_DISCLAIMER}"],
    "BSD-3-Clause": [
        f"{BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        f"endorse or promote products derived from this software without specific prior written permission. {BSD_DISCLAIMER}"
    ],
    # The sentence that all BSD licences open with, where no more of them is given.
    "LicenseRef-BSD": [BSD_OPENING],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE "
        'IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED '
        "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
        "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
        "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
        "USE OR PERFORMANCE OF THIS SOFTWARE."
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means."
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
}

# What the licences are called in a line such as "licensed under the MIT License".
TITLES = {
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License", "Apache License v2.0"],
    "MIT": ["MIT License"],
    "GPL-2.0": ["GNU General Public License v2.0", "GNU General Public License version 2", "GNU GPLv2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License v3.0", "GNU General Public License version 3", "GNU GPLv3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License v3.0", "GNU LGPLv3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License v3.0", "GNU AGPLv3", "AGPLv3"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL 2.0"],
}
for _name, _texts in NOTICES.items():
    if not _name.startswith("LicenseRef-"):
        _texts.append(f"SPDX-License-Identifier: {_name}")
    _texts.extend(f"{lead} the {title}" for title in TITLES.get(_name, []) for lead in ("under", "terms of"))

# Phrases that tell like licences apart: those that a notice has, and those that it hasn't.
# Of the first, only those count that stand in the notice looked for.
TELLING = {
    "GPL-2.0": (["gnu general", "version 2"], ["version 2 1"]),
    "GPL-3.0": (["gnu general", "version 3"], []),
    "LGPL-2.0": (["library general", "version 2"], ["version 2 1"]),
    "LGPL-2.1": (["lesser general", "version 2 1"], []),
    "LGPL-3.0": (["lesser general", "version 3"], []),
    "AGPL-3.0": (["affero general", "version 3"], []),
    "BSD-2-Clause": ([], ["endorse or promote"]),
    "BSD-3-Clause": (["endorse or promote"], []),
}


def window_minima(hashes: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` successive hashes, by doubling the reach."""
    out, reach = hashes, 1
    while reach < size:
        step = min(reach, size - reach)
        out = np.minimum(out[: len(out) - step], out[step:])
        reach += step
    return out


def stands(phrase: np.ndarray, passage: np.ndarray) -> bool:
    """Whether the words of ``phrase`` stand together in ``passage``."""
    n = len(phrase)
    return len(passage) >= n and shingle_hashes(phrase, n)[0] in shingle_hashes(passage, n)


def look_up(hashes: np.ndarray, known: dict[int, list[int]]) -> Iterator[tuple[int, int]]:
    """Each place of ``hashes`` that holds a key of ``known``, with each of the key's numbers."""
    keys = np.sort(np.fromiter(known, np.uint64))
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    for place in np.flatnonzero(keys[at] == hashes).tolist():
        for number in known[int(hashes[place])]:
            yield place, number


class NoticeIndex:
    """MinHash bands of the notices, one table for each length of notice.

    Notices under ``shingle`` words are looked up as runs of their own length.
    """

    def __init__(self, notices: dict[str, list[str]], shingle: int, containment: float):
        self.shingle, self.containment = shingle, containment
        self.notices: list[tuple[str, np.ndarray, int]] = []
        self.telling: list[tuple[list[np.ndarray], list[np.ndarray]]] = []
        # By length and band: the notices with a given smallest hash.
        self.bands: dict[tuple[int, int], dict[int, list[int]]] = {}
        # By number of words: the short notices with a given hash.
        self.short: dict[int, dict[int, list[int]]] = {}
        rng = np.random.default_rng(5)
        self.scramble = rng.integers(1, 1 << 63, BANDS, np.uint64) * np.uint64(2) + np.uint64(1)
        for name, text in ((name, text) for name, texts in notices.items() for text in texts):
            hashes = word_hashes(plain_words(text))
            shingles, number = np.unique(shingle_hashes(hashes, shingle)), len(self.notices)
            if not len(shingles):
                continue
            self.notices.append((name, shingles, len(hashes)))
            wanted, unwanted = ([word_hashes(plain_words(p)) for p in phrases] for phrases in TELLING.get(name, ([], [])))
            self.telling.append(([p for p in wanted if stands(p, hashes)], unwanted))
            if len(hashes) < shingle:
                self.short.setdefault(len(hashes), {}).setdefault(int(shingles[0]), []).append(number)
                continue
            # One band says all about a single shingle.
            for band in range(BANDS if len(shingles) > 1 else 1):
                key = int((shingles * self.scramble[band]).min())
                self.bands.setdefault((len(shingles), band), {}).setdefault(key, []).append(number)
        long = [shingles for _, shingles, n_words in self.notices if n_words >= shingle]
        self.known = np.unique(np.concatenate([np.empty(0, np.uint64), *long]))

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int, int]]:
        """Triples of a text's number, a notice's and the word of the text where a like window starts.

        Each text is laid out on its own, with a gap behind it as long as the
        longest notice. So windows reach past the end of a text, where a notice
        may be cut short, but never into another text, and start at the same
        words whatever other texts are read along with it.
        """
        found = set()
        longest = max((size for size, _ in self.bands), default=0)
        room = -(-(np.diff(bounds) + longest) // MAX_STRIDE) * MAX_STRIDE
        starts = np.cumsum([0, *room])
        shingles, filled = np.zeros(starts[-1], np.uint64), np.zeros(starts[-1], bool)
        for doc, start in enumerate(starts[:-1].tolist()):
            own = hashes[bounds[doc] : bounds[doc + 1]]
            if len(own) >= self.shingle:
                own = shingle_hashes(own, self.shingle)
                shingles[start : start + len(own)], filled[start : start + len(own)] = own, True
        for (size, band), known in self.bands.items():
            stride = min(MAX_STRIDE, 1 << (max(1, size // 8).bit_length() - 1))
            scrambled = np.where(filled, shingles * self.scramble[band], np.iinfo(np.uint64).max)
            minima = window_minima(scrambled, size)[::stride]
            for window, number in look_up(minima, known):
                doc = int(np.searchsorted(starts, window * stride, "right")) - 1
                found.add((doc, number, window * stride - int(starts[doc])))
        for n_words, known in self.short.items():
            for at, number in look_up(shingle_hashes(hashes, n_words) if len(hashes) >= n_words else hashes[:0], known):
                doc = int(np.searchsorted(bounds, at, "right")) - 1
                if at + n_words <= bounds[doc + 1]:
                    found.add((doc, number, at - int(bounds[doc])))
        return found

    def holding(self, group: list[tuple], hashes: np.ndarray, bounds: np.ndarray) -> tuple:
        """The texts of a group that share a shingle with a notice, joined like the group."""
        places = [np.empty(0, np.int64)]
        for n_words, known in [(self.shingle, self.known), *((n, np.sort(np.fromiter(k, np.uint64))) for n, k in self.short.items())]:
            if len(hashes) >= n_words and len(known):
                shingles = shingle_hashes(hashes, n_words)
                at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                places.append(np.flatnonzero(known[at] == shingles))
        docs = np.unique(np.searchsorted(bounds, np.concatenate(places), "right") - 1).tolist()
        own = [hashes[bounds[doc] : bounds[doc + 1]] for doc in docs]
        return [group[doc] for doc in docs], np.concatenate([hashes[:0], *own]), np.cumsum([0, *map(len, own)])

    def fits(self, number: int, passage: np.ndarray) -> bool:
        """Whether a passage's words are those of this notice's licence and not of one like it."""
        wanted, unwanted = self.telling[number]
        return all(stands(p, passage) for p in wanted) and not any(stands(p, passage) for p in unwanted)

    def match(self, number: int, words: np.ndarray) -> tuple[int, int, float] | None:
        """First word, end word and containment of a notice in a passage, if it is there."""
        _, wanted, n_words = self.notices[number]
        size = min(self.shingle, n_words)
        if len(words) < size:
            return None
        shingles = shingle_hashes(words, size)
        inside = np.flatnonzero(np.isin(shingles, wanted))
        share = len(np.unique(shingles[inside])) / len(wanted)
        if share < self.containment:
            return None
        return int(inside[0]), int(inside[-1]) + size, share


def find_licenses(
    docs: DataFrame, notices: dict[str, list[str]] = NOTICES, containment: float = CONTAINMENT
) -> DataFrame:
    """Licence notices in ``docs`` (``doc_id``, ``text``), one row for each.

    ``start`` and ``end`` are code points, ``containment`` is the share of the
    notice's five-word shingles found. Case, white space and punctuation don't
    matter; a match reaches to the next white space on both sides. A notice under
    five words must stand there whole. Null and empty texts hold none; repeated
    rows match alike, and other texts change nothing. Of overlapping matches the
    longest stays. An SPDX line gives the first licence it names.
    """
    index = NoticeIndex(notices, SHINGLE, containment)

    def scan(rows: Iterator[tuple]) -> Iterator[tuple]:
        for group, hashes, bounds in (index.holding(*joined) for joined in joined_words(rows, split=plain_words)):
            found: dict[int, set[tuple]] = {}
            for doc, number, at in index.candidates(hashes, bounds):
                name, wanted, n_words = index.notices[number]
                own = hashes[bounds[doc] : bounds[doc + 1]]
                if n_words < SHINGLE:
                    low, high = at, at + n_words
                else:
                    reach = len(wanted) // 8
                    low, high = max(0, at - reach), at + len(wanted) + reach + SHINGLE - 1
                if match := index.match(number, own[low:high]):
                    start, end, share = match
                    start, end = low + start, low + end
                    # A telling word may stand just beyond the last shingle in common.
                    if index.fits(number, own[max(0, start - SHINGLE) : end + SHINGLE]):
                        found.setdefault(doc, set()).add((start - end, -share, start, end, name))
            for doc, matches in found.items():
                doc_id, text = group[doc]
                places, kept = plain_word_spans(text), []
                for _, share, start, end, name in sorted(matches):
                    if all(end <= s or e <= start for s, e in kept):
                        kept.append((start, end))
                        start, end = places[start][0], places[end - 1][1]
                        while start and not text[start - 1].isspace():
                            start -= 1
                        while end < len(text) and not text[end].isspace():
                            end += 1
                        yield doc_id, name, start, end, -share

    return map_rows(docs.select("doc_id", "text"), scan, MATCHES)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the stored documents."""
    return find_licenses(table(spark, tables_dir, "documents"))

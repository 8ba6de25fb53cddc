"""License notices and license texts in documents.

A block is compressed with each known notice as a zstandard raw dictionary, and the
notices are ranked by how much smaller it gets.  A winner stands only if the
wording confirms it: no difference may touch the license's name or its version, as
whole phrases.  Blocks are sentences with a word that notices use, and passages
that share phrases with full license texts or headers, however their lines are broken.
"""

from __future__ import annotations

import difflib
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import cache, lru_cache
from importlib.resources import files
from itertools import product

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.session import ship_package

_CC = {"-".join(("BY", *filter(None, more))): more for more in product(("", "NC"), ("", "SA", "ND"))}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
#: Usual short notices by SPDX name.
NOTICES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "BSD-4-Clause": "Released under the BSD 4-Clause License.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
    "GFDL-1.2": "Licensed under the GNU Free Documentation License, Version 1.2.",
    "GFDL-1.3": "Licensed under the GNU Free Documentation License, Version 1.3.",
    "GPL-1.0": "This work is licensed under the GNU General Public License, version 1.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "ISC": "Released under the ISC License.",
    "LGPL-2.0": "This work is licensed under the GNU Library General Public License, version 2.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-1.1": "This work is subject to the terms of the Mozilla Public License, version 1.1.",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0.",
} | {f"CC-{kind}-{v}": f"Licensed under CC {kind} {v}." for kind in _CC for v in _CC_VERSIONS}
#: Parts of words, in lower case; a line with one is reported even if it names no known license.
HINTS = ("licen", "public domain", "creative commons", "spdx")
#: Every license name and every known text has one of these.
_SIGNS = r"licen|gpl|gfdl|spdx|apache|mozilla|\bmpl|bsd|under\W+(the\W+)?(mit|isc)\b|\bcc\W?(by|0|zero)\b|" \
         r"creative\W+commons|public\W+domain|permission|redistribution"

#: A sentence may run over line breaks, but not over a line without words.
_SENTENCES = re.compile(r"\S.*?(?:(?<!\sv)[.!?](?=\s|\Z)|(?=\n[^\w\n]*\n)|\Z)", re.DOTALL)
_LINES = re.compile(r"[^\n]+?(?:[.!?](?=\s|$)|(?=\n)|$)")
_WORDS = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
#: Notices with the greatest reductions that the wording may confirm: those of one family differ by a few letters.
WINNERS = 8
#: Words in a phrase; words that may stand between two phrases of a text; share of a text's phrases that must be there.
PHRASE = 6
GAP = 40
LEAST = 0.7


def _versioned(name: str, version: str) -> str:
    """Pattern of a license name with its version after it, in the same clause, or before it."""
    number = re.escape(version.removesuffix(".0")) + (r"(?:\.0)?" if version.endswith(".0") else "") + "(?= )"
    between = r"(?: (?!version |v |public |gpl|lgpl|agpl|apache |mit |bsd )\S+){0,14}?"
    return (rf"(?:{name})(?: license)? {number}|(?:{name}){between} (?:version|v) {number}|"
            rf" (?:version|v) {number}(?: or(?: any)? later(?: version)?)? of the(?: gnu| apache(?= software))?(?:{name})")


def _creative_commons(parts: tuple[str, str], version: str) -> str:
    words = {"NC": "(?:nc|non ?commercial)", "SA": "(?:sa|share ?alike)", "ND": r"(?:nd|no ?deriv\w*(?: works)?)"}
    more = "".join(f" {words[p]}" for p in parts if p)
    return (rf" (?:cc|creative commons)(?: license)? (?:by|attribution){more}(?: international| generic| unported)?"
            rf"(?: public)?(?: license)?(?: version| v)? {re.escape(version)}(?= )")


_GPL = r"(?<! lesser)(?<! library)(?<! affero) general public license(?: gpl)?| gplv?(?= )"
_LGPL = r" (?:lesser|library) general public license(?: lgpl)?| lgplv?(?= )"
_MPL = r" mozilla public license(?: mpl)?| mplv?(?= )"
_GFDL = r" free documentation license| gfdl(?= )"
#: Names of the licenses as whole phrases, in lower case with a blank before every word.
NAMES = {
    "AGPL-3.0": _versioned(r" affero general public license(?: agpl)?| agplv?(?= )", "3.0"),
    "Apache-2.0": _versioned(r" apache(?: software)?(?: license)?(?= )", "2.0"),
    "BSD-2-Clause": r" bsd (?:2|two) clause(?= )| (?:2|two) clause bsd(?= )| (?:simplified|freebsd) (?:bsd )?license(?= )",
    "BSD-3-Clause": r" bsd (?:3|three) clause(?= )| (?:3|three) clause bsd(?= )| (?:new|modified|revised) bsd license(?= )",
    "BSD-4-Clause": r" bsd (?:4|four) clause(?= )| (?:4|four) clause bsd(?= )| original bsd license(?= )",
    "CC0-1.0": r" cc 0(?= )| (?:cc|creative commons) ?zero(?= )",
    "GFDL-1.2": _versioned(_GFDL, "1.2"),
    "GFDL-1.3": _versioned(_GFDL, "1.3"),
    "GPL-1.0": _versioned(_GPL, "1.0"),
    "GPL-2.0": _versioned(_GPL, "2.0"),
    "GPL-3.0": _versioned(_GPL, "3.0"),
    "ISC": r" isc license(?= )| under (?:the )?isc(?= )| identifier isc(?= )|^ license isc $",
    "LGPL-2.0": _versioned(_LGPL, "2.0"),
    "LGPL-2.1": _versioned(_LGPL, "2.1"),
    "LGPL-3.0": _versioned(_LGPL, "3.0"),
    "MIT": r" (?:mit|expat) license(?= )| under (?:the )?mit(?= )| identifier mit(?= )|^ license mit $",
    "MPL-1.1": _versioned(_MPL, "1.1"),
    "MPL-2.0": _versioned(_MPL, "2.0"),
} | {f"CC-{kind}-{v}": _creative_commons(parts, v) for kind, parts in _CC.items() for v in _CC_VERSIONS}

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so"""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization. """
_ENDORSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. """
_BSD_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE,
EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""
_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by the Free
Software Foundation, either version {1} of the License, or (at your option) any later version. This program is distributed
in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have received a copy of the GNU {0} along
with this program."""


@cache
def known_texts() -> list[tuple[str, str]]:
    """(SPDX name, text) of full license texts and of the headers that they ask for."""
    gpl = "General Public License"
    found = [
        ("MIT", f"{_MIT}, subject to the following conditions: The above copyright notice and this permission notice "
                f"shall be included in all copies or substantial portions of the Software. {_AS_IS}"),
        ("MIT-0", f"{_MIT}. {_AS_IS}"),
        ("BSD-2-Clause", _BSD + _BSD_AS_IS),
        ("BSD-3-Clause", f"{_BSD}3. {_ENDORSE}{_BSD_AS_IS}"),
        ("BSD-4-Clause", f"{_BSD}{_ADVERTISING}4. {_ENDORSE}{_BSD_AS_IS}"),
        ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies. "
                f"{_ISC_AS_IS}"),
        ("0BSD", f"{_ISC}. {_ISC_AS_IS}"),
        ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License."""),
        ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
        *((name, _GNU.format(title, version)) for name, title, version in (
            ("GPL-2.0", gpl, "2"), ("GPL-3.0", gpl, "3"), ("LGPL-2.0", f"Library {gpl}", "2"),
            ("LGPL-2.1", f"Lesser {gpl}", "2.1"), ("LGPL-3.0", f"Lesser {gpl}", "3"), ("AGPL-3.0", f"Affero {gpl}", "3"))),
    ]
    for path in sorted((files("creditlens.llm") / "license_texts").iterdir(), key=lambda p: p.name):
        found.append((path.name.removesuffix(".txt"), path.read_text(encoding="utf-8")))
    return found


def _words(text: str) -> list[str]:
    return [w.lower().replace("licence", "license") for w in _WORDS.findall(text)]


def _phrases(words: list[str]) -> list[tuple[str, ...]]:
    return list(zip(*(words[k:] for k in range(PHRASE)), strict=False))


def _primed(text: str) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=19, dict_data=zstandard.ZstdCompressionDict(
        text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))


def _short_forms(name: str) -> str:
    """Other ways to write an SPDX name: as its identifier, and with the version after a v."""
    kind, _, version = name.lower().rpartition("-")
    short = version.removesuffix(".0")
    abbreviated = f"{kind} v{short} or later {kind}v{short} under {kind}v{short}" if kind else ""
    forms = f"spdx license identifier {name} or later license {name} {abbreviated} under {name}"
    return f" {' '.join(_words(forms))} "


class Notices:
    """Notices and texts ready to be compared with blocks."""

    def __init__(self, notices: Mapping[str, str], texts: list[tuple[str, str]]):
        self.words = {name: _words(text) for name, text in notices.items()}
        # A notice without a known name has to be there word for word.
        self.names = [(name, re.compile(NAMES.get(name) or re.escape(f" {' '.join(words)} ")))
                      for name, words in self.words.items()]
        self.plain = zstandard.ZstdCompressor(level=19)
        self.primed = {name: _primed(text) for name, text in notices.items()}
        self.ranked = {name: _primed(f"{_short_forms(name)} {' '.join(words)} ") for name, words in self.words.items()}
        self.patterns = dict(self.names)
        self.texts = [(name, text, _words(text)) for name, text in texts]
        self.holders: dict[tuple, list[int]] = {}
        self.sizes, self.named, self.openings = [], [], {}
        for k, (_, _, words) in enumerate(self.texts):
            phrases = dict.fromkeys(_phrases(words))
            self.sizes.append(len(phrases))
            self.named.append(bool(self.licenses(words)))
            self.openings.setdefault(next(iter(phrases)), set()).add(k)
            for phrase in phrases:
                self.holders.setdefault(phrase, []).append(k)

    def licenses(self, words: list[str]) -> list[str]:
        """Licenses that the words name, in order."""
        line = f" {' '.join(words)} "
        found = ((pattern.search(line), name) for name, pattern in self.names)
        return [name for _, name in sorted((match.start(), name) for match, name in found if match)]

    def winners(self, line: str) -> list[str]:
        """Notices that reduce the line's compressed size most, the best first.

        A word before the line, which every notice has too, lets lines of a single name get smaller.
        """
        data = f" under{line}".encode("utf-8", "replace")
        plain = len(self.plain.compress(data))
        saved = sorted((len(primed.compress(data)) - plain, name) for name, primed in self.ranked.items())
        return [name for size, name in saved[:WINNERS] if size < 0]

    @lru_cache(maxsize=10_000)
    def confirmed(self, block: str) -> list[str]:
        """Licenses whose notices win and are confirmed, in the order of their names in the block.

        A confirmed name is taken out before the rest is ranked again, so a block
        may give several licenses.
        """
        words = _words(block)
        line, found = f" {' '.join(words)} ", set()
        while match := next(((name, m) for name in self.winners(line) if (m := self.patterns[name].search(line))), None):
            found.add(match[0])
            line = f"{line[:match[1].start()]} {line[match[1].end():].lstrip()}"
        return [name for name in self.licenses(words) if name in found]

    def saved(self, block: str, primed: zstandard.ZstdCompressor) -> float:
        """Share of the block's compressed size that a notice saves."""
        data = block.lower().encode("utf-8", "replace")
        return 1 - len(primed.compress(data)) / len(self.plain.compress(data))

    def nearest(self, block: str) -> tuple[None, float, list[str]]:
        """How the block compares with the notice that saves most, for a block that names no license."""
        saved, name = max((self.saved(block, primed), name) for name, primed in self.primed.items())
        return (None, saved, _differences(self.words[name], _words(block))) if saved > 0 else (None, 0.0, [])

    def opens(self, before: tuple, phrase: tuple) -> bool:
        """Whether a text begins with the phrase here, not merely quoted within another text."""
        opened = self.openings.get(phrase)
        return bool(opened) and not (set(self.holders[phrase]) - opened).intersection(self.holders.get(before, ()))

    def full_texts(self, text: str) -> Iterator[tuple[int, int, str, float, list[str]]]:
        """(start, end, license, saved, differences) of each license text or header."""
        places = list(_WORDS.finditer(text))
        words = [m[0].lower().replace("licence", "license") for m in places]
        runs: list[list[int]] = []
        phrases = _phrases(words)
        for k, phrase in enumerate(phrases):
            if phrase in self.holders:
                if not runs or k - runs[-1][-1] > GAP or self.opens(phrases[k - 1], phrase):
                    runs.append([])
                runs[-1].append(k)
        for run in runs:
            shared = Counter(k for phrase in {phrases[at] for at in run} for k in self.holders[phrase])
            size = len(set(phrases[run[0]:run[-1] + 1]))
            likely = [k for k, n in shared.items() if n >= LEAST * self.sizes[k]]
            if not likely:
                continue
            passage = text[places[run[0]].start():places[run[-1] + PHRASE - 1].end()]
            best = max(likely, key=lambda k: (round(self.saved(passage, _primed(self.texts[k][1])), 2),
                                              shared[k] / (self.sizes[k] + size - shared[k]), -k))
            name, known, own = self.texts[best]
            inside = words[run[0]:run[-1] + PHRASE]
            if self.named[best]:  # such a text says itself which license and version it is
                name = next(iter(self.licenses(inside)), None)
            if name:
                start, end = places[run[0]].start(), places[run[-1] + PHRASE - 1].end()
                yield start, end, name, self.saved(text[start:end], _primed(known)), _differences(own, inside)

    def sentences(self, text: str, hint: re.Pattern) -> Iterator[tuple[int, str, str | None]]:
        """(start, block, license) of each sentence that names a license, and of other lines with a hint."""
        for match in _SENTENCES.finditer(text):
            named = self.confirmed(match[0]) if _SIGN.search(match[0]) or hint.search(match[0].lower()) else []
            lines = [(match.start() + m.start(), m[0]) for m in _LINES.finditer(match[0])]
            for name in named:
                whole = [line for line in lines if name in self.licenses(_words(line[1]))]
                yield *(whole or [(match.start(), match[0])])[0], name
            if not named:
                yield from ((*line, None) for line in lines if hint.search(line[1].lower()))


_SIGN = re.compile(_SIGNS, re.IGNORECASE)


def _differences(own: list[str], words: list[str]) -> list[str]:
    """Words of the notice that are missing, after "-", and added words, after "+"."""
    changes = difflib.SequenceMatcher(None, own, words, autojunk=False).get_opcodes()
    return [part for tag, a, b, c, d in changes if tag != "equal"
            for part in ("-" * (a < b) + " ".join(own[a:b]), "+" * (c < d) + " ".join(words[c:d])) if part]


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES, id_col: str = "doc_id",
                  text_col: str = "text", hints: tuple[str, ...] = HINTS) -> DataFrame:
    """One row per license text or header, and per license that a sentence elsewhere names.

    Columns: the document's id, ``position`` (first character), ``block`` (the
    text, or the sentence or line of it), ``license``, ``saved`` (share of the
    compressed size that the known notice saves) and ``differences`` (words of
    the notice that are missing, after "-", and added words, after "+").  Lines
    with a hint that name no known license and version have a null license.
    Null texts give no row; repeated documents are reported once per row.
    """
    ship_package(docs.sparkSession)
    hint = re.compile("|".join(map(re.escape, hints)))
    texts = known_texts()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = Notices(notices, texts), {}

        def compared(block: str, name: str | None) -> tuple:
            if (block, name) not in seen:
                if len(seen) >= 10_000:
                    seen.clear()
                seen[block, name] = known.nearest(block) if name is None else (
                    name, max(0.0, known.saved(block, known.primed[name])),
                    _differences(known.words[name], _words(block)))
            return seen[block, name]

        for batch in batches:
            rows = []
            for doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                at = 0
                for start, end, *found in [*known.full_texts(text), (len(text), len(text))]:
                    rows.extend((doc, at + place, block, *compared(block, name))
                                for place, block, name in known.sentences(text[at:start], hint))
                    if found:
                        rows.append((doc, start, text[start:end], *found))
                    at = end
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)],
                [id_col, "position", "block", "license", "saved", "differences"])

    some = F.col(text_col).rlike(f"(?i){_SIGNS}")
    for part in hints:
        some |= F.lower(text_col).contains(part)
    return docs.select(F.col(id_col).cast("long"), text_col).where(some).mapInArrow(
        scan, f"`{id_col}` long, position long, block string, license string, saved double, differences array<string>")

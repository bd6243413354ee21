"""Find licence notices by how well known wordings compress the text around them.

zstandard can take a text as a dictionary. A passage that repeats a licence's wording then
shrinks far more with that licence as dictionary than without. The licences that save
bytes are compared with the passage word by word, the largest savings first. Short notices,
such as "licensed under CC BY-NC 4.0", go the same way: where one may start, a template is made
of its opening and each name whose words follow, ranked by the bytes it saves, and compared.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts of words of which every notice below contains one; passages around them are compared.
MARKS = ("licen", "permission", "copyright", "warrant", "released", "distributed", "published", "available")
#: Share of a template's words that may differ.
DIFFERENT_PCT = 10
#: More words than any short notice has.
SHORT_WORDS = 24

_WORD = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class Template:
    """``key`` names the words without which a passage is not this licence."""

    license_id: str
    key: str
    text: str


TEMPLATES = (
    Template("MIT", "mit", "Released under the MIT License."),
    Template("MIT", "permission free of charge sell", "Permission is hereby granted, free of charge, to any person "
             "obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the "
             "Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
             "distribute, sublicense, and/or sell copies of the Software"),
    Template("Apache-2.0", "apache 2 0", "Licensed under the Apache License, Version 2.0."),
    Template("GPL-3.0", "general public 3", "This work is licensed under the GNU General Public License, version 3."),
    Template("GPL-2.0", "general public 2", "This work is licensed under the GNU General Public License, version 2."),
    Template("LGPL-3.0", "lesser general public 3", "This work is licensed under the GNU Lesser General Public License, version 3."),
    Template("MPL-2.0", "mozilla 2 0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    Template("BSD-3-Clause", "redistributions neither endorse", "Redistributions of source code must retain the above copyright "
             "notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the "
             "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
             "materials provided with the distribution. Neither the name of the copyright holder nor the names of its "
             "contributors may be used to endorse or promote products derived from this software without specific prior "
             "written permission."),
    Template("CC-BY-4.0", "commons attribution 4 0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
)


#: Names of licences in short notices.
NAMES = {
    "MIT": ("MIT", "MIT License", "MIT Licence"),
    "Apache-2.0": ("Apache 2.0", "Apache 2.0 License", "Apache License 2.0", "Apache License, Version 2.0", "Apache License v2.0",
                   "Apache Software License 2.0", "Apache Software License, Version 2.0"),
    "MPL-2.0": ("MPL 2.0", "Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0",
                "Mozilla Public License v2.0"),
    "BSD-2-Clause": ("BSD 2-Clause", "BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause", "BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "ISC": ("ISC", "ISC License"),
    "EPL-2.0": ("EPL 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0"),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons CC0 1.0 Universal"),
}
GNU = (("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3"),
       ("AGPL", "Affero General", "3"))
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CREATIVE_COMMONS_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
#: Openings of short notices, and words that may stand between them and the name.
OPENINGS = (*(f"{verb} under" for verb in ("licensed", "licenced", "license", "licence", "released", "distributed", "published", "available")),
            "license identifier", "licence identifier", "license", "licence")
FILLERS = frozenset("a an and conditions of terms the".split())


def short_names() -> dict[str, tuple[str, str]]:
    """The licence of every name in lower-case words, and the name as it is written."""
    names = [(name, license_id) for license_id, own in NAMES.items() for name in own]
    for short, kind, version in GNU:
        license_id = f"{short}-{version if '.' in version else version + '.0'}"
        names += [(f"{name}{form}{number}", license_id) for number in (version, license_id.split("-")[1])
                  for name in (short, f"GNU {short}", f"{kind} Public License", f"GNU {kind} Public License")
                  for form in (" ", " v", " v. ", " version ")]
        names += [(f"{gnu}{short}v{version}", license_id) for gnu in ("", "GNU ")]
    for short, long in CREATIVE_COMMONS.items():
        names += [(f"{name} {version}{end}", f"CC-{short}-{version}") for version, scope in CREATIVE_COMMONS_VERSIONS.items()
                  for name in (f"CC {short}", f"Creative Commons {short}", f"Creative Commons {long}")
                  for end in ("", " License", f" {scope}", f" {scope} License")]
    return {" ".join(_WORD.findall(name.lower())): (license_id, name) for name, license_id in names}


@dataclass
class Notice:
    license_id: str
    start: int
    end: int
    saved_bytes: int
    differences: list[str]


class Scanner:
    """Compares passages with templates."""

    def __init__(self, templates: tuple[Template, ...] = TEMPLATES):
        self.templates = templates
        self.words = [_WORD.findall(t.text.lower()) for t in templates]
        self.keys = [set(t.key.split()) for t in templates]
        self.longest = max(map(len, self.words), default=0)
        self.plain = zstandard.ZstdCompressor(level=3)
        self.primed = [self._primed(w) for w in self.words]
        self.names = short_names()
        self.names_from: dict[str, list[list[str]]] = {}
        for name in self.names:
            self.names_from.setdefault(name.split()[0], []).append(name.split())

    @staticmethod
    def _primed(words: list[str]) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
            " ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))

    def _compare(self, template: int, words: list[str], mark: int) -> tuple[int, int, list[str]] | None:
        """The passage of ``words`` around ``mark`` that has the template's wording."""
        own = self.words[template]
        match = difflib.SequenceMatcher(None, own, words, autojunk=False)
        anchor = max(match.get_matching_blocks(), key=lambda m: m.size)
        begin = max(0, anchor.b - anchor.a)
        passage = words[begin:begin + len(own)]
        changes = [op for op in difflib.SequenceMatcher(None, own, passage, autojunk=False).get_opcodes() if op[0] != "equal"]
        different = sum(max(b - a, d - c) for _, a, b, c, d in changes)
        inside = begin <= mark < begin + len(passage)
        if not inside or 100 * different > DIFFERENT_PCT * len(own) or not self.keys[template] <= set(passage):
            return None
        return begin, begin + len(passage), [f"{' '.join(own[a:b])} -> {' '.join(passage[c:d])}" for _, a, b, c, d in changes]

    def _short(self, words: list[str], written: list[str]) -> tuple[int, str, int, list[str]] | None:
        """Bytes saved, licence, length and added words of the short notice that ``words`` begin with.
        ``written`` are the same words in their own case."""
        openings = [o.split() for o in OPENINGS if words[:o.count(" ") + 1] == o.split()]
        if not openings:
            return None
        present = set(words)
        named = [n for w in sorted(present) for n in self.names_from.get(w, ()) if present.issuperset(n)]
        if not named:
            return None
        block = " ".join(words).encode()
        size = len(self.plain.compress(block))
        saved = [(size - len(self._primed(o + n).compress(block)), o, n) for o in openings for n in named]
        for less, opening, name in sorted((s for s in saved if s[0] > 0), key=lambda s: (-s[0], -len(s[2]), s[1:])):
            begin = len(opening)
            while begin < len(words) and words[begin] in FILLERS:
                begin += 1
            end = begin + len(name)
            license_id, usual = self.names[" ".join(name)]
            # A name of one word is also a word of some language ("mit"), unless written as the name.
            if words[begin:end] == name and (len(name) > 1 or written[begin] == usual):
                added = " ".join(words[len(opening):begin])
                return less, license_id, end, [f" -> {added}"] if added else []
        return None

    def scan(self, text: str) -> list[Notice]:
        """All notices of a text, in order; places count words."""
        written = _WORD.findall(text)
        words = [w.lower() for w in written]
        found, done = [], 0
        for mark in [i for i, w in enumerate(words) if any(m in w for m in MARKS)]:
            if mark < done:
                continue
            low = max(done, mark - self.longest)
            near = words[low:mark + self.longest]
            present = set(near)
            possible = [k for k, key in enumerate(self.keys) if key <= present]
            hits = []
            if possible:
                block = " ".join(near).encode()
                size = len(self.plain.compress(block))
                saved = {k: size - len(self.primed[k].compress(block)) for k in possible}
                for k in sorted((k for k, n in saved.items() if n > 0), key=lambda k: (-saved[k], k)):
                    if hit := self._compare(k, near, mark - low):
                        hits.append((len(hit[2]), -saved[k], self.templates[k].license_id, low + hit[0], low + hit[1], hit[2]))
                        if not hit[2]:
                            break  # the very wording
            if not (hits and not hits[-1][-1]):
                if short := self._short(words[mark:mark + SHORT_WORDS], written[mark:mark + SHORT_WORDS]):
                    hits.append((0, -short[0], short[1], mark, mark + short[2], short[3]))
            if hits:
                _, less, license_id, begin, end, differences = min(hits)
                found.append(Notice(license_id, begin, end, -less, differences))
                done = end
        return found


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per licence notice: ``doc_id``, ``license_id``, its first word and the one after
    its last, ``saved_bytes`` and the ``differences`` from the known wording.

    Texts that are null, empty or without a notice have no rows; repeated rows each have theirs;
    no texts give none. A text of megabytes is held as its list of words.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates)
        for batch in batches:
            rows = [(i, n) for i, text in enumerate(batch.column(1)) for n in scanner.scan(text.as_py())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([i for i, _ in rows], pa.int64())),
                 pa.array([n.license_id for _, n in rows], pa.string()), pa.array([n.start for _, n in rows], pa.int64()),
                 pa.array([n.end for _, n in rows], pa.int64()), pa.array([n.saved_bytes for _, n in rows], pa.int64()),
                 pa.array([n.differences for _, n in rows], pa.list_(pa.string()))],
                ["doc_id", "license_id", "start_word", "end_word", "saved_bytes", "differences"])

    kind = docs.schema[id_col].dataType.simpleString()
    marked = reduce(lambda a, b: a | b, [F.lower(text_col).contains(m) for m in MARKS])
    return (docs.filter(marked).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(scan, f"doc_id {kind}, license_id string, start_word long, end_word long, saved_bytes long, differences array<string>"))

"""License scan: templates with optional and replaceable regions, compiled to word automata.

A template is lower-case wording. ``[[...]]`` may be left out and ``{{m-n}}``
stands for m to n words of any kind; all other words must stand in the text
exactly, one after another. ``||`` parts the wordings that share a label. Each
wording starts with two fixed words: texts are searched for those by hash, and
the automaton runs from there.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baldosa.llm import license_texts
from baldosa.llm.map_texts import map_texts
from baldosa.llm.text_bytes import RangeHasher, find_words, hash_phrase, letters_and_digits, text_slices
from baldosa.sources.tables import read_table

# Curly quotation marks count as letters of the word they touch.
_CURLY_QUOTES = "‘’“”".encode()

# Short phrases that name a license by themselves.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

_BSD_CONDITIONS = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
    "conditions are met [[1]] [[a]] redistributions of source code must retain the above copyright notice this list of conditions "
    "and the following disclaimer [[2]] [[b]] redistributions in binary form must reproduce the above copyright notice this list of "
    "conditions and the following disclaimer in the documentation and or other materials provided with the distribution "
)
_BSD_ADVERTISING = (
    "[[3]] [[c]] all advertising materials mentioning features or use of this software must display the following acknowledgement "
    "this product includes software developed by {{1-25}} "
)
_BSD_ENDORSEMENT = (
    "[[3]] [[4]] [[c]] [[d]] neither the name of {{1-15}} nor the names of {{1-10}} may be used to endorse or promote products "
    "derived from this software without specific prior written permission "
)
_BSD_DISCLAIMER = (
    "this software is provided by {{1-15}} as is and any express or implied warranties including but not limited to the implied "
    "warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {{1-15}} be liable for any "
    "direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute "
    "goods or services loss of use data or profits or business interruption however caused and on any theory of liability whether in "
    "contract strict liability or tort including negligence or otherwise arising in any way out of the use of this software even if "
    "advised of the possibility of such damage"
)


def _gnu_notices(name: str, version: str) -> str:
    """The ways to place a work under a GNU license, up to the full notice at the head of a source file."""
    terms = (
        f"gnu {name} public license [[as published by the free software foundation]] [[either]] version {version} "
        "[[of the license]] [[or at your option any later version]] [[or later]]"
    )
    notice = (
        f"free software you can redistribute it and or modify it under the terms of the {terms} "
        "[[{{1-10}} distributed in the hope that it will be useful but without any warranty without even the implied warranty of "
        f"merchantability or fitness for a particular purpose see the gnu {name} public license for more details]] "
        f"[[you should have received a copy of the gnu {name} public license along with {{{{1-10}}}} if not see {{{{1-1}}}} "
        "www gnu org licenses]]"
    )
    short = [f"{verb} under the {terms}" for verb in ("licensed", "released", "distributed")]
    return " || ".join([*short, f"terms of the {terms}", notice])


# Full wordings of common licenses, and the notices that place a work under one.
TEMPLATES = {
    "apache-2.0": f"{license_texts.APACHE_2_0} || licensed under the apache license [[version]] 2 0 [[the license]] "
    "[[you may not use this file except in compliance with the license you may obtain a copy of the license at {{1-1}} www apache "
    "org licenses license 2 0 unless required by applicable law or agreed to in writing software distributed under the license is "
    "distributed on an as is basis without warranties or conditions of any kind either express or implied see the license for the "
    "specific language governing permissions and limitations under the license]]",
    "bsd-2-clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "bsd-3-clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "bsd-4-clause": _BSD_CONDITIONS + _BSD_ADVERTISING + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "cc-by-4.0": "licensed under [[a]] [[the]] creative commons attribution 4 0 [[international]] [[public]] [[license]] "
    "[[to view a copy of this license visit {{1-1}} creativecommons org licenses by 4 0 "
    "[[or send a letter to creative commons po box 1866 mountain view ca 94042 usa]]]] || licensed under cc by 4 0",
    "gpl-2.0": f"{license_texts.GPL_2_0} || {_gnu_notices('general', '2')}",
    "gpl-3.0": f"{license_texts.GPL_3_0} || {_gnu_notices('general', '3')}",
    "isc": "permission to use copy modify and [[or]] distribute this software [[and its documentation]] for any purpose "
    "with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies "
    "the software is provided as is and {{1-10}} all warranties with regard to this software including all implied warranties of "
    "merchantability and fitness in no event shall {{1-10}} be liable for any special direct indirect or consequential damages or "
    "any damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious "
    "action arising out of or in connection with the use or performance of this software",
    "lgpl-2.1": f"{license_texts.LGPL_2_1} || {_gnu_notices('lesser general', '2 1')}",
    "lgpl-3.0": f"{license_texts.LGPL_3_0} || {_gnu_notices('lesser general', '3')}",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of {{1-6}} and associated "
    "documentation files [[the software]] to deal in {{1-6}} without restriction including without limitation the rights to use copy "
    "modify merge publish distribute sublicense and or sell copies of {{1-6}} and to permit persons to whom {{1-6}} furnished to do "
    "so subject to the following conditions the above copyright notice and this permission notice [[including the next paragraph]] "
    "shall be included in all copies or substantial portions of {{1-6}} {{1-6}} provided as is without warranty of any kind express "
    "or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement "
    "in no event shall {{1-15}} be liable for any claim damages or other liability whether in an action of contract tort or otherwise "
    "arising from out of or in connection with {{1-6}} or the use or other dealings in {{1-6}}",
    "mit-notice": "released under the [[terms of the]] mit license || licensed under the [[terms of the]] mit license",
    "mpl-2.0": f"{license_texts.MPL_2_0} || subject to the terms of the mozilla public license v 2 0 "
    "[[if a copy of the mpl was not distributed with this file you can obtain one at {{1-1}} mozilla org mpl 2 0]]",
}


class Automaton(NamedTuple):
    """From each state: the word to read (None for any) and the states reached without reading. The last state accepts.

    ``exact`` wordings don't match words that differ by curly quotes around them.
    """

    label: str
    words: list[bytes | None]
    skips: list[frozenset[int]]
    exact: bool = False


def compile_template(label: str, template: str) -> Automaton:
    """The automaton of one wording; ValueError if it doesn't start with two fixed words."""
    words, jumps, opened = [], {}, []
    for token in re.findall(r"\[\[|\]\]|\{\{\d+-\d+\}\}|[^\s\[\]{}]+", template):
        if token == "[[":
            opened.append(len(words))
        elif token == "]]":
            jumps.setdefault(opened.pop(), set()).add(len(words))
        elif token.startswith("{{"):
            least, most = map(int, token[2:-2].split("-"))
            for i in range(most):
                if i >= least:
                    jumps.setdefault(len(words), set()).add(len(words) + 1)
                words.append(None)
        else:
            words.append(token.encode())
    if opened or len(words) < 2 or None in words[:2] or {0, 1} & set(jumps):
        raise ValueError(f"template {label!r} must close its regions and start with two fixed words")
    skips: list[frozenset[int]] = [frozenset()] * (len(words) + 1)
    for state in range(len(words), -1, -1):
        reached = set(jumps.get(state, ()))
        skips[state] = frozenset(reached.union(*(skips[s] for s in reached), {state}))
    return Automaton(label, words, skips)


def run_automaton(automaton: Automaton, text: bytes, starts: np.ndarray, ends: np.ndarray, at: int, stop: int) -> int:
    """The end of the longest accepted wording that starts at word ``at``; ``at`` itself if there is none."""
    states, longest, final = automaton.skips[0], at, len(automaton.words)
    while states:
        if final in states:
            longest = at
        if at == stop:
            break
        word = text[starts[at] : ends[at]]
        word = word if automaton.exact else word.strip(_CURLY_QUOTES)
        passed = [s + 1 for s in states if s < final and automaton.words[s] in (None, word)]
        states = frozenset().union(*(automaton.skips[s] for s in passed))
        at += 1
    return longest


class _Scanner:
    def __init__(self, phrases: dict[str, str], templates: dict[str, str]) -> None:
        self.phrases = set(phrases)
        self.automata = [
            compile_template(label, wording)._replace(exact=exact)
            for exact, wordings in ((True, phrases), (False, templates))
            for label, template in wordings.items()
            for wording in template.split("||")
        ]

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        hasher, starters = RangeHasher(), {}
        for automaton in self.automata:
            pair = np.array(hash_phrase([w.decode() for w in automaton.words[:2]], hasher), np.uint64)
            key = int(hasher.sums(pair, np.array([0]), np.array([2]))[0])
            starters.setdefault(key, []).append(automaton)
        first_words = np.array(sorted({hash_phrase([a.words[0].decode()], hasher)[0] for a in self.automata}), np.uint64)
        rows = len(column)
        counts = np.zeros(rows, np.int64)
        places: list[tuple[int, str, int, int]] = []
        for part in text_slices(column, lower=True):
            words = find_words(letters_and_digits(part.data), part.offsets)
            counts[part.start : part.stop] = np.diff(words.first)
            if len(words.starts) < 2:
                continue
            hashes = hasher(part.data, words.starts, words.ends)
            at = np.flatnonzero(np.isin(hashes[:-1], first_words))
            keys = hasher.sums(hashes, at, at + 2).tolist()
            text = None
            for place, key in zip(at.tolist(), keys):
                if key in starters:
                    text = text or part.data.tobytes()
                    row = int(np.searchsorted(words.first, place, "right")) - 1
                    low, stop = int(words.first[row]), int(words.first[row + 1])
                    for automaton in starters[key]:
                        end = run_automaton(automaton, text, words.starts, words.ends, place, stop)
                        if end > place:
                            places.append((part.start + row, automaton.label, place - low, end - low))
        found = [[] for _ in range(rows)]
        for row, *place in places:
            found[row].append(place)
        base = [[p for p in ps if p[0] in self.phrases] for ps in found]
        names = lambda ps: ",".join(sorted({p[0] for p in ps}))
        return [
            pa.array(counts),
            pa.array([len(b) for b in base], pa.int64()),
            pa.array([min((p[1] for p in b), default=None) for b in base], pa.int64()),
            pa.array([max((p[1] for p in b), default=None) for b in base], pa.int64()),
            pa.array([names(b) for b in base], pa.string()),
            pa.array([names(f) for f in found], pa.string()),
            pa.array([_covered(f) / max(1, int(n)) for f, n in zip(found, counts)], pa.float64()),
        ]


def _covered(places: list) -> int:
    """Words inside any of the places."""
    total = reach = 0
    for _, start, end in sorted(places, key=lambda p: p[1]):
        total += max(0, end - max(start, reach))
        reach = max(reach, end)
    return total


def scan_licenses(
    docs: DataFrame, keep: list[str], name: str = "license", phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES
) -> DataFrame:
    """The columns ``keep`` and a struct ``name`` with the licenses of each text.

    n_words; n_base, first_word and last_word: number, smallest and largest
    start of the phrases' places; base_labels and labels: distinct names of
    the phrases, and of phrases and templates, sorted and comma-joined; score:
    the share of the text's words that stand in accepted wordings. Null and
    empty texts have no words, no places and score 0.
    """
    fields = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return map_texts(docs, _Scanner(phrases, templates), fields, keep, name)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read_table(spark, tables, "documents"), ["doc_id"]).select("doc_id", F.col("license.*"))

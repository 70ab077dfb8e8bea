"""Licence detection: phrases, and whole licence texts matched against templates with markup.

A template is the licence's wording in lower-case words.  ``[ ... ]`` marks words that may be left
out, and ``<name:n>`` stands for any 0 to n words, such as a copyright holder.  All other words are
mandatory and must stand exactly, up to the licence's last clause, so an added restriction is no match.
The terms of long licences stand in ``license_texts``.  Each template is compiled into an automaton over words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import ALPHANUMERIC, slices, words_of

#: Phrases that name a licence, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_MIT = (
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"
    " [the software] to deal in the software without restriction including without limitation the rights to use copy modify merge"
    " publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so"
    " subject to the following conditions the above copyright notice and this permission notice [including the next paragraph] shall be"
    " included in all copies or substantial portions of the software",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of"
    " merchantability fitness for a particular purpose and noninfringement in no event shall <holders:10> be liable for any claim damages"
    " or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the"
    " use or other dealings in the software",
)
_ISC = (
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "the software is provided as is and <holders:10> disclaims all warranties with regard to this software including all implied warranties"
    " of merchantability and fitness in no event shall <holders:10> be liable for any special direct indirect or consequential damages or any"
    " damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious action"
    " arising out of or in connection with the use or performance of this software",
)
_BSD = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are"
    " met [1] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer [2]"
    " redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the"
    " documentation and or other materials provided with the distribution",
    "neither the name of <holder:12> nor the names of its contributors may be used to endorse or promote products derived from this software"
    " without specific prior written permission",
    "this software is provided by <holders:12> as is and any express or implied warranties including but not limited to the implied warranties"
    " of merchantability and fitness for a particular purpose are disclaimed in no event shall <holders:12> be liable for any direct indirect"
    " incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of"
    " use data or profits or business interruption however caused and on any theory of liability whether in contract strict liability or tort"
    " including negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of such damage",
)

#: Whole short licences, and notices that name a licence, by label.  A text may match several.
TEMPLATES = {
    "mit-grant": " ".join(_MIT),
    "json-grant": f"{_MIT[0]} the software shall be used for good not evil {_MIT[1]}",
    "isc-grant": f"{_ISC[0]} provided that the above copyright notice and this permission notice appear in all copies {_ISC[1]}",
    "0bsd-grant": " ".join(_ISC),
    "bsd-2-clause": f"{_BSD[0]} {_BSD[2]}",
    "bsd-3-clause": f"{_BSD[0]} [3] {_BSD[1]} {_BSD[2]}",
    "bsd-4-clause": f"{_BSD[0]} [3] all advertising materials mentioning features or use of this software must display the following"
    f" acknowledgement this product includes software developed by <holder:20> [4] {_BSD[1]} {_BSD[2]}",
    "zlib-grant": "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any"
    " damages arising from the use of this software permission is granted to anyone to use this software for any purpose including commercial"
    " applications and to alter it and redistribute it freely subject to the following restrictions [1] the origin of this software must not be"
    " misrepresented you must not claim that you wrote the original software if you use this software in a product an acknowledgment in the"
    " product documentation would be appreciated but is not required [2] altered source versions must be plainly marked as such and must not be"
    " misrepresented as being the original software [3] this notice may not be removed or altered from any source distribution",
    "apache-2.0-notice": "licensed under the apache license version 2 0 [the license] [you may not use this file except in"
    " compliance with the license]",
    "mpl-2.0-notice": "subject to the terms of the mozilla public license v 2 0",
    **{
        f"{label}-{version}-notice": f"under [the terms of] the gnu {name} license [as published by the free software foundation] [either]"
        f" version {version.removesuffix('.0').replace('.', ' ')}"
        for label, name, versions in (
            ("gpl", "general public", ("2.0", "3.0")),
            ("lgpl", "lesser general public", ("2.1", "3.0")),
            ("agpl", "affero general public", ("3.0",)),
        )
        for version in versions
    },
    "gpl-spdx": "spdx license identifier gpl <version:3>",
    "apache-spdx": "spdx license identifier apache 2 0",
    "mit-spdx": "spdx license identifier mit",
    "mit-notice": "[released] [licensed] under the [terms of the] mit license",
    "cc-by-4.0-notice": "[licensed] under [a] [the] [creative commons] [attribution] cc by 4 0",
    "cc-by-nc-4.0-notice": "[licensed] under [a] [the] [creative commons] cc by nc 4 0",
    "cc-by-sa-notice": "[licensed] under [a] [the] [creative commons] cc by sa <version:2>",
    "all-rights-reserved": "[copyright [c] <holder:8>] all rights reserved",
}


def long_texts() -> dict[str, str]:
    """Terms of the long licences, from their first to their last clause, as templates by label."""
    folder = resources.files("tillroll.llm") / "license_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    return {f"{name}-text": b" ".join(words_of(pa.array([t]), ALPHANUMERIC)[0].to_pylist()).decode() for name, t in sorted(texts.items())}


@dataclass(frozen=True)
class TokenAutomaton:
    """States are numbers; ``steps`` lead on a word, ``free`` on any word, ``jumps`` on nothing."""

    steps: dict[int, dict[bytes, int]]
    free: dict[int, int]
    jumps: dict[int, list[int]]
    last: int

    def closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for t in self.jumps.get(todo.pop(), ()):
                if t not in states:
                    states.add(t)
                    todo.append(t)
        return states

    def first_words(self) -> set[bytes]:
        return {w for s in self.closed({0}) for w in self.steps.get(s, ())}

    def match(self, words: list[bytes], start: int) -> int:
        """Where the shortest match that starts at ``start`` ends, or -1."""
        states = self.closed({0})
        for i in range(start, len(words) + 1):
            if self.last in states:
                return i
            if i == len(words) or not states:
                return -1
            on = [self.steps[s][words[i]] for s in states if words[i] in self.steps.get(s, ())]
            states = self.closed({*on, *(self.free[s] for s in states if s in self.free)})
        return -1


def compile_template(template: str) -> TokenAutomaton:
    """The automaton of one template; optional words are jumped over as a group."""
    steps: dict[int, dict[bytes, int]] = {}
    free: dict[int, int] = {}
    jumps: dict[int, list[int]] = {}
    at, opened = 0, []
    for item in re.findall(r"\[|\]|<\w+:\d+>|[^\s\[\]<>]+", template):
        if item == "[":
            opened.append(at)
        elif item == "]":
            jumps.setdefault(opened.pop(), []).append(at)
        elif item[0] == "<":
            n = int(item[:-1].split(":")[1])
            for i in range(n):
                free[at + i] = at + i + 1
                jumps.setdefault(at + i, []).append(at + n)
            at += n
        else:
            steps.setdefault(at, {})[item.encode()] = at + 1
            at += 1
    return TokenAutomaton(steps, free, jumps, at)


@lru_cache(maxsize=1)
def compiled() -> dict[bytes, list[tuple[str, TokenAutomaton]]]:
    """Automata by the words that they can start with."""
    by_word: dict[bytes, list[tuple[str, TokenAutomaton]]] = {}
    for label, template in {**TEMPLATES, **long_texts()}.items():
        automaton = compile_template(template)
        for word in automaton.first_words():
            by_word.setdefault(word, []).append((label, automaton))
    return by_word


def scan(words: pa.Array, at: np.ndarray) -> list[tuple[int, int, int | None, int | None, str, str, float]]:
    """For each text: words, phrase places, first and last place, phrase labels, all labels, share of words matched."""
    encoded = words.dictionary_encode()
    names = {w: i for i, w in enumerate(encoded.dictionary.to_pylist())}
    codes = encoded.indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    places: dict[int, list[tuple[int, int, str]]] = {}
    for phrase, label in PHRASES.items():
        wanted = [names.get(w.encode(), -1) for w in phrase.split()]
        if -1 in wanted or len(codes) < len(wanted):
            continue
        n = len(codes) - len(wanted) + 1
        hit = np.flatnonzero(codes[:n] == wanted[0])
        for i, w in enumerate(wanted):
            hit = hit[(codes[hit + i] == w) & (text[hit + i] == text[hit])]
        for h in hit.tolist():
            places.setdefault(int(text[h]), []).append((h, h + len(wanted), label))
    matched: dict[int, list[tuple[int, int, str]]] = {}
    starting = compiled()
    known = np.zeros(len(names) + 1, bool)
    known[[names[w] for w in starting if w in names]] = True
    #: Every template has one of these words, so texts without them need no automaton.
    marks = [names[w] for w in (b"license", b"software", b"redistribution", b"rights", b"cc") if w in names]
    marked = np.zeros(len(names) + 1, bool)
    marked[marks] = True
    with_mark = np.unique(text[marked[codes]]) if len(codes) else []
    for t in with_mark:
        a, b = int(at[t]), int(at[t + 1])
        own = words[a:b].to_pylist()
        for i in np.flatnonzero(known[codes[a:b]]).tolist():
            for label, automaton in starting[own[i]]:
                end = automaton.match(own, i)
                if end > i:
                    matched.setdefault(int(t), []).append((a + i, a + end, label))
    out = []
    for t, n in enumerate(np.diff(at).tolist()):
        base, more = places.get(t, []), matched.get(t, [])
        starts = [p[0] - int(at[t]) for p in base]
        covered = len({w for a, b, _ in base + more for w in range(a, b)})
        labels = sorted({p[2] for p in base})
        out.append(
            (
                n,
                len(base),
                min(starts, default=None),
                max(starts, default=None),
                ",".join(labels),
                ",".join(sorted({*labels, *(m[2] for m in more)})),
                (0.5 * bool(base or more) + 0.5 * covered / n) if n else 0.0,
            )
        )
    return out


def license_scan(documents: DataFrame) -> DataFrame:
    """Licence phrases and templates in every whole text.

    Columns: ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word``
    (their smallest and largest start; null without any), ``base_labels``, ``labels`` (templates too)
    and ``score``: 0 without a match, else a half plus half the share of words that matches cover.
    A null text is an empty one, without words or labels.  Repeated rows are scanned each by itself,
    and other columns are ignored.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = scan(*words_of(part["text"], ALPHANUMERIC))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], ["doc_id", *names])

    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)

"""Find licence texts and notices by comparing text with licence templates.

Each line, and each block of lines between blank ones, is normalised to its
lower-case words. Its similarity to a template is the Dice coefficient of their
sets of word pairs. A template can only reach the threshold if the two sets are
of similar size, so sizes rule out most templates before any comparison.

Notices inside longer lines, and texts of several blocks, are found by windows of
each template's size. A window that reaches the threshold holds most of the
template's word pairs, so at least one of its longest ones: only texts that have
such a pair are searched.

Null texts, empty texts and texts without word pairs match nothing.
"""

from __future__ import annotations

import pkgutil
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.llm.batches import map_texts

#: Short notices by which works state their licence, and the licence texts, by licence identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
}

for _name in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "MIT"):
    TEMPLATES.setdefault(_name, []).append(pkgutil.get_data("meridian.llm", f"license_texts/{_name}.txt").decode())

_WORD = re.compile(r"\w+")


def word_pairs(text: str) -> set[tuple[str, str]]:
    words = _WORD.findall(text.lower())
    return set(zip(words, words[1:]))


class Matcher:
    """Compare texts with ``templates`` (licence to notices); ``least`` is the smallest Dice coefficient that counts."""

    def __init__(self, templates: dict[str, list[str]], least: float):
        self._least = least
        self._templates = [(name, word_pairs(text)) for name, texts in sorted(templates.items()) for text in texts]
        self._words = [len(_WORD.findall(text)) for _, texts in sorted(templates.items()) for text in texts]
        self._rare = {}
        for t, (_, pairs) in enumerate(self._templates):
            spare = int(len(pairs) * (2 - 2 * least) / (2 - least)) + 1  # a match lacks fewer pairs than this
            for pair in sorted(pairs, key=lambda p: (-len(p[0]) - len(p[1]), p))[:spare]:
                self._rare.setdefault(pair, set()).add(t)
        self._pairs = set().union(*(pairs for _, pairs in self._templates))
        sizes = [len(pairs) for _, pairs in self._templates]
        self._sizes = (min(sizes, default=1) * least / (2 - least), max(sizes, default=0) * (2 - least) / least)

    def best(self, text: str) -> tuple[str, float] | None:
        """The most similar licence and its coefficient; on a tie the first by name."""
        if not self._sizes[0] <= len(text) / 2:
            return None
        pairs = word_pairs(text)
        if not self._sizes[0] <= len(pairs) <= self._sizes[1] or pairs.isdisjoint(self._pairs):
            return None
        found = None
        for name, own in self._templates:
            if 2 * min(len(own), len(pairs)) < self._least * (len(own) + len(pairs)):
                continue
            dice = 2 * len(own & pairs) / (len(own) + len(pairs))
            if dice >= self._least and (found is None or dice > found[1]):
                found = (name, dice)
        return found

    def windows(self, text: str) -> list[tuple[int, int, str, float]]:
        """(first line, last line, licence, coefficient) of word windows that match, the larger ones first, without overlaps."""
        words = _WORD.findall(text.lower())
        pairs = list(zip(words, words[1:]))
        present, found = set(pairs), []
        for t in set().union(*(self._rare[p] for p in self._rare.keys() & present)):
            (name, own), wide = self._templates[t], self._words[t] - 1
            need = self._least * len(own) / (2 - self._least)
            if len(own & present) < need:
                continue
            at, held, stop, best = [i for i, p in enumerate(pairs) if p in own], {}, 0, None
            for start in at:
                while stop < len(at) and at[stop] < start + wide:
                    held[pairs[at[stop]]] = held.get(pairs[at[stop]], 0) + 1
                    stop += 1
                if best and start >= best[2] + wide:
                    found.append((*best, t))
                    best = None
                if len(held) >= need:
                    best = max(best or (0, 0, 0), (len(held), start - at[stop - 1], start))
                held[pairs[start]] -= 1
                if not held[pairs[start]]:
                    del held[pairs[start]]
            if best:
                found.append((*best, t))
        kept = []
        for shared, back, start, t in sorted(found, key=lambda f: (-f[0], -f[1], f[2:])):
            name, own = self._templates[t]
            dice = 2 * shared / (len(own) + len(set(pairs[start : start - back + 1])))
            if dice >= self._least and all(start - back + 1 < a or start > b for a, b, *_ in kept):
                kept.append((start, start - back + 1, name, dice))
        if not kept:
            return []
        line = [i for i, part in enumerate(text.lower().split("\n")) for _ in _WORD.findall(part)]
        return [(line[a], line[b], name, dice) for a, b, name, dice in kept]

    def scan(self, text: str) -> list[tuple[int, int, str, float]]:
        """(first line, last line, licence, coefficient) of each window, line or else whole block that matches."""
        found, block, lines = [], 0, text.split("\n")
        for i, line in enumerate([*lines, ""]):
            if line.strip():
                continue
            single = [(j, j, *hit) for j in range(block, i) if (hit := self.best(lines[j]))]
            if not single and i - block > 1 and (hit := self.best(" ".join(lines[block:i]))):
                single = [(block, i - 1, *hit)]
            found += single
            block = i + 1
        wide = self.windows(text)
        return sorted(wide + [f for f in found if all(f[1] < a or f[0] > b for a, b, *_ in wide)])


def scan(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """One row per notice found: doc_id, first_line, last_line (from 0), license and dice."""
    notice = T.StructType(
        [T.StructField("first_line", T.IntegerType()), T.StructField("last_line", T.IntegerType()),
         T.StructField("license", T.StringType()), T.StructField("dice", T.DoubleType())]
    )

    def make():
        matcher = Matcher(templates, least)
        names = notice.names
        return lambda texts: [[[dict(zip(names, hit)) for hit in matcher.scan((t or b"").decode())] for t in texts]]

    found = map_texts(docs, make, T.StructType([T.StructField("notices", T.ArrayType(notice))]))
    return found.select("doc_id", F.explode("notices").alias("notice")).select("doc_id", "notice.*")

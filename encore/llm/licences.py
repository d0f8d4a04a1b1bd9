"""Licence notices inside documents, by Dice coefficient over word bigrams.

A passage is a run of words, within a line or over several.  Its normalised words are compared with licence
templates; sizes that rule out the wanted coefficient are skipped.  Passages start and end with a bigram
of the template, as any other word at an end could only lower the coefficient.
"""

from __future__ import annotations

from collections import Counter
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.words import PLAIN, split_words



def _gnu(kind: str, version: str) -> list[str]:
    """The notices of a GNU licence: a short one, and the standard one of programs and of libraries."""
    return [f"This work is licensed under the GNU {kind} Public License, version {version}."] + [
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public "
        f"License as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
        "any later version." for work in ("program", "library")]


def _creative_commons(code: str, name: str) -> list[str]:
    return [f"Licensed under CC {code} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License."]


_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")

#: Common licence notices, by SPDX identifier.  Licences that differ in few words each have their own full
#: notice, so those words decide: the right notice shares the most with the text.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "ISC": ["Released under the ISC License.", "Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "GPL-2.0": _gnu("General", "2"),
    "GPL-3.0": _gnu("General", "3"),
    "LGPL-2.1": _gnu("Lesser General", "2.1"),
    "LGPL-3.0": _gnu("Lesser General", "3"),
    "AGPL-3.0": _gnu("Affero General", "3"),
    "BSD-2-Clause": ["Released under the 2-Clause BSD License.", _TWO_CLAUSES],
    "BSD-3-Clause": ["Released under the 3-Clause BSD License.",
                     f"{_TWO_CLAUSES} 3. Neither the name of the copyright holder nor the names of its contributors may be used "
                     "to endorse or promote products derived from this software without specific prior written permission."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}


def _bigrams(words: list[bytes]) -> Counter:
    return Counter(zip(words, words[1:]))


class LicenceScanner:
    """Templates indexed by bigram."""

    def __init__(self, templates: dict[str, list[str]], threshold: float = 0.8):
        self.threshold = threshold
        self.templates = [(name, _bigrams(split_words(text, PLAIN))) for name, texts in templates.items() for text in texts]
        self.holders: dict[tuple[bytes, bytes], list[int]] = {}
        for number, (_, grams) in enumerate(self.templates):
            for gram in grams:
                self.holders.setdefault(gram, []).append(number)
        self.first = {gram[0] for gram in self.holders}

    def _passages(self, number: int, places: list[int], words: list[bytes]) -> list[tuple[float, int, int, int]]:
        """(-dice, first word, last word, -shared bigrams) of a template's passages, the best where they overlap."""
        wanted = self.templates[number][1]
        size = wanted.total()
        low, high = size * self.threshold / (2 - self.threshold), size * (2 - self.threshold) / self.threshold
        need = max(1, ceil(low - 1e-9))  # no passage shares fewer bigrams
        found = []
        for i in range(len(places) - need + 1):
            first = places[i]
            if places[i + need - 1] - first + 1 > high:
                continue
            left, common = dict(wanted), 0
            for at in places[i:i + int(high) + 1]:
                own = at - first + 1
                if own > high:
                    break
                gram = words[at], words[at + 1]
                if left[gram]:
                    left[gram] -= 1
                    common += 1
                    dice = 2 * common / (own + size)
                    if dice >= self.threshold:
                        found.append((-dice, first, at + 1, -common))
        return _apart(sorted(found), len(words))

    def find(self, text: str | None) -> list[dict]:
        """Licence passages in text order: licence, dice, first and last line from 0."""
        lines = [split_words(line, PLAIN) for line in (text or "").split("\n")]
        words = [w for line in lines for w in line]
        touched: dict[int, list[int]] = {}
        for at, word in enumerate(words[:-1]):
            if word in self.first:
                for number in self.holders.get((word, words[at + 1]), ()):
                    touched.setdefault(number, []).append(at)
        found = [(common, dice, first, last, self.templates[number][0])
                 for number, places in touched.items() for dice, first, last, common in self._passages(number, places, words)]
        if not found:
            return []
        line_of = [i for i, line in enumerate(lines) for _ in line]
        best = _apart([(dice, first, last, name) for _, dice, first, last, name in sorted(found)], len(words))
        return [{"licence": name, "dice": -dice, "first_line": line_of[first], "last_line": line_of[last]}
                for dice, first, last, name in sorted(best, key=lambda x: x[1])]


def _apart(passages: list[tuple], n_words: int) -> list[tuple]:
    """Passages (any, first word, last word, ...) without those that overlap an earlier one of the list."""
    taken, out = bytearray(n_words if passages else 0), []
    for passage in passages:
        first, last = passage[1:3]
        if 1 not in taken[first:last + 1]:
            taken[first:last + 1] = b"\1" * (last + 1 - first)
            out.append(passage)
    return out


def find_licences(documents: DataFrame, templates: dict[str, list[str]] | None = None, threshold: float = 0.8) -> DataFrame:
    """``documents`` plus ``licences``: array of (licence, dice, first_line, last_line) in text order.

    Words ignore case of A-Z and ASCII punctuation.  Of a template's overlapping passages the one with the
    highest coefficient counts, at a tie the earlier one, then the shorter.  Of different templates' passages
    the one that shares the most bigrams counts, so a long notice is not split by a short one inside it; then
    the same order holds, and last the licence that sorts first.  Null and empty texts hold none.  A column
    named ``licences`` is replaced.
    """
    scanner = LicenceScanner(templates or TEMPLATES, threshold)

    @F.pandas_udf("array<struct<licence:string,dice:double,first_line:int,last_line:int>>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([scanner.find(t) for t in texts], dtype=object)

    return documents.withColumn("licences", of(F.col("text")))

"""Licence passages, with made-up notices around and inside ordinary text."""

from __future__ import annotations

import random
from collections import Counter

from encore.llm.licences import TEMPLATES, LicenceScanner, find_licences
from encore.llm.words import PLAIN, split_words
from tests.llm.conftest import ODD


def names(scanner, text):
    return [(f["licence"], f["first_line"], f["last_line"]) for f in scanner.find(text)]


def test_passages():
    scanner = LicenceScanner(TEMPLATES)
    long = TEMPLATES["MIT"][2].split()
    wrapped = "\n".join(" ".join(long[i:i + 9]) for i in range(0, len(long), 9))
    assert names(scanner, f"Some text.\n{wrapped}\n\nMore text that says nothing.") == [("MIT", 1, 1 + (len(long) - 1) // 9)]
    assert names(scanner, "a\nLICENSED under CC BY-NC 4.0\nb\nreleased under the MIT license") == [
        ("CC-BY-NC-4.0", 1, 1), ("MIT", 3, 3)]
    assert names(scanner, "This work is licensed under the GNU General Public License, version 3.") == [("GPL-3.0", 0, 0)]
    assert names(scanner, "The license under which the public works, version 2, was general.") == []


def test_notices_inside_a_line():
    scanner = LicenceScanner(TEMPLATES)
    assert names(scanner, "Copyright (c) 2020 Foo. Licensed under the MIT License.") == [("MIT", 0, 0)]
    assert names(scanner, "One. Two words. Licensed under CC BY 4.0. The data is different: released under the\nMIT License, as said") == [
        ("CC-BY-4.0", 0, 0), ("MIT", 0, 1)]
    for licence, texts in TEMPLATES.items():
        for text in texts:
            assert names(scanner, f"Some words before it. {text} And some more after it.") == [(licence, 0, 0)]


def test_close_licences_are_told_apart():
    scanner = LicenceScanner(TEMPLATES)
    gnu = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} Public License as "
           "published by\nthe Free Software Foundation; either version {2} of the License, or (at your option) any later version.")
    for licence, words in {"GPL-2.0": ("program", "General", "2"), "GPL-3.0": ("program", "General", "3"),
                           "LGPL-2.1": ("library", "Lesser General", "2.1"), "LGPL-3.0": ("program", "Lesser General", "3"),
                           "AGPL-3.0": ("program", "Affero General", "3")}.items():
        assert names(scanner, gnu.format(*words)) == [(licence, 0, 1)]


def every_passage(text, templates, threshold):
    """The best passage of each template, from all runs of words: (-shared, -dice, first, last, licence)."""
    words, best = split_words(text, PLAIN), []
    for name, texts in templates.items():
        for template in texts:
            own = split_words(template, PLAIN)
            wanted, found = Counter(zip(own, own[1:])), []
            for first in range(len(words)):
                for last in range(first + 1, len(words)):
                    run = Counter(zip(words[first:last], words[first + 1:last + 1]))
                    common = (run & wanted).total()
                    dice = 2 * common / (run.total() + wanted.total())
                    if common and dice >= threshold:
                        found.append((-dice, first, last, common))
            if found:
                dice, first, last, common = min(found)
                best.append((-common, dice, first, last, name))
    return best


def test_matches_every_passage():
    rng = random.Random(6)
    templates = {"A": ["a b c d", "b c"], "B": ["a b c e f"], "C": ["c d a b"]}
    scanner = LicenceScanner(templates, 0.7)
    some = 0
    for _ in range(1000):
        text = " ".join(rng.choices("abcdefx", k=rng.randrange(14)))
        found = scanner.find(text)
        possible = every_passage(text, templates, 0.7)
        assert bool(found) == bool(possible)
        if possible:
            top = min(possible)
            assert (top[4], round(-top[1], 9)) in {(f["licence"], round(f["dice"], 9)) for f in found}
            some += 1
    assert some > 100


def test_odd_rows(documents):
    rows = ODD + [(9, "x\n" * 3000 + "Licensed under CC BY 4.0.\n" * 2)]
    found = {(r["doc_id"], len(r["licences"])) for r in find_licences(documents(rows)).collect()}
    assert (9, 2) in found and {n for d, n in found if d != 9} == {0}
    assert find_licences(documents([])).count() == 0

"""Repeated lines against a plain-Python version."""

from __future__ import annotations

import re
from collections import defaultdict

from encore.llm.lines import drop_repeated_lines
from tests.llm.conftest import ODD

LONG = "The same long line that very many of the pages carry"


def brute(rows, min_chars=40, min_docs=5):
    def key(line):
        bare = line.strip(" \t\n\x0b\x0c\r")
        return re.sub("[A-Z]", lambda m: m[0].lower(), bare)

    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc is None else doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= min_chars and len(holders[key(x)]) >= min_docs
                                         and max(holders[key(x)]) != (-1 if doc is None else doc))]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def same(df, expected):
    def order(r):
        return str(r)
    got = [tuple(r) for r in df.select("doc_id", "text", "n_lines", "n_dropped").collect()]
    assert sorted(got, key=order) == sorted(expected, key=order)


def test_matches_brute_force(documents):
    rows = ODD + [(i, f"first {i}\n  {LONG.upper() if i % 2 else LONG}\t\nlast") for i in range(10, 19)]
    rows += [(30 + i, f"{LONG} four times\n{LONG} four times\n") for i in range(4)]
    rows += [(40 + i, f"É{LONG}\né{LONG}\n\n" + "x" * 39) for i in range(3)]
    rows += [(50 + i, f"é{LONG}") for i in range(2)]
    same(drop_repeated_lines(documents(rows), batches=5, fanout=2), brute(rows))


def test_repeated_row_counts_once(documents):
    rows = [(1, LONG)] * 6 + [(2, LONG)]
    same(drop_repeated_lines(documents(rows)), brute(rows))


def test_empty_table_and_clashing_columns(spark, documents):
    assert drop_repeated_lines(documents([])).count() == 0
    df = spark.createDataFrame([(i, f"{LONG}\nrest", "keep", i, "x") for i in range(6)],
                               "doc_id bigint, text string, id string, h1 int, row string")
    out = drop_repeated_lines(df)
    assert out.columns == ["doc_id", "text", "id", "h1", "row", "n_lines", "n_dropped"]
    assert {r["doc_id"]: (r["text"], r["id"], r["h1"]) for r in out.collect()}[5] == (f"{LONG}\nrest", "keep", 5)
    assert out.where("text = 'rest'").count() == 5

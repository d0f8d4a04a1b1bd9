"""Entities and revealing terms.  All personal data here is made up for the test."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore.llm import jobs
from encore.llm.personal import KINDS, entities, find_personal_data, luhn, redact
from tests.llm.conftest import ODD

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain(text):
    found = []
    for rank, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = [True, rank == 1 and all(int(p) <= 255 for p in m[0].split(".")),
                    14 <= len(digits) <= 19 and luhn(digits), 10 <= len(digits) <= 15][rank]
            if fits:
                found.append((m.start(), rank, m.end()))
    return sorted(found)


@pytest.mark.parametrize("text", [
    "", "é a.b@c.de, x@y @z.de a@b@c.org.", "a@b.c@d.e f@g.h@", "1.2.3.4.5.6.7.8 999.1.1.1 00012.0.0.255 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112", "+49 (030) 123-4567. +1 2 +12345678901234567 ++1 555 123 4567 890",
    "%+-@a-.b-c 5555555555554444@x.yz", "0" * 50 + ".1.1.1"])
def test_entities(text):
    assert entities(text) == plain(text)


def test_counts_and_digest_per_document(documents, tmp_path):
    rows = [(1, "ada@example.org and bob@example.org, 10.0.0.1"), (2, "4111 1111 1111 1111"), (3, "+49 30 1234567 or +49 30 7654321"),
            (4, None), (5, "nothing"), (5, "one id, two texts: 1.2.3.4"), (None, "eve@example.org"), (None, "no id, 1.1.1.1 2.2.2.2")]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.find_personal_data(documents([]).sparkSession, str(tmp_path))
    want = []
    for doc_id, text in rows:
        spans = plain(text or "")
        written = ",".join(f"{KINDS[rank]}:{start}:{end}" for start, rank, end in spans)
        want.append((doc_id, *(sum(rank == r for _, rank, _ in spans) for r in range(4)), hashlib.sha256(written.encode()).hexdigest()))
    assert Counter(tuple(r)[:6] for r in found.collect()) == Counter(want)


def test_terms_that_reveal(documents):
    rows = list(ODD)
    for i in range(5):  # the nickname stands only beside the address, in different texts
        rows.append((100 + i, " ".join(f"{c}{i}" for c in "abcdefghijklmnopqrstuvwxyz") + " Sparrowhawk at ada@example.org today"))
    rows += [(200 + i, f"ordinary words today and more text {i}") for i in range(60)]
    rows += [(300, "Only the name Sparrowhawk here"), (301, None)]
    rows += [(400 + i, "a copied page: bob@example.org plus Uncommonword") for i in range(9)]
    found = find_personal_data(documents(rows))
    got = {r["doc_id"]: r for r in found.withColumn("clean", redact(F.col("text"), F.col("spans"))).collect()}
    assert got[300]["clean"] == "Only the name [term] here" and not got[300]["base"]
    assert "[term] at [email]" in got[102]["clean"] and "today" in got[102]["clean"]
    assert got[403]["clean"] == "a copied page: [email] plus Uncommonword"
    assert got[301]["clean"] is None and not got[230]["spans"] and len(KINDS) == 5
    assert found.count() == len(rows) and find_personal_data(documents([])).count() == 0


def test_terms_beside_an_address_seen_once_or_twice(documents):
    rows = [(i, f"ordinary words today and more text {i}") for i in range(3000)]
    rows += [(5000, "ordinary words today and Kestrelwing at eve@example.org"), (5001, "more text: Kestrelwing"),
             (5002, "today Ospreyfeather, max@example.org, more words"), (5003, "ordinary text by max@example.org and Ospreyfeather")]
    ordinary = {5004: "The orchestra rehearsed Shostakovich yesterday while volunteers repainted the lighthouse. Tickets: eve@example.net",
                5005: "A lighthouse keeper and his dog", 5006: "Copied twice: Gannetfoot at leo@example.org",
                5007: "Copied twice: Gannetfoot at leo@example.org"}
    found = find_personal_data(documents(rows + list(ordinary.items()))).where("doc_id >= 5000")
    clean = {r["doc_id"]: r["clean"] for r in found.select("doc_id", redact(F.col("text"), F.col("spans")).alias("clean")).collect()}
    kept = {i: text.replace("eve@example.net", "[email]").replace("leo@example.org", "[email]") for i, text in ordinary.items()}
    assert clean == kept | {5000: "ordinary words today and [term] at [email]", 5001: "more text: [term]",
                     5002: "today [term], [email], more words", 5003: "ordinary text by [email] and [term]"}

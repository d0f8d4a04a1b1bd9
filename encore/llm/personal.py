"""Personal data: entities found by pattern, and terms that give them away.

Protected entities are e-mail and IP addresses, card and phone numbers.  Over the whole corpus, the
pointwise mutual information of a term and an entity tells how much of the entity's information
content the term reveals: 1 if the term occurs only beside it.  Beside means in the same sentence, a few words
away.  Terms at or above the disclosure threshold are marked too, in every document, and can be replaced by
their kind like the entities.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.words import run_hashes, word_hashes
from encore.sources.workspace import stored

KINDS = ("email", "ip", "card", "phone", "term")
_SPANS = "array<struct<start:int,rank:int,end:int>>"
_NO_ID = -(1 << 63)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# a match never starts inside a run of digits, as it would have started at the run's beginning
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]{4,}")
_SENTENCE_END = re.compile(r"[.!?](?=\s)|[\n\r]")
#: Characters on either side of an entity in which a term counts as standing beside it.
NEAR_CHARS = 40


def _emails(text: str):
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def entities(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind's rank, end) of each entity, in text order; offsets count code points."""
    text = text or ""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def nearby_terms(text: str, start: int, end: int) -> dict[str, bool]:
    """Lower-case terms beside a span, and whether each is written like a name: with a capital inside a sentence."""
    low, high = max(0, start - NEAR_CHARS), min(len(text), end + NEAR_CHARS)
    for stop in _SENTENCE_END.finditer(text, low, start):
        low = stop.end()
    after = _SENTENCE_END.search(text, end, high)
    high = after.start() if after else high
    found: dict[str, bool] = {}
    for first, last in ((low, start), (end, high)):
        for m in _TERM.finditer(text, first, last):
            if text[m.start() - 1:m.start()].isalpha() or text[m.end():m.end() + 1].isalpha():
                continue  # only part of the word is near
            before = text[max(0, m.start() - NEAR_CHARS):m.start()].rstrip(" \t\"'(")
            opening = before[-1:] in ("", ".", "!", "?", "\n", "\r")
            found[m[0].lower()] = found.get(m[0].lower(), False) or (m[0][0].isupper() and not opening)
    return found


def _found(text: Column) -> Column:
    """For each entity of a text its value, a hash that near copies of the text share, and the terms beside it."""
    @F.pandas_udf("array<struct<entity:string,context:bigint,near:map<string,boolean>>>")
    def of(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            spans = entities(text)
            # near copies mostly share their smallest shingle hash
            context = int(run_hashes(word_hashes([text])[0], 5).min() >> np.uint64(1)) if spans else 0
            rows.append([{"entity": text[a:b], "context": context, "near": nearby_terms(text, a, b)} for a, _, b in spans])
        return pd.Series(rows, dtype=object)

    return of(text)


def _marked(text: Column, terms: Column) -> Column:
    """The entities of a text as ``base``, and as ``spans`` the same with those of ``terms`` outside them, in text order."""
    @F.pandas_udf(f"struct<base:{_SPANS},spans:{_SPANS}>")
    def of(texts: pd.Series, wanted: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, wanted):
            base, own, at = entities(text), set(() if own is None else own), 0
            spans = list(base)
            ends = np.maximum.accumulate([end for _, _, end in base]) if own and base else []
            for m in _TERM.finditer(text or "") if own else ():
                # of the entities that start before the term's end, none may reach into it
                while at < len(base) and base[at][0] < m.end():
                    at += 1
                if m[0].lower() in own and not (at and ends[at - 1] > m.start()):
                    spans.append((m.start(), KINDS.index("term"), m.end()))
            rows.append([[{"start": a, "rank": r, "end": b} for a, r, b in part] for part in (base, sorted(spans))])
        return pd.DataFrame(rows, columns=["base", "spans"])

    return of(text, terms)


def _terms(text: Column) -> Column:
    """Distinct lower-case words of at least four letters."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(?U)([\p{L}]{4,})"), 1))


def revealing_terms(documents: DataFrame, found: DataFrame, disclosure: float, min_contexts: int) -> DataFrame:
    """(id, terms): for each document the terms in it that reveal some entity.

    ``found`` has id and seen (entity, context, near) of every text with an entity.  A term reveals an
    entity if it stands beside it and their pointwise mutual information is at least the share ``disclosure``
    of the entity's information content, however few texts hold the entity.  Copies of one document are no
    evidence: unless the two stand together in at least ``min_contexts`` texts of different origin, each
    origin counts once, while the term is counted in all documents.  With so little evidence any rare word may
    stand there by chance.  So then only words written like names count, and only if they link
    the entity to another text: they stand beside it in a second one, or also away from it.
    """
    total = documents.count()
    rows = found.select("id", F.explode("seen").alias("s")).select("id", "s.*")
    places = stored(rows.groupBy("entity").agg(F.count_distinct("id").alias("n_entity")), "entities")
    most = places.agg(F.max("n_entity")).first()[0]
    if most is None:
        return documents.sparkSession.createDataFrame([], "id bigint, terms array<string>")
    near = rows.select("id", "entity", "context", F.explode("near").alias("term", "named"))
    holding = documents.select("id", F.explode(_terms(F.col("text"))).alias("term"))
    if not documents.groupBy("id").count().where("count > 1").isEmpty():
        holding = holding.distinct()

    def reach(n_entity: Column) -> Column:
        """The most documents that a revealing term can stand in (with room for rounding)."""
        return 1.001 * n_entity * F.pow(total / n_entity, F.lit(1 - disclosure))

    counts = stored(holding.groupBy("term").agg(F.count(F.lit(1)).alias("n_term"), F.min("id").alias("first"), F.max("id").alias("last"))
                    .where(F.col("n_term") <= reach(F.lit(most))), "terms")
    together = (near.groupBy("entity", "term").agg(F.count_distinct("id").alias("n_both"), F.count_distinct("context").alias("contexts"),
                                                   F.max("named").alias("named"))
                .join(counts, "term").join(places, "entity").where(F.col("n_term") <= reach(F.col("n_entity"))))
    proven = F.col("contexts") >= min_contexts
    linked = F.col("named") & ((F.col("contexts") > 1) | (F.col("n_term") > F.col("n_both")))
    joint = F.when(proven, F.col("n_both")).otherwise(F.least("contexts", "n_both"))
    information = F.log2(F.lit(float(total)) / F.col("n_entity"))
    shared = F.log2(F.lit(float(total)) * joint / (F.col("n_entity") * F.col("n_term")))
    telling = stored(together.where((proven | linked) & (information > 0) & (shared >= disclosure * information))
                     .select("term", "n_term", "first", "last").distinct(), "terms")
    # the first and last document are all that hold a term of at most two
    held = telling.where("n_term <= 2").select(F.explode(F.array_distinct(F.array("first", "last"))).alias("id"), "term")
    wider = stored(telling.where("n_term > 2").select("term"), "terms")  # its size is known, so a small one is broadcast
    if not wider.isEmpty():
        held = held.unionByName(holding.join(wider, "term").select("id", "term"))
    return held.groupBy("id").agg(F.collect_set("term").alias("terms"))


def find_personal_data(documents: DataFrame, disclosure: float = 0.9, min_contexts: int = 3) -> DataFrame:
    """doc_id, text, base, spans: the entities of each text, and the same with revealing terms added.

    Both are arrays of (start, rank, end) in text order, with offsets in code points and ``rank`` the place in
    ``KINDS``.  Terms inside an entity are not marked again.  Null texts hold nothing.  Every row is judged by
    its own text; as evidence for terms, rows that share a ``doc_id`` count as one document.
    """
    docs = documents.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("id"))
    found = docs.select("id", _found(F.col("text")).alias("seen")).where(F.size("seen") > 0)
    terms = stored(revealing_terms(docs, stored(found, "personal"), disclosure, min_contexts), "personal")
    marked = docs.join(terms, "id", "left").withColumn("m", _marked(F.col("text"), F.col("terms")))
    return marked.select("doc_id", "text", "m.base", "m.spans")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, such as ``[email]``; of overlapping spans the first counts."""
    @F.pandas_udf("string")
    def of(texts: pd.Series, marked: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, marked):
            parts, done = [], 0
            for s in own:
                if s["start"] >= done:
                    parts += [text[done:s["start"]], f"[{KINDS[s['rank']]}]"]
                    done = s["end"]
            out.append(None if text is None else "".join(parts) + text[done:])
        return pd.Series(out, dtype=object)

    return of(text, spans)


def written_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"].cast("string"), s["end"].cast("string"))), ",")

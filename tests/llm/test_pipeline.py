"""Each stage of the corpus pipeline on small made-up documents, and all of them in a row."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

import corpus_pipeline as pipeline

#: ``matches`` and ``component_id`` are extra columns whose names stages use themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, matches string, component_id string"
LEAK = "which river flows through the old capital before it reaches the northern sea"
FOOTER = "Subscribe to our newsletter for more stories like this one"


def row(doc_id, text):
    return doc_id, text, "en", "web", len(text or ""), "own", None


def sentences(seed, n=6):
    """Invented prose: words of random letters in lines that look like sentences."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
    return "\n".join(" ".join([word().capitalize(), *(word() for _ in range(11))]) + "." for _ in range(n))


def junk(seed):
    """Invented lines of digits and signs, as left over from broken pages."""
    rng = random.Random(seed)
    return "\n".join("".join(rng.choices("0123456789|$#@{}<>", k=50)) for _ in range(6))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A table folder: 60 good and 60 bad documents with labels, a leak, copies, a common footer, odd rows."""
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = [row(i, sentences(i)) for i in range(60)] + [row(i, junk(i)) for i in range(60, 120)]
    docs += [row(i, f"{sentences(i)}\n{FOOTER}") for i in range(200, 206)]
    docs += [row(300, f"{sentences(300)}\n{LEAK}"), row(301, f"{sentences(301)}\nThey met in Paris."), row(302, sentences(1)),
             row(303, None), row(304, "")]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id bigint, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, LEAK), (2, "Paris"), (3, None), (4, "")], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.fixture(scope="module")
def docs(spark, root):
    return spark.read.parquet(f"{root}/documents.parquet")


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_bad_documents_go(spark, root, docs):
    kept = pipeline.keep_good_documents(spark, docs, root)
    assert kept.columns == docs.columns
    assert ids(kept) >= {*range(60), *range(200, 206), 300, 301, 302} and not ids(kept) & {*range(60, 120)}


def test_a_common_line_stays_once(spark, root, docs):
    done = {r.doc_id: r for r in pipeline.drop_repeated_lines(spark, docs, root).collect()}
    assert [i for i, r in done.items() if FOOTER in (r.text or "")] == [205]
    assert all(r.n_chars == len(r.text or "") and r.matches == "own" for r in done.values()) and len(done) == docs.count()


def test_one_copy_stays(spark, root, docs):
    kept = pipeline.drop_near_duplicates(spark, docs, root)
    assert kept.columns == docs.columns and ids(docs) - ids(kept) == {302, 304}


def test_only_leaks_go(spark, root, docs):
    kept = pipeline.drop_benchmark_items(spark, docs, root)
    assert kept.schema == docs.schema and ids(docs) - ids(kept) == {300}
    assert kept.where("matches = 'own'").count() == kept.count()


def test_all_stages(spark, root):
    packed = pipeline.run(spark, root).collect()
    assert {r.doc_id for r in packed} >= {*range(60), *range(200, 206), 301} and not {r.doc_id for r in packed} & {*range(60, 120), 300, 302}
    places = defaultdict(list)
    for r in packed:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) <= 4096


def test_no_documents(spark, root, docs):
    none = docs.limit(0)
    for name, stage in pipeline.STAGES[1:]:
        assert stage(spark, none, root).count() == 0, name

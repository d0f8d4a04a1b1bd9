"""Graph jobs checked against brute-force Python computations on the small tables."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from encore.plans import graphs
from encore.sources.catalog import read_table


def _reach(spark, root, cap=200):
    replays = read_table(spark, root, "user_replays").select("user_email", "song_title").collect()
    songs = read_table(spark, root, "songs").select("song_title", "artist_name").collect()
    credits = defaultdict(set)
    for s in songs:
        if s.song_title is not None and s.artist_name is not None:
            credits[s.song_title].add(s.artist_name)
    reach = defaultdict(set)
    for r in replays:
        if r.user_email is not None and r.song_title is not None:
            reach[r.user_email] |= credits.get(r.song_title, set())
    return {u: a for u, a in reach.items() if 0 < len(a) <= cap}


def _weights(reach):
    w = defaultdict(int)
    for artists in reach.values():
        for a, b in combinations(sorted(artists), 2):
            w[(a, b)] += 1
    return w


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pagerank_matches_power_iteration(spark, sf0001, folder):
    import os
    sf0001 = os.path.join(os.path.dirname(sf0001), folder)
    reach = _reach(spark, sf0001)
    nodes = sorted(set().union(*reach.values()))
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), c in _weights(reach).items():
        m[idx[a], idx[b]] += c
        m[idx[b], idx[a]] += c
    out = m.sum(axis=1)
    p = np.where(out[:, None] > 0, m / np.where(out > 0, out, 1)[:, None], 1.0 / n)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        s = (1 - 0.85) / n + 0.85 * (s @ p)
    got = {r.artist_name: (r.score, r.rank) for r in graphs.co_listening_artist_rank(spark, sf0001).collect()}
    assert set(got) == set(nodes)
    for a in nodes:
        assert abs(got[a][0] - s[idx[a]]) < 1e-9
    order = sorted(nodes, key=lambda a: (-got[a][0], a))
    assert [got[a][1] for a in order] == list(range(1, n + 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, sf001, folder):
    import os
    sf001 = os.path.join(os.path.dirname(sf001), folder)
    reach = _reach(spark, sf001)
    nodes = set().union(*reach.values())
    parent = {a: a for a in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for (a, b), c in _weights(reach).items():
        if c >= 3:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for a in nodes:
        members[find(a)].append(a)
    expected = {a: (min(ms), len(ms)) for ms in members.values() for a in ms}
    got = {r.artist_name: (r.component, r.component_size)
           for r in graphs.artist_co_listening_components(spark, sf001).collect()}
    assert got == expected


def test_a_long_chain_is_one_component(spark):
    from pyspark.sql import functions as F

    from encore.operators.components import component_links, connected_components
    n = 3000
    nodes = spark.range(n + 1).withColumnRenamed("id", "node")
    chain = spark.range(n).select(((F.col("id") * 7) % n).alias("a"), ((F.col("id") * 7 + 7) % n).alias("b"))
    labels = {r.label for r in connected_components(nodes, chain).collect()}
    assert labels == {0, n}
    with pytest.raises(RuntimeError):
        component_links(chain, max_rounds=1)

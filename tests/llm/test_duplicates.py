"""Duplicate operators against brute force on small odd tables."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargeflow.llm import exact_dups, links, near_dups, vector_dups
from chargeflow.plans.workspace import materialize
from tests.llm.frames import TEXTS, fold, no_documents, odd_documents


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_a_long_chain_and_a_star(spark):
    pairs = [(k, k + 1) for k in range(20, 45)] + [(100, k) for k in range(101, 140)] + [(7, 7), (3, 100)]
    got = {r.id: r.component for r in links.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    want = smallest_reachable({n for p in pairs for n in p}, pairs)
    del want[7]  # a link to itself is none
    assert got == want
    assert links.components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("keep,pick", [("smallest", min), ("largest", max)])
def test_exact_duplicates(spark, keep, pick):
    got = exact_dups.exact_duplicates(odd_documents(spark), keep=keep, run_rows=2, fan=2).collect()
    groups = {}
    for doc_id, text, *_ in TEXTS:
        groups.setdefault(fold(text), []).append(doc_id)
    want = sorted((str(i), str(pick([x for x in ids if x is not None], default=None)), len(ids),
                   hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_dropping_exact_duplicates_keeps_columns_and_one_row_each(spark):
    docs = odd_documents(spark)
    left = exact_dups.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    texts = [fold(r.text) for r in left.collect()]
    assert sorted(texts) == sorted({fold(t) for _, t, *_ in TEXTS})
    assert exact_dups.drop_exact_duplicates(no_documents(spark)).count() == 0


def test_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(near_dups, "BLOCK_TEXTS", 2)  # blocks that meet two by two
    monkeypatch.setattr(near_dups, "BLOCK_SHINGLES", 150)

    def shingles(text):
        words = [w for w in re.split("[ \t-\r]+", fold(text)) if w]
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    rows = [(k, shingles(t), i) for k, (i, t, *_) in enumerate(TEXTS)]
    linked = [(a, b) for a, s, i in rows for b, t, j in rows
              if s and t and None not in (i, j) and 100 * len(s & t) >= 80 * len(s | t)]
    root = smallest_reachable([k for k, *_ in rows], linked)
    low = {r: min((i for k, _, i in rows if root[k] == r and i is not None), default=None) for r in set(root.values())}
    got = near_dups.near_duplicates(odd_documents(spark)).collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in got) == sorted(
        str((i, len(s), None if i is None else low[root[k]])) for k, s, i in rows)
    left = near_dups.drop_near_duplicates(odd_documents(spark))
    assert {r.doc_id for r in left.collect()} == {1, 4, 6, 7, 8, 9, 10, 12, None}
    assert near_dups.near_duplicates(no_documents(spark)).count() == 0


@pytest.mark.parametrize("strays", [0, 3, 150])
def test_members_of_a_large_key_meet_in_proportion(spark, strays):
    """Values link when they differ by at most 10. Strays form chains that reach the others by one link only, or not at all."""
    dealt = []

    def find_links(met):
        met = materialize(met, "met")
        dealt.append(met.count())
        a, b = (met.select("key", "part", "other", F.col("id").alias(n), F.expr("id % 1000").alias(f"{n}_value"))
                for n in "ab")
        return a.join(b, ["key", "part", "other"]).where("a < b AND abs(a_value - b_value) <= 10").select("a", "b")

    ids = [1000 * k + k % 10 for k in range(600)] + [1_000_000 + 1000 * k + 19 + 9 * k % 900 for k in range(strays)]
    rows = [(7, i) for i in ids] + [(8, 5), (8, 999), (9, 9_000_001)]
    members = spark.createDataFrame(rows, "key long, id long").withColumn("weight", F.lit(1))
    got = {r.id: r.component for r in links.linked_members(members, ["key"], "id", "weight", 64, find_links).collect()}
    linked = [(a, b) for a in ids for b in ids if a < b and abs(a % 1000 - b % 1000) <= 10]
    root = smallest_reachable(ids, linked)
    assert got == {i: root[i] for i in {i for pair in linked for i in pair}}
    if strays < 64:
        assert sum(dealt) < 3 * len(rows)


def test_near_copies_in_many_blocks(spark, monkeypatch):
    """A hot group whose copies each change some words of one text, some too many to link with most others."""
    monkeypatch.setattr(near_dups, "BLOCK_TEXTS", 40)
    monkeypatch.setattr(near_dups, "BLOCK_SHINGLES", 8000)
    random = np.random.default_rng(3)
    rows = []
    for k in range(200):
        words = [f"w{n}" for n in range(200)]
        for place in random.integers(0, 200, random.integers(0, 6)):
            words[place] = f"x{k}"
        rows.append((k, " ".join(words)))
    sets = [{tuple(t.split()[n:n + 5]) for n in range(196)} for _, t in rows]
    linked = [(a, b) for a in range(200) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    got = near_dups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == smallest_reachable(range(200), linked)


def test_likelihood_finds_the_similarity_of_sketched_sets():
    random = np.random.default_rng(1)
    factors = near_dups.register_factors()
    for share in (0.5, 0.85, 1.0):
        both, own = (random.integers(0, 2**64, int(n), dtype=np.uint64) for n in (2000 * share, 2000 * (1 - share)))
        cut = len(own) // 2
        a, b = (near_dups.sketch(np.concatenate((both, x)), factors) for x in (own[:cut], own[cut:]))
        found = near_dups.likely_similarity(np.array([(a > b).sum()]), np.array([(a < b).sum()]), len(both) + cut,
                                            np.array([len(both) + len(own) - cut]))
        assert abs(found[0] - share) < 4 * 0.5 / near_dups.REGISTERS**0.5


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_dups, "BLOCK", 4)
    random = np.random.default_rng(2)
    centre = random.standard_normal((3, 16))
    rows = [(k, (centre[k % 3] + 0.2 * random.standard_normal(16)).tolist(), k % 2) for k in range(40)]
    rows += [(50, rows[0][1], 0), (50, rows[0][1], 0), (51, None, 0), (52, [0.0] * 16, 0), (53, [float("nan")] * 16, 0),
             (54, rows[0][1], None), (55, [1.0, None], 0), (56, [], 0), (57, rows[0][1][:8], 0), (None, rows[0][1], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    sound = [k for k, (i, v, label) in enumerate(rows) if i is not None and label is not None and v
             and None not in v and np.isfinite(v).all() and any(v)]
    linked = [(a, b) for a in sound for b in sound if a != b and rows[a][2] == rows[b][2]
              and len(rows[a][1]) == len(rows[b][1]) and np.dot(rows[a][1], rows[b][1])
              >= 0.93 * np.linalg.norm(rows[a][1]) * np.linalg.norm(rows[b][1])]
    root = smallest_reachable(range(len(rows)), linked)
    want = sorted(str((i, sum(a == k for a, _ in linked), rows[root[k]][0])) for k, (i, *_) in enumerate(rows))
    got = vector_dups.near_vectors(table).collect()
    assert len(linked) > 100
    assert sorted(str((r.vec_id, r.n_links, r.component_id)) for r in got) == want
    assert vector_dups.near_vectors(table.limit(0)).count() == 0

"""Periodic runs against a search of all stretches. All texts are made up."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargeflow.llm import periodic_runs
from tests.llm.frames import TEXTS, no_documents, odd_documents


def words_of(text):
    return [w for w in re.split("[ \t-\r]+", text or "") if w]


def all_runs(words, least=12):
    """Every stretch that keeps a period, by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def without_repetitions(words, found):
    gone = {k for s, n, p in found for k in range(s + p, s + n)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def check(texts):
    listed, rest = periodic_runs._runs_and_rest(pa.array(texts, pa.string()), 12)
    for text, got, left in zip(texts, listed.to_pylist(), rest.to_pylist()):
        want = all_runs(words_of(text))
        assert [(r["start"], r["length"], r["period"]) for r in got] == want
        assert left == without_repetitions(words_of(text), want)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.tuples(st.text("ab", min_size=1, max_size=4), st.integers(1, 9)), max_size=6), max_size=5))
def test_runs_equal_a_search_of_all_stretches(texts):
    check([" ".join(w for pattern, times in text for w in pattern * times) for text in texts])


def test_nested_runs_and_odd_white_space():
    inner = "a a a a b " * 3
    check([inner * 3 + "c", "\n x" * 20 + "\t", None, "", " ", "é " * 12, "x y " * 6, "x y " * 5 + "x", "A a " * 11])
    random = np.random.default_rng(3)
    check([" ".join(random.choice(list("ab"), 400)) for _ in range(20)])


def test_runs_of_a_table(spark):
    got = periodic_runs.collapse_runs(odd_documents(spark)).collect()
    want = sorted((str(i), all_runs(words_of(t)) if len(t or "") < 10_000 else None) for i, t, *_ in TEXTS)
    assert sorted((str(r.doc_id), [tuple(x) for x in r.runs] if len(r.text or "") < 10_000 else None) for r in got) == want
    assert {r.collapsed for r in got if r.doc_id in (6, 7, 8)} == {""}
    assert periodic_runs.collapse_runs(no_documents(spark)).count() == 0


@pytest.mark.parametrize("text, runs", [("so " * 300_000, 1), ("one two three four five six " + "x%d " * 7, 0)])
def test_very_long_texts(text, runs):
    if "%d" in text:  # a phrase that comes back with other words around it
        text = " ".join(text % tuple(range(k, k + 7)) for k in range(0, 700_000, 7))
    listed, _ = periodic_runs._runs_and_rest(pa.array([text]), 12)
    assert len(listed[0]) == runs

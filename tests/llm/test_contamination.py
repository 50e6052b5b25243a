"""Benchmark passages against a search of every window in every text. All texts are made up."""

import re

import pytest

from chargeflow.llm import contamination, queries
from tests.llm.frames import fold, no_documents

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
ITEMS = [(1, "One two, three four five six seven eight nine ten eleven twelve?"), (2, "short item"), (3, None), (4, "..."),
         (5, "two three FOUR five six seven eight nine ten eleven x"), (5, "ü é"), (None, "no id"), (7, "eight nine"),
         (10, "rep " * 14)]
TEXTS = [
    "é: One two three; four-five six seven eight nine ten eleven ... and a short\nITEM!", "ten eleven x", None, "", "short",
    "item", "one two three four five six seven eight nine", "rep " * 9, "rep " * 40, "日本 ü  é\U0001F600 short item",
    "two three four five six seven eight nine ten eleven x two three four five six seven eight nine ten eleven twelve",
]


def windows(words, width=10):
    return [tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))] if words else []


def search(text):
    """Hit words and items by trying every window at every word."""
    words, hit, items = WORD.findall(fold(text)), set(), set()
    for item, own in ITEMS:
        for window in windows(WORD.findall(fold(own))) if item is not None else []:
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    items.add(str(item))
    return len(words), hit, sorted(items)


@pytest.mark.parametrize("patterns", [100_000, 5])
def test_passages_equal_a_search_of_all_windows(spark, monkeypatch, patterns):
    monkeypatch.setattr(contamination, "PATTERNS", patterns)  # with few, the documents are read several times
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(TEXTS)], "doc_id long, text string, passages string")
    rows = contamination.benchmark_passages(docs, items).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        n_words, hit, ids = search(r.text)
        assert (r.n_words, r.n_hit, r.item_ids) == (n_words, len(hit), ids)
        assert {p.word + k for p in r.passages for k in range(p.words)} == hit
        words = WORD.findall(fold(r.text))
        for p in r.passages:
            passage = WORD.findall(fold(r.text[p.start:p.start + p.length]))
            assert passage == words[p.word:p.word + p.words]


def test_empty_tables(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = spark.createDataFrame([(1, "short item")], "doc_id long, text string")
    assert contamination.benchmark_passages(docs, items.limit(0)).first().n_hit == 0
    assert contamination.benchmark_passages(no_documents(spark), items).count() == 0


def test_query_over_a_folder(spark, sf0001):
    benchmark = spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()
    patterns = {w: set() for r in benchmark for w in windows(WORD.findall(fold(r.text)))}
    for r in benchmark:
        for w in windows(WORD.findall(fold(r.text))):
            patterns[w].add(str(r.item_id))
    got = {r.doc_id: r for r in queries.contaminated_documents(spark, sf0001).collect()}
    docs = queries.documents(spark, sf0001).collect()
    assert len(got) == len(docs)
    for r in docs:
        words, items = WORD.findall(fold(r.text)), set()
        for w in windows(words):
            items |= patterns.get(w, set())
        assert (got[r.doc_id].n_words, got[r.doc_id].n_items) == (len(words), len(items))
        assert got[r.doc_id].contaminated == bool(items)

"""The production queries over a small folder: which documents nothing is learned from, and the whole pipeline."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from chargeflow.llm import language_model, queries


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    return {r.doc_id: r for r in queries.documents(spark, sf0001).collect()}


def remainder(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


@pytest.mark.parametrize("query, parts, part", [
    (queries.document_languages, 5, 0), (queries.document_likelihoods, 7, 2), (queries.document_toxicity, 4, 2)])
def test_held_out_documents(spark, sf0001, docs, query, parts, part):
    got = query(spark, sf0001).collect()
    assert sorted(r.doc_id for r in got) == sorted(docs)
    assert all(r.held_out == (remainder(r.doc_id, parts) == part) for r in got)


def test_nothing_is_learned_from_held_out_documents(spark, sf0001, docs, monkeypatch):
    learned = []
    learn = language_model.learn_language_model
    monkeypatch.setattr(language_model, "learn_language_model", lambda df: learned.append(df) or learn(df))
    queries.document_likelihoods(spark, sf0001)
    assert {r.doc_id for r in learned[0].select("doc_id").collect()} == {i for i in docs if remainder(i, 7) != 2}


def test_languages_of_held_out_documents(spark, sf0001, docs):
    held = [r for r in queries.document_languages(spark, sf0001).collect() if r.held_out and docs[r.doc_id].lang]
    assert sum(r.lang_pred == docs[r.doc_id].lang for r in held) >= 0.9 * len(held)


def test_pipeline(spark, sf0001, docs):
    left, columns = queries.documents(spark, sf0001), list(next(iter(docs.values())).asDict())
    sizes = [left.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.materialize(stage(spark, left, sf0001), "stage")
        assert left.columns == columns
        sizes.append(left.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.5 * sizes[0]
    kept = [r.asDict() for r in left.collect()]
    assert all(r == docs[r["doc_id"]].asDict() for r in kept)  # stages drop rows and change none
    assert max(Counter((r["text"] or "").lower() for r in kept).values()) == 1
    pieces = corpus_pipeline.run(spark, sf0001).collect()
    assert {p.doc_id for p in pieces} == {r["doc_id"] for r in kept}
    placed = Counter()
    for p in pieces:
        placed[p.doc_id] += p.length
    assert all(placed[p.doc_id] == p.doc_tokens for p in pieces)

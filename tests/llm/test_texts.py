"""Operators on single texts, tokens and models, on small odd tables."""

import math
import os
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chargeflow.llm import bpe, language, language_model, lengths, licenses, packing, toxicity
from tests.llm.frames import TEXTS, fold, no_documents, odd_documents


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_language(spark):
    samples = [(k, t, lang, None) for k, (t, lang) in enumerate(
        [("the cat and the dog went to the house", "en"), ("der hund und die katze gehen nach hause", "de")] * 4)]
    taught = spark.createDataFrame(samples, "doc_id long, text string, lang string, source string")
    profiles = language.learn_profiles(taught)
    got = {r.text: r for r in language.identify_language(taught.union(spark.createDataFrame(
        [(90, "the house and the cat", None, None), (91, "die katze und der hund", None, None), (92, "12 + 3", "en", None),
         (93, None, "en", None)], taught.schema)), profiles).collect()}
    assert got["the house and the cat"].lang_pred == "en" and got["die katze und der hund"].lang_pred == "de"
    assert (got["12 + 3"].lang_pred, got["12 + 3"].score, got[None].lang_pred) == ("und", 0.0, "und")
    odd = odd_documents(spark)
    assert set(language.identify_language(odd, profiles).columns) == set(odd.columns)
    left = language.drop_unidentified(odd, profiles)
    assert left.columns == odd.columns and {6, 7, 8}.isdisjoint({r.doc_id for r in left.collect()})
    none = language.learn_profiles(no_documents(spark))
    assert {r.lang_pred for r in language.identify_language(odd, none).collect()} == {"und"}


def test_copies_teach_a_language_once(spark):
    texts = ["the cat and the dog", "went to the house", "zzz qqq xxx"]
    schema = "text string, lang string"
    once = spark.createDataFrame([(t, "en") for t in texts], schema)
    often = once.union(spark.createDataFrame([(texts[2], "en")] * 5000 + [("der hund und die katze", "de")] * 5000, schema))
    profiles = language.learn_profiles(often)
    assert profiles.languages == ("de", "en")
    assert np.allclose(profiles.vectors[1], language.learn_profiles(once).vectors[0], atol=1e-5)


def test_every_labelled_text_teaches_its_language(spark):
    random = np.random.default_rng(3)
    texts = ["".join(chr(97 + k) for k in random.integers(0, 26, 12)) for _ in range(6000)]  # made up, not a language
    profiles = language.learn_profiles(spark.createDataFrame([(t, "x") for t in texts], "text string, lang string"))
    total = language.text_vectors(texts)[0].sum(axis=0, dtype=np.float64)
    assert np.allclose(profiles.vectors[0], total / np.linalg.norm(total), atol=1e-5)


def test_languages_of_many_texts_take_little_memory():
    random = np.random.default_rng(5)
    letters = "".join(chr(97 + k) for k in random.integers(0, 26, 2_000_000))  # made up, not a language
    texts = [letters[k:k + 2000] for k in range(0, len(letters), 2000)] + [None, "", "12"]
    language.text_vectors(texts[:1])
    tracemalloc.start()
    vectors, counted = language.text_vectors(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 80_000_000
    assert list(counted) == [2000] * 1000 + [0] * 3 and not vectors[1000:].any()
    assert all(np.allclose(vectors[k], language.text_vectors([texts[k]])[0][0], atol=1e-5) for k in (0, 124, 125, 999))


def test_short_texts_in_a_script_with_many_letters_stay(spark):
    random = np.random.default_rng(1)
    falling = lambda n: 1 / np.arange(1, n + 1) / (1 / np.arange(1, n + 1)).sum()
    words = ["".join(chr(0x4E00 + c) for c in random.choice(3000, random.integers(1, 4), p=falling(3000))) for _ in range(8000)]
    text = lambda n: "".join(words[k] for k in random.choice(8000, n, p=falling(8000)))[:n]  # made up, not a language
    schema = "doc_id long, text string, lang string"
    taught = spark.createDataFrame([(k, text(int(n)), "x") for k, n in enumerate(random.integers(200, 1000, 600))], schema)
    profiles = language.learn_profiles(taught)
    new = spark.createDataFrame([(k, text(210), None) for k in range(200)] + [(900, "spam " * 100, None)], schema)
    kept = {r.doc_id for r in language.drop_unidentified(new, profiles).collect()}
    assert len(kept) >= 196 and 900 not in kept


def test_byte_level_tokens_equal_the_library(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in bpe.encode_texts(odd_documents(spark), path, decoded=True).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(no_documents(spark), path).count() == 0


def test_licenses(spark):
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(
        [(1, "x CC BY-NC 4.0 and cc-by"), (2, "under the GNU General Public\nLicense, version 3"), (3, "ecc by"), (4, None),
         (5, "SPDX-License-Identifier: BSD-3-Clause")], "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (
        9, 2, 1, 7, "cc-by,cc-by-nc")
    assert (got[2].base_labels, got[2].labels) == ("gpl", "gpl,gpl-3.0")
    assert (got[3].n_base, got[3].first_word, got[3].labels, got[4].n_words) == (0, None, "", 0)
    assert got[5].labels == "bsd-3-clause" and got[5].score > 0.9
    assert len(licenses.rules()) > 200 and licenses.scan_licenses(no_documents(spark)).count() == 0


@pytest.mark.parametrize("text, labels", [
    ("GNU GPL v3", "gpl-3.0"), ("LGPL v2.1", "lgpl-2.1"), ("the GPL, version 2", "gpl-2.0"), ("MPL-2.0", "mpl-2.0"),
    ("SPDX-License-Identifier: MIT", "mit"), ("// SPDX-License-Identifier: MPL-2.0", "mpl-2.0"),
    ("SPDX-License-Identifier: ISC\nint x;", "isc"), ("SPDX-License-Identifier: (ISC OR GPL-2.0-or-later)", "gpl-2.0,isc"),
    ('{"license": "ISC"}', "isc"), ("er kam mit dem Zug", ""),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    ("Permission to use, copy, modify, and/or distribute this software for any\n * purpose with or without fee is hereby "
     "granted, provided that", "isc"),
    ("Redistribution and use in source and binary forms, with or without", "bsd"),
    ("Redistribution and use in source and binary forms are permitted provided that: 1. x 2. y 3. Neither the name of",
     "bsd-3-clause"),
    ("Redistribution and use in source and binary forms: 3. All advertising materials mentioning features 4. Neither the name "
     "may not be used to endorse or promote products derived from", "bsd-4-clause"),
    ("under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of "
     "the License, or (at your option) any later version", "gpl,gpl-3.0"),
])
def test_licenses_in_common_forms(text, labels):
    batch = pa.RecordBatch.from_pydict({"text": [text, "no terms at all"]})
    assert licenses._scan("text")(batch)[5].to_pylist() == [labels, ""]


def test_language_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 16)  # most words are looked up in the table
    docs = odd_documents(spark)
    words = [[w for w in re.split("[ \t-\r]+", fold(t)) if w] + ["</s>"] for _, t, *_ in TEXTS]
    counts = Counter(w for (_, _, lang, _), t in zip(TEXTS, words) if lang == "en" for w in t)
    total, distinct = sum(counts.values()), len(counts)
    model = language_model.learn_language_model(docs.where("lang = 'en'"))
    assert (model.tokens, model.vocabulary) == (total, distinct)
    got = sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6))
                 for r in language_model.score_texts(docs, model).collect())
    assert got == sorted((str(i), len(t), sum(counts[w] > 0 for w in t),
                          round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in t), 6))
                         for (i, *_), t in zip(TEXTS, words))
    scores = lambda: sorted((str(r.doc_id), r.n_tokens, r.score) for r in language_model.score_texts(docs, model).collect())
    near = scores()
    monkeypatch.setattr(language_model, "FILTER_BYTES", 0)  # all questions go to the filter's segments
    monkeypatch.setattr(language_model, "ASKED", 50)
    assert [x[2] for x in scores()] == pytest.approx([x[2] for x in near], rel=1e-12)
    empty = language_model.learn_language_model(no_documents(spark))
    assert {r.n_known for r in language_model.score_texts(docs, empty).collect()} == {0}


def test_packing(spark):
    path = tokenizer_path("word_bpe_49k.json")
    library, tokens = Tokenizer.from_file(path), defaultdict(list)
    for doc_id, text, *_ in TEXTS:
        tokens[doc_id].append([*library.encode(text or "", add_special_tokens=False).ids, 1])
    pieces = packing.pack_documents(odd_documents(spark).repartition(3), path).collect()
    sequences = defaultdict(list)
    for p in pieces:
        whole = {tuple(t) for t in tokens[p.doc_id] if len(t) == p.doc_tokens}
        assert p.ids_crc32 in {zlib.crc32(np.array(t[p.start:p.start + p.length], "<u4").tobytes()) for t in whole}
        sequences[p.sequence_id].append((p.offset, p.length))
    assert sum(p.length for p in pieces) == sum(len(t) for own in tokens.values() for t in own)
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [a for a, _ in sorted(own)] == [0, *ends[:-1]] and int(ends[-1]).bit_count() == 1 and ends[-1] <= 2048
    assert packing.pack_documents(no_documents(spark), path).count() == 0


def test_word_tokens_equal_the_library():
    path = tokenizer_path("word_bpe_49k.json")
    library, random = Tokenizer.from_file(path), np.random.default_rng(4)
    with open(path, encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    signs = [*"abcXYZ019 '.,-é\xa0\x85\x1c\x1d\x1f\0\n\tßŁΣ日", "<|", "'s", " jumps over it ", "<|endoftext|>"]
    texts = ["some text\x1cwith a separator", "jumps over it", *("".join(random.choice(signs, 30)) for _ in range(3000))]
    for k in range(0, len(texts), 100):  # neighbours in a batch must not change each other
        for text, ids in zip(texts[k:], encoder.encode(texts[k:k + 100])):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_sequences_follow_the_mixture():
    mixer = packing.Mixer({"a": 0.75, "b": 0.25}, 0)
    for k in range(400):
        for source in "ab":
            mixer.add(source, k if source == "a" else -k - 1, 0, b"\1\0\0\0" * 100, 100)
    mixer.pack(leave=40_000)
    placed = Counter()
    for doc_id, _, length, *_ in mixer.done:
        placed["a" if doc_id >= 0 else "b"] += length
    assert placed["a"] / placed.total() == pytest.approx(0.75, abs=0.02)


def test_every_sequence_holds_the_mixture_of_sorted_rows(spark, monkeypatch):
    monkeypatch.setattr(packing, "TASK_TEXT", 400_000)
    sizes = {"a": [9000] * 10, "b": [40] * 1000, "c": [300] * 100}  # words of each text
    rows = [(1000 * k + n, "cat " * words, source) for k, (source, own) in enumerate(sizes.items(), 1)
            for n, words in enumerate(own)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "doc_id long, text string, source string")
    sequences = defaultdict(Counter)
    for p in packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json")).collect():
        sequences[p.sequence_id]["a" if p.doc_id < 2000 else "c" if p.doc_id >= 3000 else "b"] += p.length
    whole = [own for own in sequences.values() if own.total() == 2048]
    total = sum(sequences.values(), Counter())
    assert total == {"a": 90_010, "b": 41_000, "c": 30_100} and len(whole) > 70
    for own in whole:
        assert all(own[s] / 2048 == pytest.approx(total[s] / total.total(), abs=0.05) for s in "abc")


def test_length_histogram(spark):
    sizes = [0, 3, 3, 10]
    table = spark.createDataFrame([(n,) for n in [*sizes, None]], "n_tokens long")
    rows = {r.context_limit: r for r in lengths.length_histogram(table).collect()}
    assert set(rows) == {0, 3, 10}
    for limit, r in rows.items():
        assert r.truncated_tokens == sum(min(n, limit) for n in sizes)
        assert (r.docs_within, r.docs_over) == (sum(n <= limit for n in sizes), sum(n > limit for n in sizes))
        assert r.quantile == sum(n <= limit for n in sizes) / 4
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    for r in lengths.encoded_lengths(odd_documents(spark), tokenizer_path("byte_bpe_50k.tiktoken")).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)


def test_lengths_of_texts_with_long_blanks(monkeypatch):
    with open(tokenizer_path("byte_bpe_50k.tiktoken"), "rb") as f:
        count = lengths.counter(f.read())
    assert count("a" + " " * 1_000_000 + "b") > 100_000
    random = np.random.default_rng(5)
    texts = ["".join(random.choice([" ", "\n", "  ", "a", "1", "é", "."], 40)) for _ in range(2000)]
    plain = [count(t) for t in texts]
    monkeypatch.setattr(lengths, "LONG_BLANK", re.compile(r"\s{2,}"))
    assert [count(t) for t in texts] == plain


def test_detections_are_resolved_like_a_search_of_all_pairs():
    random = np.random.default_rng(6)
    rule = [licenses.Rule(str(k), b"", re.compile(b""), k % 3, 0.5, k == 4) for k in range(5)]
    for _ in range(300):
        found = [licenses.Detection(int(a), int(a + n), rule[k]) for a, n, k in random.integers(0, (12, 6, 5), (12, 3))]
        order = sorted(found, key=lambda d: (-d.rule.priority, d.start - d.end))
        kept = []
        for d in order:
            if d.rule.base or not any(k.start <= d.start and d.end <= k.end for k in kept if not k.rule.base):
                kept.append(d)
        assert licenses.resolve(found) == kept
    batch = pa.RecordBatch.from_pydict({"text": ["all rights reserved " * 100_000]})
    assert licenses._scan("text")(batch)[0].to_pylist() == [300_000]


def test_long_texts_teach_toxicity_by_passages(spark):
    text = " ".join(f"w{k}" for k in range(20_000))
    rows = spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string")
    drawn = {r.doc_id: r.t for r in rows.select("doc_id", toxicity.passages("text", "doc_id").alias("t")).collect()}
    own = [int(w[1:]) for w in drawn[1].split()[1:-1] if w[1:].isdigit()]
    assert drawn[2] == "short" and len(drawn[1]) == toxicity.SAMPLE_LENGTH + toxicity.PASSAGES - 1
    assert min(own) < 4000 and max(own) > 17_000


def test_toxicity(spark):
    random = np.random.default_rng(0)

    def text(toxic):
        words = [f"w{k}" for k in random.integers(0, 300, 60)]
        return " ".join(words[:30] + ["vilest"] * int(toxic) + words[30:])  # a made-up insult
    labels = np.arange(600) % 3 == 0
    scorer = toxicity.train(pa.array([text(x) for x in labels]), labels)
    held = np.arange(90) % 2 == 0
    assert ((scorer.texts(pa.array([text(x) for x in held])) >= toxicity.THRESHOLD) == held).mean() > 0.9
    insult = text(True) + " übel"
    small, title, capitals = scorer.texts(pa.array([insult, insult.title(), insult.upper()]))
    assert small == title == capitals >= toxicity.THRESHOLD
    doubled = [text(True).replace("vilest", "vvilest") for _ in range(20)]  # made up too
    assert (scorer.texts(pa.array(doubled)) >= toxicity.THRESHOLD).mean() > 0.8
    plain, *forms = toxicity.word_inputs(pa.array(["worthless w*rthless woorthless w0rthless"]))[0]
    assert all((plain == form).any() for form in forms)
    both = toxicity.word_inputs(pa.array(["ends in *", "a*b", "*starts"]))[0]
    alone = [toxicity.word_inputs(pa.array([t]))[0] for t in ("ends in *", "a*b", "*starts")]
    assert (both == np.concatenate(alone)).all() and len(both) == 4
    scored = toxicity.score_toxicity(odd_documents(spark), scorer).collect()
    assert {r.score for r in scored if r.doc_id in (6, 7, 8)} == {0.0} and len(scored) == len(TEXTS)
    nothing = toxicity.learn_toxicity(odd_documents(spark), no_documents(spark).selectExpr("doc_id", "1 AS toxic"))
    assert {r.predicted for r in toxicity.score_toxicity(odd_documents(spark), nothing).collect()} == {0}


def test_gradients_of_the_network():
    random, network = np.random.default_rng(1), toxicity.Network()
    for name, w in network.weights.items():
        network.weights[name] = w.astype(np.float64)
    network.vectors = network.vectors.astype(np.float64)
    inputs = random.integers(0, 50, (40, 3))
    place = toxicity.places(np.array([0, 10]), np.array([25, 40]), 40)
    labels, even = np.array([1.0, 0.0]), np.ones(2)

    def loss():
        chance = 1 / (1 + np.exp(-network.score(network.project(inputs), place)[0]))
        return -np.mean(labels * np.log(chance) + (1 - labels) * np.log(1 - chance))

    slopes, _, _ = network.gradients(inputs, place, labels, even)
    for name in ("forward", "backward", "attention", "out", "inputs"):
        weight = network.weights[name].reshape(-1)
        before = weight[3]
        weight[3] = before + 0.01
        up = loss()
        weight[3] = before - 0.01
        assert (up - loss()) / 0.02 == pytest.approx(slopes[name].reshape(-1)[3], rel=0.05, abs=1e-4)
        weight[3] = before

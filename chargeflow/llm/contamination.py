"""Passages of benchmark items inside documents.

Items and documents are normalised alike: A-Z become small letters, and words are runs of letters and digits; all other signs
only part them. Every window of ten consecutive words of an item becomes a pattern of one Aho-Corasick automaton, an item with
fewer words a single pattern. The automaton reads each document once and reports every place where a pattern stands. Its
letters are whole words, so it stays small: a word of the items has a number, any other word of a document is number 0,
which no pattern holds. Places map back to the text's own characters.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.batches import add_columns
from chargeflow.llm.licenses import WORD_BYTES
from chargeflow.llm.words import FOLD, find_words, hash_words, text_bytes
from chargeflow.plans.workspace import materialize

WIDTH = 10
#: Patterns of one automaton, about. They have at most a million words, which bounds the table that all workers get and the
#: numbers that words need. More patterns take several readings of the documents.
PATTERNS = 100_000
#: Words are spelt as one character each, from here on: after the surrogates, which no string may hold.
_OTHER = 0xE000

_HITS = ("n_words bigint, n_hit bigint, item_ids array<string>, "
         "passages array<struct<word: bigint, words: bigint, start: bigint, length: bigint>>")


def text_words(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Bytes of all texts, where each text begins, its words' starts and ends, and each text's first word."""
    data, offsets = text_bytes(column)
    data = FOLD[data]
    return data, offsets, *find_words(data, offsets, WORD_BYTES)


def _windows(column: pa.Array, width: int) -> pa.Array:
    """For each item the lists of word hashes that are its windows."""
    data, _, starts, ends, first = text_words(column)
    hashes = hash_words(data, starts, ends).view(np.int64)
    words = np.diff(first)
    counts = np.where(words >= width, words - width + 1, np.minimum(words, 1))
    begins = np.concatenate(([0], np.cumsum(counts)))
    place = np.arange(begins[-1]) - np.repeat(begins[:-1], counts) + np.repeat(first[:-1], counts)
    size = np.repeat(np.minimum(words, width), counts)
    bounds = np.concatenate(([0], np.cumsum(size)))
    inside = np.arange(bounds[-1]) - np.repeat(bounds[:-1], size) + np.repeat(place, size)
    windows = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes[inside]))
    return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), windows)


class Automaton:
    """Patterns of word hashes with the items that hold them; a worker builds it at its first use."""

    def __init__(self, patterns: dict[tuple[int, ...], list[str]]):
        self.sizes = np.array([len(p) for p in patterns], np.int64)
        self.items = list(patterns.values())
        words = np.array([w for p in patterns for w in p], np.int64)
        self.known = np.unique(words)
        self.spelt = self.spell(words)
        self.machine = None

    def spell(self, hashes: np.ndarray) -> np.ndarray:
        """One character for each word."""
        if not len(self.known):
            return np.full(len(hashes), _OTHER, "<u4")
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at + _OTHER + 1, _OTHER).astype("<u4")

    def find(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The last letter and the pattern of every occurrence."""
        if not self.items:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        if self.machine is None:
            self.machine = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            spelt, end = self.spelt.tobytes().decode("utf-32-le"), np.cumsum(self.sizes).tolist()
            for k, size in enumerate(self.sizes.tolist()):
                self.machine.add_word(spelt[end[k] - size:end[k]], k)
            self.machine.make_automaton()
        found = np.array(list(self.machine.iter(letters.tobytes().decode("utf-32-le"))), np.int64).reshape(-1, 2)
        return found[:, 0], found[:, 1]


def _scan(automaton: Automaton, text: str, known: bool) -> Callable[[pa.RecordBatch], list[pa.Array]]:
    """Finds passages; with ``known``, joins them with those that an earlier reading found."""

    def scan(batch: pa.RecordBatch) -> list[pa.Array]:
        data, offsets, starts, ends, first = text_words(batch.column(text))
        own = np.repeat(np.arange(batch.num_rows), np.diff(first))
        # After each text comes a letter that no pattern holds.
        letters = np.full(len(starts) + batch.num_rows, _OTHER, "<u4")
        letters[np.arange(len(starts)) + own] = automaton.spell(hash_words(data, starts, ends).view(np.int64))
        last, pattern = automaton.find(letters)
        row = np.searchsorted(first[1:] + np.arange(batch.num_rows), last)
        end = last - row + 1
        begin = end - automaton.sizes[pattern]
        items = [set() for _ in range(batch.num_rows)]
        for r, k in set(zip(row.tolist(), pattern.tolist())):
            items[r].update(automaton.items[k])
        if known:
            for ids, more in zip(items, batch.column("_item_ids").to_pylist()):
                ids.update(more)
            before = [(first[r] + p["word"], p["words"]) for r, found in enumerate(batch.column("_passages").to_pylist())
                      for p in found]
            place, words = np.array(before, np.int64).reshape(-1, 2).T
            begin, end = np.append(begin, place), np.append(end, place + words)

        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, begin, 1)
        np.add.at(change, end, -1)
        hit = np.cumsum(change[:-1]) > 0
        opens, closes = hit.copy(), hit.copy()
        opens[1:] &= ~hit[:-1] | (own[1:] != own[:-1])
        closes[:-1] &= ~hit[1:] | (own[1:] != own[:-1])
        opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
        characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        start = characters[starts[opens]]
        fields = [opens - first[own[opens]], closes + 1 - opens, start - characters[offsets[own[opens]]],
                  characters[ends[closes] - 1] + ((data[ends[closes] - 1] & 0xC0) != 0x80) - start]
        passages = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(own[opens], np.arange(batch.num_rows + 1)), pa.int32()),
            pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["word", "words", "start", "length"]))
        n_hit = np.diff(np.concatenate(([0], np.cumsum(hit)))[first])
        return [pa.array(np.diff(first)), pa.array(n_hit), pa.array([sorted(i) for i in items], pa.list_(pa.string())), passages]

    return scan


def benchmark_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", width: int = WIDTH, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with the passages that they share with benchmark items.

    Adds ``n_words``; ``n_hit``, the words in any window of ``width`` words of an item; ``item_ids``, the items (as text,
    sorted) with such windows; and ``passages``, the stretches of these words as (word, words) from word 0 and as (start, length)
    in characters from 0 of the original text. An item of fewer words is one window; one without words or id matches nothing.
    A null text has no words. Columns of these names are replaced, and those in ``drop`` go.
    """
    found = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("id IS NOT NULL")
    windows = add_columns(found, "windows array<array<bigint>>",
                          lambda: lambda batch: [_windows(batch.column("text"), width)], drop=("text",))
    windows = materialize(windows.select("id", F.explode("windows").alias("words")).distinct(), "windows")
    readings = max(1, math.ceil(windows.count() / PATTERNS))
    for k in range(readings):
        patterns = defaultdict(list)
        for row in windows.where(F.pmod(F.xxhash64("id", "words"), F.lit(readings)) == k).collect():
            patterns[tuple(row.words)].append(row.id)
        automaton = docs.sparkSession.sparkContext.broadcast(Automaton(patterns))
        if k:
            docs = materialize(docs, "passages").withColumnsRenamed({"item_ids": "_item_ids", "passages": "_passages"})
        last = drop if k == readings - 1 else ()
        docs = add_columns(docs, _HITS, lambda automaton=automaton, known=k > 0: _scan(automaton.value, text, known), text,
                           ("_item_ids", "_passages", *last) if k else last)
    return docs

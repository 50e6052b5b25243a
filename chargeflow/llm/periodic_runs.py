"""Passages that repeat a pattern of words again and again, such as looping output or copied list entries.

A run is a stretch of consecutive words with smallest period q (words q apart are equal) that holds the pattern at least
twice and goes on as far as the period does. Its first and second reading of the pattern start a pair of equal stretches that
can't be lengthened on either side: a maximal pair whose distance is at most the length of the stretch. Conversely each such
pair is a run, so listing pairs is enough and no stretch is ever extended word by word.

Pairs come from the tree of common-prefix (LCP) intervals of the text's suffix array. It is walked from the bottom up, and every
interval lists its places in order, each with the class of its left word. Where two intervals join, places from both sides
that follow each other are compared: a run's second reading is always the next place of the stretch. Words that aren't part of
a stretch long enough to matter are left out before the sorting, so that ordinary prose costs little.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chargeflow.llm.batches import add_columns
from chargeflow.llm.words import NOT_SPACE, find_words, hash_words, mix, runs, text_bytes

#: The fewest words of a run.
LEAST_WORDS = 12


def repeated_places(hashes: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """Whether each word lies in a stretch of ``width`` words that its text holds more than once."""
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(hashes) >= width:
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        whole = np.flatnonzero(text[width - 1:] == text[:len(text) - width + 1])
        keys = mix(runs(hashes, width)[whole] + mix(text[whole].astype(np.uint64)))
        order = np.argsort(keys, kind="stable")
        equal = keys[order][1:] == keys[order][:-1]
        again = np.zeros(len(whole), dtype=bool)
        again[order[1:]] = equal
        again[order[:-1]] |= equal
        np.add.at(covered, whole[again], 1)
        np.add.at(covered, whole[again] + width, -1)
    return np.cumsum(covered[:-1]) > 0


def suffix_order(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of a sequence of integers, and the common prefix of each suffix with the one before it.

    Ranks of prefixes double in length until all differ; the ranks of all lengths then give the common prefixes.
    """
    size = len(letters)
    levels = [np.unique(letters, return_inverse=True)[1].astype(np.int64)]
    while True:
        rank, step = levels[-1], 1 << (len(levels) - 1)
        follow = np.zeros(size, np.int64)
        follow[:max(0, size - step)] = rank[step:] + 1
        keys = rank * (size + 1) + follow
        order = np.argsort(keys, kind="stable")
        new = np.concatenate(([0], np.cumsum(keys[order][1:] != keys[order][:-1])))
        if new[-1] == size - 1:
            break
        levels.append(np.empty(size, np.int64))
        levels[-1][order] = new
    common = np.zeros(size, np.int64)
    left, right = order[:-1].copy(), order[1:].copy()
    for k in range(len(levels) - 1, -1, -1):
        inside = np.flatnonzero((left < size) & (right < size))
        same = inside[levels[k][left[inside]] == levels[k][right[inside]]]
        common[same + 1] += 1 << k
        left[same] += 1 << k
        right[same] += 1 << k
    return order, common


def maximal_pairs(order: np.ndarray, common: np.ndarray, left_word: list[int], least: int) -> list[tuple[int, int, int]]:
    """(place, next place, length) of equal stretches that overlap or touch, have at least ``least`` words together
    and can't be lengthened. ``left_word`` is the class of the word before each place."""
    found = []

    def join(length: int, one: list[int], two: list[int]) -> list[int]:
        """Places of both lists in order; reports pairs of neighbours from different lists."""
        if len(one) < len(two):
            one, two = two, one
        for place in two:
            at = bisect_left(one, place)
            for a, b in ((one[at - 1], place) if at else (0, 0), (place, one[at]) if at < len(one) else (0, 0)):
                if 0 < b - a <= length and b - a + length >= least and left_word[a] != left_word[b]:
                    found.append((a, b, length))
        if len(two) * 16 < len(one):
            for place in two:
                insort(one, place)
            return one
        return sorted(one + two)

    shortest = (least + 1) // 2
    waiting: list[tuple[int, list[int]]] = []
    places: list[int] = []
    for place, length in zip(order.tolist(), common.tolist()):
        while waiting and waiting[-1][0] >= max(length, shortest):
            places = join(*waiting.pop(), places)
        if length >= shortest:
            waiting.append((length, places))
        places = [place]
    while waiting:
        places = join(*waiting.pop(), places)
    return found


def find_runs(hashes: np.ndarray, first: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Runs of all texts as rows (first word, words, period), by first word and period.

    ``hashes`` are those of the words of all texts and ``first`` the number of each text's first word.
    """
    inside = repeated_places(hashes, first, (least + 1) // 2)
    if not inside.any():
        return np.zeros((0, 3), np.int64)
    # Stretches of one text that lie side by side, with a sign of its own after each one.
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = first[1:-1][first[1:-1] < len(hashes)]
    begins[cuts] = inside[cuts]
    words = np.flatnonzero(inside)
    text = np.searchsorted(first, words, "right") - 1
    letters = np.unique(mix(hashes[words] + mix(text.astype(np.uint64))), return_inverse=True)[1].astype(np.int64)
    ends = np.append(np.flatnonzero(begins[words])[1:], len(words))
    letters = np.insert(letters, ends, len(words) + np.arange(len(ends)))
    origin = np.insert(words, ends, -1)
    before = np.where(np.isin(origin, first), np.uint64(0), hashes[origin - 1])
    pairs = maximal_pairs(*suffix_order(letters), before.tolist(), least)
    if not pairs:
        return np.zeros((0, 3), np.int64)
    one, two, length = np.array(pairs, np.int64).T
    found = np.stack((origin[one], length + two - one, two - one), axis=1)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    shortest = np.ones(len(found), dtype=bool)  # of equal stretches, the one with the smallest period
    shortest[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[shortest]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _runs_and_rest(column: pa.Array, least: int) -> list[pa.Array]:
    data, offsets = text_bytes(column)
    starts, ends, first = find_words(data, offsets, NOT_SPACE)
    found = find_runs(hash_words(data, starts, ends), first, least)
    text = np.searchsorted(first, found[:, 0], "right") - 1
    bounds = pa.array(np.searchsorted(text, np.arange(len(first))), pa.int32())
    fields = [pa.array(v) for v in (found[:, 0] - first[text], found[:, 1], found[:, 2])]
    listed = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))

    dropped = np.zeros(len(starts) + 1, np.int64)
    np.add.at(dropped, found[:, 0] + found[:, 2], 1)
    np.add.at(dropped, found[:, 0] + found[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
    own = np.searchsorted(first, kept, "right") - 1
    # A kept word keeps its bytes and, if another one follows in its text, the white space right after it.
    followed = np.zeros(len(own), dtype=bool)
    followed[:-1] = own[1:] == own[:-1]
    change = np.zeros(len(data) + 1, np.int8)
    change[starts[kept]] += 1
    stop = ends[kept] + followed
    np.add.at(change, stop, -1)
    inside = np.cumsum(change[:-1], dtype=np.int8) > 0
    data = data.copy()
    data[ends[kept[followed]]] = 32
    length = np.concatenate(([0], np.cumsum(inside)))[offsets]
    rest = pa.Array.from_buffers(pa.large_string(), len(column),
                                 [None, pa.py_buffer(length.astype(np.int64)), pa.py_buffer(data[inside])])
    return [listed, rest.cast(pa.string())]


def collapse_runs(df: DataFrame, text: str = "text", least: int = LEAST_WORDS, drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the runs of each text and the text without their repetitions.

    Adds ``runs``, an array of (start, length, period) in words from 0, by start and period, and ``collapsed``: the words
    outside any run or in its first reading, joined by one blank. Words are what stands between blanks, tabs and line
    breaks; capitals count. A run has at least ``least`` words and two readings of its pattern. A null or blank text has no
    runs and collapses to an empty one. Columns of these names are replaced, and those in ``drop`` go.
    """
    return add_columns(df, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string",
                       lambda: lambda batch: _runs_and_rest(batch.column(text), least), text, drop)

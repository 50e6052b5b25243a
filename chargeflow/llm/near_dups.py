"""Near-duplicate texts by SetSketch registers and exact checks on word shingles.

1. Each text's set of five-word shingles becomes a sketch: in every register the smallest of the set's random values,
   truncated to a power of ``BASE``. Sketches of two sets merge by the larger register, and equal registers
   tell of similar sets.
2. Texts with equal sets form one class, and only one text of it goes on.
3. Texts that agree in all registers of a band meet. The likelihood of their larger, smaller and equal registers gives
   their similarity. Pairs that may be similar enough form candidate groups.
4. In each candidate group the whole sets are compared, and true links join the texts.

Large bands and groups are split into blocks, so no task holds one whole. A few texts join every block, and only texts that
these don't connect with most others of their group meet the other blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.links import grouped, linked_members, lookup, sorted_groups
from chargeflow.llm.words import hashed_texts, shingles, slices
from chargeflow.plans.workspace import materialize, ship_package

WIDTH = 5
#: Bands times registers in each; at a similarity of 0.85 a pair misses all bands once in about 6000 times.
BANDS, ROWS = 20, 6
REGISTERS = BANDS * ROWS
#: Registers count powers of BASE from RATE down.
BASE, RATE, TOP = 1.05, 20.0, 2**15 - 1
#: Estimates may fall short of the wanted similarity by so much: four deviations of the estimate.
SLACK = 0.13
#: Texts of a band's block, and shingles of a candidate group's block.
BLOCK_TEXTS, BLOCK_SHINGLES = 3000, 1_000_000


def register_factors() -> np.ndarray:
    """An odd factor for each register; it deals a shingle's hash anew."""
    return np.random.default_rng(11).integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def registers(smallest: np.ndarray) -> np.ndarray:
    """Registers from the smallest 64-bit value in each: exponential values, truncated to powers of BASE."""
    values = -np.log1p(-(smallest.astype(np.float64) + 0.5) / 2.0**64)
    steps = np.floor(1 - np.log(np.maximum(values, 1e-300) / RATE) / np.log(BASE))
    return np.clip(steps, 0, TOP).astype(np.int16)


def sketch(elements: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The registers of a set of hashes that is not empty."""
    smallest = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(elements), 512):
        np.minimum(smallest, (elements[k:k + 512, None] * factors).min(axis=0), out=smallest)
    return registers(smallest)


def likely_similarity(above: np.ndarray, below: np.ndarray, count_a: int, count_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of set A with each B, given how many registers of A are above and below B's.

    The chance that A's register is the larger one is p(u - v J), with u and v the shares of the set sizes
    and p(x) = -log_b(1 - x (b - 1) / b). The likelihood is taken on a grid of 1/100.
    """
    out = np.zeros(len(above))
    grid = np.arange(101)[:, None] / 100
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
    for k in range(0, len(above), 5000):
        part = slice(k, k + 5000)
        u = count_a / (count_a + count_b[part])
        v = 1 - u
        larger, smaller = chance(u - v * grid), chance(v - u * grid)
        value = (above[part] * np.log(larger) + below[part] * np.log(smaller)
                 + (REGISTERS - above[part] - below[part]) * np.log(np.maximum(1 - larger - smaller, 1e-12)))
        value[grid > np.minimum(u / v, v / u) + 0.01] = -np.inf
        out[part] = value.argmax(axis=0) / 100
    return out


def reachable(n: int, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``n`` items the first one it reaches by links.

    ``linked(front, rest)`` tells for each item of ``rest`` whether it links with one of ``front``. What is reached once
    is not compared again, so groups whose members all resemble one of them take one pass.
    """
    root = np.arange(n)
    rest = np.arange(n)
    while len(rest) > 1:
        start, rest = rest[0], rest[1:]
        waiting = np.array([start])
        while len(waiting) and len(rest):
            front, waiting = waiting[:64], waiting[64:]
            hit = linked(front, rest)
            root[rest[hit]] = start
            waiting = np.concatenate((waiting, rest[hit]))
            rest = rest[~hit]
    return root


def shared_counts(sets: list[np.ndarray]) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Sizes of the intersections of sets: a function of two arrays of set numbers.

    Elements that only one set has can't be shared and are left out; the others become columns.
    """
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[place] > 1
    column = np.cumsum(count > 1)[place[common]] - 1
    order = np.argsort(column, kind="stable")
    holders, column = owner[common][order], column[order]
    ends = np.searchsorted(column, np.arange((count > 1).sum() + 1))
    begins = np.concatenate(([0], np.cumsum(np.bincount(owner[common], minlength=len(sets)))))
    columns = (np.cumsum(count > 1)[place[common]] - 1).astype(np.int64)

    def shared(front: np.ndarray, rest: np.ndarray) -> np.ndarray:
        out = np.zeros((len(front), len(rest)), np.int64)
        for k, item in enumerate(front):
            own = columns[begins[item]:begins[item + 1]]
            lengths = ends[own + 1] - ends[own]
            if len(own):
                places = np.arange(lengths.sum()) + np.repeat(ends[own] - (np.cumsum(lengths) - lengths), lengths)
                out[k] = np.bincount(holders[places], minlength=len(sets))[rest]
        return out

    return shared


def _sketches(docs: DataFrame) -> DataFrame:
    """Set size, sketch and a 128-bit fingerprint of each row's shingle set."""
    def compute(batches):
        factors = register_factors()
        for batch in batches:
            for part in slices(batch):
                hashes, begins = shingles(*hashed_texts(part.column("text")), WIDTH)
                sets = [np.unique(hashes[a:b]) for a, b in zip(begins, begins[1:])]
                total = [int(s.sum().view(np.int64)) for s in sets]
                other = [int((s * (s | np.uint64(1))).sum().view(np.int64)) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(list(map(len, sets)), pa.int64()), pa.array(total, pa.int64()),
                     pa.array(other, pa.int64()),
                     pa.array([sketch(s, factors).tobytes() if len(s) else b"" for s in sets], pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "sketch"])

    return docs.mapInArrow(compute, "doc_id long, n_shingles long, set_a long, set_b long, sketch binary")


def _bands(texts: DataFrame) -> DataFrame:
    """(band, key, doc_id) for each band of each sketch."""
    def compute(batches):
        for batch in batches:
            if batch.num_rows:
                ids = batch.column("doc_id").to_numpy()
                content = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.int16)
                bands = np.ascontiguousarray(content.reshape(len(ids), BANDS, ROWS)).astype(np.uint64)
                key = np.zeros((len(ids), BANDS), np.uint64)
                for k in range(ROWS):
                    key = (key + bands[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
                    key ^= key >> np.uint64(29)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.tile(np.arange(BANDS, dtype=np.int32), len(ids))),
                     pa.array(key.reshape(-1).view(np.int64)), pa.array(np.repeat(ids, BANDS))],
                    ["band", "key", "doc_id"])

    return texts.select("doc_id", "sketch").mapInArrow(compute, "band int, key long, doc_id long")


def _links(ids: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    away = root != np.arange(len(root))
    return pa.RecordBatch.from_arrays([pa.array(ids[away]), pa.array(ids[root[away]])], ["a", "b"])


def _candidate_links(members: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between texts of a band whose sketches make a similarity of ``least`` likely."""
    keys = ["band", "key", "part", "other"]

    def compute(batches):
        for group in sorted_groups(batches, keys):
            ids, sizes = group.column("doc_id").to_numpy(), group.column("n_shingles").to_numpy()
            if len(ids) < 2:
                continue
            own = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.int16).reshape(len(ids), -1)

            def alike(front, rest):
                hit = np.zeros(len(rest), bool)
                for item in front:
                    left = np.flatnonzero(~hit)
                    if not len(left):
                        break
                    above = (own[item] > own[rest[left]]).sum(axis=1)
                    below = (own[item] < own[rest[left]]).sum(axis=1)
                    near = likely_similarity(above, below, sizes[item], sizes[rest[left]]) >= least
                    hit[left[near]] = True
                return hit

            yield _links(ids, reachable(len(ids), alike))

    return grouped(members, keys).mapInArrow(compute, "a long, b long")


def _true_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between texts of a candidate group whose sets share ``percent`` of their union."""
    keys = ["candidates", "part", "other"]

    def compute(batches):
        for group in sorted_groups(batches, keys):
            ids, sets = group.column("doc_id").to_numpy(), []
            if len(ids) < 2:
                continue
            for batch in group.select(["text"]).to_batches():
                for turn in slices(batch):
                    hashes, begins = shingles(*hashed_texts(turn.column("text")), WIDTH)
                    sets += [np.unique(hashes[a:b]) for a, b in zip(begins, begins[1:])]
            sizes, shared = np.array(list(map(len, sets))), shared_counts(sets)

            def alike(front, rest):
                both = shared(front, rest)
                union = sizes[front][:, None] + sizes[rest] - both
                return (100 * both >= percent * union).any(axis=0)

            yield _links(ids, reachable(len(ids), alike))

    return grouped(members, keys).mapInArrow(compute, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """The group of each row: (doc_id, n_shingles, component_id, kept).

    Words end at white space, with A-Z lower-cased. Two texts link when their shingle sets share at least
    ``percent`` of their union. ``component_id`` is the smallest id reachable by links, and the row that has it is kept.
    A text of one to four words has one shingle, all its words. Texts that are null or without words link with nothing.
    Rows that repeat an id are judged each by its own text. Rows without an id link with nothing and are kept.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = materialize(_sketches(docs), "sketches")
    same = ["set_a", "set_b", "n_shingles"]
    full = rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = materialize(full.groupBy(*same).agg(F.min(F.struct("doc_id", "sketch")).alias("first"))
                          .select(*same, "first.*"), "sketch-classes")
    sketches = classes.select("doc_id", "n_shingles", "sketch")
    groups = linked_members(_bands(classes).withColumn("weight", F.lit(1)), ["band", "key"], "doc_id", "weight", BLOCK_TEXTS,
                            lambda met: _candidate_links(met.join(sketches, "doc_id"), percent / 100 - SLACK))
    sized = groups.withColumnRenamed("id", "doc_id").join(classes.select("doc_id", "n_shingles").distinct(), "doc_id")
    found = linked_members(sized.withColumnRenamed("component", "candidates"), ["candidates"], "doc_id", "n_shingles",
                           BLOCK_SHINGLES, lambda met: _true_links(met.join(docs, "doc_id"), percent))
    classed = (classes.select(*same, F.col("doc_id").alias("first_id"))
               .join(found.select(F.col("id").alias("first_id"), "component"), "first_id", "left")
               .select(*same, F.coalesce("component", "first_id").alias("component_id")))
    marked = lookup(rows.drop("sketch"), classed, same, "doc_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return marked.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id. All columns stay.

    Rows that repeat an id stay together if any of them is kept.
    """
    gone = (near_duplicates(docs, doc_id, text, percent).groupBy("doc_id").agg(F.max("kept").alias("kept"))
            .where("NOT kept").select(F.col("doc_id").alias("_id")))
    return docs.join(gone, F.col(doc_id).cast("long") == F.col("_id"), "left_anti")

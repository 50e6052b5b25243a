"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

The counts of all words and word pairs of the training texts are gathered exactly, by segments of their hashes. A filter
then holds each n-gram once for every doubling of its count, and a reader finds the count by asking for one level
after the other until the filter says no. Smoothed probabilities follow from such questions alone. A filter that is small
enough goes to all workers; questions to a larger one go to where its segments lie, with the same answers. Exact word
counts stay in a table: the most frequent words of each segment go to all workers, and the rest are looked up where the
table's segments lie.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.links import grouped, sorted_groups
from chargeflow.llm.words import hashed_texts, mix, runs, slices
from chargeflow.plans.workspace import materialize, ship_package

#: Bits and questions for each entry of the filter: an n-gram that was never seen looks seen in 2 of 100 cases.
BITS, PROBES = 8, 4
_QUESTIONS = np.arange(PROBES, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
#: The largest filter that goes to all workers. It decides only where questions are answered, not how.
FILTER_BYTES = 192 * 2**20
#: Words whose exact counts go to all workers.
FREQUENT = 2**20
#: Bytes of text for each segment of the hashes, about.
SEGMENT_TEXT = 8_000_000
#: Tokens, about, whose questions a task sends off together if the filter is too large to go to all workers.
ASKED = 2_000_000
#: Weight of the word's own probability against the counts of pairs.
PRIOR = 4.0
#: The hash that stands for the end of a text, and before its first word.
END = np.uint64(0x5EED0F7E87E2D000)


@dataclass(frozen=True)
class LanguageModel:
    table: DataFrame  # segment, level, entries, tokens, keys, counts; level 0: exact words, -1: frequent ones, else bits
    segment_bits: int
    tokens: int  # N: words and ends of the training texts
    vocabulary: int  # V: distinct ones


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts (words, then an end for each text), of the tokens before them, of both together,
    and the number of each text's first token. Hashes of single tokens are even, those of pairs odd."""
    hashes, first = hashed_texts(column)
    tokens = np.insert(hashes, first[1:], END) & ~np.uint64(1)
    before = np.concatenate(([END], tokens[:-1]))
    pairs = runs(np.concatenate(([END], tokens)), 2) | np.uint64(1)
    return tokens, before, pairs, first + np.arange(len(first))


def segments(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


def levels(counts: np.ndarray) -> np.ndarray:
    """1 for a count of one, 2 for two and three, 3 from four on, and so forth."""
    return np.frexp(counts.astype(np.float64))[1]


def positions(keys: np.ndarray, sizes: int) -> Iterator[np.ndarray]:
    """Bit numbers of the keys in a filter of so many bits, one array for each question."""
    for question in _QUESTIONS:
        yield mix(keys + question) % np.uint64(sizes)


_TABLE = "segment int, level int, entries long, tokens long, keys binary, counts binary"


def learn_language_model(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Count the words and word pairs of all whole texts. Null texts count as empty: they have one token, the end."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(3, int(size // SEGMENT_TEXT).bit_length())

    def count(batches):
        keys, counts, held = [], [], 0

        def flush():
            own, number = summed(np.concatenate(keys), np.concatenate(counts))
            cuts = np.searchsorted(segments(own, bits), np.arange(2**bits + 1))
            for k in np.flatnonzero(np.diff(cuts)):
                part = slice(cuts[k], cuts[k + 1])
                yield pa.RecordBatch.from_pydict({
                    "segment": pa.array([k], pa.int32()), "keys": [own[part].tobytes()],
                    "counts": [number[part].astype(np.uint32).tobytes()]})

        for batch in batches:
            for part in slices(batch):
                tokens, _, pairs, _ = ngrams(part.column("text"))
                own, number = np.unique(np.concatenate((tokens, pairs)), return_counts=True)
                keys.append(own), counts.append(number)
                held += len(own)
                if held > 8_000_000:
                    yield from flush()
                    keys, counts, held = [], [], 0
        if held:
            yield from flush()

    def merge(batches):
        for group in sorted_groups(batches, ["segment"]):
            segment = group.column("segment")[0].as_py()
            keys, counts = summed(
                np.concatenate([np.frombuffer(x, np.uint64) for x in group.column("keys").to_pylist()]),
                np.concatenate([np.frombuffer(x, np.uint32) for x in group.column("counts").to_pylist()]).astype(np.int64))
            word = keys % 2 == 0
            words, number = keys[word], counts[word]
            own = max(1, FREQUENT >> bits)
            top = np.sort(np.argpartition(-number, own)[:own]) if len(number) > own else np.arange(len(number))
            out = [(0, words, number), (-1, words[top], number[top])]
            rows = [(segment, level, len(k), int(n.sum()), k.tobytes(), n.tobytes()) for level, k, n in out]
            reached = levels(counts)
            for level in range(1, int(reached.max()) + 1):
                entries = keys[reached >= level]
                marked = np.zeros(-(-len(entries) * BITS // 64) * 64, bool)
                for place in positions(entries + np.uint64(level), len(marked)):
                    marked[place] = True
                rows.append((segment, level, len(entries), 0, np.packbits(marked).tobytes(), None))
            for row in rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], t) for x, t in zip(row, (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(),
                                                            pa.binary()))],
                    ["segment", "level", "entries", "tokens", "keys", "counts"])

    counted = docs.mapInArrow(count, "segment int, keys binary, counts binary")
    table = materialize(grouped(counted, ["segment"]).mapInArrow(merge, _TABLE), "ngrams")
    known = table.where("level = 0").agg(F.sum("tokens"), F.sum("entries")).first()
    return LanguageModel(table, bits, known[0] or 0, known[1] or 0)


@dataclass(frozen=True)
class Filter:
    """The bits of some segments' levels, with the place and size of each."""

    bits: np.ndarray
    begins: np.ndarray  # by level and segment
    sizes: np.ndarray

    @staticmethod
    def of(rows: Iterable[tuple[int, int, bytes]], highest: int, n: int) -> Filter:
        """From the level, segment (below ``n``) and bits of each row."""
        begins, sizes = np.zeros((highest + 1, n), np.int64), np.zeros((highest + 1, n), np.uint64)
        bits, at = [], 0
        for level, segment, own in rows:
            begins[level, segment], sizes[level, segment] = at, 8 * len(own)
            bits.append(own)
            at += len(own)
        return Filter(np.frombuffer(b"".join(bits) or b"\0", np.uint8), begins, sizes)

    def reached(self, keys: np.ndarray, own: np.ndarray) -> np.ndarray:
        """The level of each key, whose segment is ``own``: ask for level after level until one is missing."""
        reached, alive = np.zeros(len(keys), np.uint8), np.arange(len(keys))
        for level in range(1, len(self.sizes)):
            sizes = self.sizes[level][own[alive]]
            alive, sizes = alive[sizes > 0], sizes[sizes > 0]
            for question in _QUESTIONS:
                place = (mix(keys[alive] + np.uint64(level) + question) % sizes).astype(np.int64)
                byte = self.bits[self.begins[level][own[alive]] + (place >> 3)]
                found = (byte >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
                alive, sizes = alive[found], sizes[found]
            reached[alive] = level
        return reached


def typical(reached: np.ndarray) -> np.ndarray:
    """About how often n-grams of these levels occur."""
    reached = reached.astype(np.int64)
    return np.where(reached > 1, np.rint(1.4 * 2.0 ** (reached - 1)), reached).astype(np.int64)


@dataclass(frozen=True)
class Reader:
    """What workers get: frequent words, and the filter unless it is too large."""

    segment_bits: int
    tokens: int
    vocabulary: int
    filter: Filter | None
    words: np.ndarray
    counts: np.ndarray

    def count(self, keys: np.ndarray) -> np.ndarray:
        """About how often each key occurs."""
        return typical(self.filter.reached(keys, segments(keys, self.segment_bits)))

    def log_chances(self, pairs: np.ndarray, single: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The log10 probability of each text from the counts of its pairs and tokens; texts start at ``begins``."""
        history = np.concatenate((single[-1:], single[:-1]))
        history[begins] = _find(self.words, self.counts, np.array([END]))[0]
        chance = (pairs + PRIOR * (single + 1) / (self.tokens + self.vocabulary + 1)) / (history + PRIOR)
        return np.add.reduceat(np.log10(chance), begins) if len(begins) else np.zeros(0)


def _reader(model: LanguageModel) -> Reader:
    size, highest = model.table.where("level > 0").agg(F.sum(F.length("keys")), F.max("level")).first()
    whole = (size or 0) <= FILTER_BYTES
    found = None
    if whole:
        rows = model.table.where("level > 0").select("level", "segment", "keys").toLocalIterator()
        found = Filter.of(rows, highest or 0, 2**model.segment_bits)
    words, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for r in model.table.where("level = -1").toLocalIterator():
        words.append(np.frombuffer(r["keys"], np.uint64)), counts.append(np.frombuffer(r["counts"], np.int64))
    words = np.concatenate(words)
    order = np.argsort(words)
    return Reader(model.segment_bits, model.tokens, model.vocabulary, found, words[order], np.concatenate(counts)[order])


def _find(words: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the keys among sorted words, and which of them are there."""
    if not len(words):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(words, keys), len(words) - 1)
    there = words[place] == keys
    return np.where(there, counts[place], 0), there


_LATER = "segment int, rows binary, keys binary, part int, start int, pairs binary, singles binary"
_ROW = "task int, row int, doc_id long, n_tokens long, n_known long, log_counts double, score double"


def score_texts(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of each whole text: (doc_id, n_tokens, n_known, train_tokens, base_score, score).

    Words end at white space, with A-Z lower-cased; an end follows them and counts as a token. n_known: tokens that the
    training texts have; base_score: the sum of log10((c + 1) / (N + V + 1)) with exact counts c; score: the log10
    probability of the text by the model of word pairs. A null text counts as empty. Each row is scored by itself, also
    those that repeat an id. A model of no texts knows no token.
    """
    ship_package(docs.sparkSession)
    reader = _reader(model)
    remote = reader.filter is None
    shared = docs.sparkSession.sparkContext.broadcast(reader)  # bounded by FILTER_BYTES and FREQUENT

    def score(batches):
        task, row, reader = TaskContext.get().partitionId(), 0, shared.value
        waiting, number = [], 0
        rare_rows, rare_keys = [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]
        for batch in batches:
            for part in slices(batch):
                tokens, before, pairs, first = ngrams(part.column("text"))
                n, begins = part.num_rows, first[:-1]
                counts, there = _find(reader.words, reader.counts, tokens)
                owner = np.repeat(np.arange(row, row + n, dtype=np.int32), np.diff(first))
                rare_rows.append(owner[~there]), rare_keys.append(tokens[~there])
                sums = [np.add.reduceat(x, begins) if n else x[:0]
                        for x in (there.astype(np.int64), np.log10(counts + 1.0))]
                if remote:
                    waiting.append((owner, pairs, tokens, np.where(there, counts, -1)))
                    chances = np.zeros(n)
                else:
                    single = counts.copy()
                    single[~there] = reader.count(tokens[~there])
                    chances = reader.log_chances(reader.count(pairs), single, begins)
                yield _scored({"task": np.full(n, task, np.int32), "row": np.arange(row, row + n, dtype=np.int32),
                               "doc_id": part.column("doc_id"), "n_tokens": np.diff(first), "n_known": sums[0],
                               "log_counts": sums[1], "score": chances})
                row += n
                if sum(len(w[0]) for w in waiting) > ASKED:
                    yield from _questions(task, number, waiting, reader.segment_bits)
                    waiting, number = [], number + 1
        if waiting:
            yield from _questions(task, number, waiting, reader.segment_bits)
        rows, keys = np.concatenate(rare_rows), np.concatenate(rare_keys)
        own = segments(keys, reader.segment_bits)
        order = np.argsort(own, kind="stable")
        cuts = np.searchsorted(own[order], np.arange(2**reader.segment_bits + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            part = order[cuts[k]:cuts[k + 1]]
            yield _scored({"task": np.array([task], np.int32), "segment": np.array([k], np.int32),
                           "rows": pa.array([rows[part].tobytes()]), "keys": pa.array([keys[part].tobytes()])})

    def find_rare(batches):
        at, words, counts = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for group in sorted_groups(batches, ["segment", "kind"]):
            segment = group.column("segment")[0].as_py()
            if group.column("kind")[0].as_py() == 0:
                at = segment
                words = np.frombuffer(group.column("keys")[0].as_py(), np.uint64)
                counts = np.frombuffer(group.column("counts")[0].as_py(), np.int64)
            elif at == segment:
                for task, rows, keys in zip(*(group.column(c).to_pylist() for c in ("task", "rows", "keys"))):
                    found, there = _find(words, counts, np.frombuffer(keys, np.uint64))
                    if there.any():
                        yield pa.RecordBatch.from_pydict({
                            "task": pa.array([task], pa.int32()),
                            "rows": [np.frombuffer(rows, np.int32)[there].tobytes()], "counts": [found[there].tobytes()]})

    def answer(batches):
        at, own = None, None
        for group in sorted_groups(batches, ["segment", "task"]):
            segment, task = group.column("segment")[0].as_py(), group.column("task")[0].as_py()
            if task == -1:
                rows = [(level, 0, bits) for level, bits in zip(group.column("level").to_pylist(),
                                                                group.column("keys").to_pylist())]
                at, own = segment, Filter.of(rows, max(level for level, _, _ in rows), 1)
                continue
            for part, start, keys in zip(*(group.column(c).to_pylist() for c in ("part", "start", "keys"))):
                keys = np.frombuffer(keys, np.uint64)
                reached = (own.reached(keys, np.zeros(len(keys), np.int64)) if at == segment
                           else np.zeros(len(keys), np.uint8))
                yield pa.RecordBatch.from_pydict({
                    "task": pa.array([task], pa.int32()), "part": pa.array([part], pa.int32()),
                    "start": pa.array([start], pa.int32()), "keys": [reached.tobytes()]})

    def conclude(batches):
        for group in sorted_groups(batches, ["task", "part"]):
            rows = sorted(group.to_pylist(), key=lambda r: r["start"])  # -1: the tokens that asked
            counts = typical(np.frombuffer(b"".join(r["keys"] for r in rows[1:]), np.uint8))
            owner, pairs, single = (np.frombuffer(rows[0][c], t) for c, t in
                                    (("rows", np.int32), ("pairs", np.int32), ("singles", np.int64)))
            single = np.where(single < 0, counts[np.where(single < 0, -1 - single, 0)], single)
            begins = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            yield pa.RecordBatch.from_pydict({
                "task": np.full(len(begins), rows[0]["task"], np.int32), "row": owner[begins],
                "chances": shared.value.log_chances(counts[pairs], single, begins)})

    def add_up(batches):
        for group in sorted_groups(batches, ["task"]):
            rows = np.concatenate([np.frombuffer(x, np.int32) for x in group.column("rows").to_pylist()])
            counts = np.concatenate([np.frombuffer(x, np.int64) for x in group.column("counts").to_pylist()])
            known = np.bincount(rows)
            has = np.flatnonzero(known)
            yield pa.RecordBatch.from_pydict({
                "task": np.full(len(has), group.column("task")[0].as_py(), np.int32), "row": has.astype(np.int32),
                "rare_known": known[has], "rare_logs": np.bincount(rows, np.log10(counts + 1.0))[has]})

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    scored = materialize(texts.mapInArrow(score, f"{_ROW}, {_LATER}"), "scored")
    words = model.table.where("level = 0").selectExpr("segment", "0 AS kind", "null AS task", "null AS rows", "keys", "counts")
    asked = scored.where("segment IS NOT NULL AND part IS NULL").selectExpr("segment", "1 AS kind", "task", "rows", "keys", "null AS counts")
    met = words.union(asked).repartition("segment").sortWithinPartitions("segment", "kind")
    rare = grouped(met.mapInArrow(find_rare, "task int, rows binary, counts binary"), ["task"]).mapInArrow(
        add_up, "task int, row int, rare_known long, rare_logs double")
    whole = F.lit(float(model.tokens + model.vocabulary + 1))
    result = scored.where("segment IS NULL AND part IS NULL").select(*[c.split()[0] for c in _ROW.split(", ")])
    if remote:
        bits = model.table.where("level > 0").selectExpr("segment", "-1 AS task", "level", "null AS part", "null AS start", "keys")
        questions = scored.where("segment IS NOT NULL AND part IS NOT NULL").selectExpr(
            "segment", "task", "null AS level", "part", "start", "keys")
        answers = (bits.union(questions).repartition("segment").sortWithinPartitions("segment", "task")
                   .mapInArrow(answer, "task int, part int, start int, keys binary"))
        both = scored.where("segment IS NULL AND part IS NOT NULL").select(
            "task", "part", "start", "keys", "rows", "pairs", "singles").unionByName(answers, allowMissingColumns=True)
        chances = grouped(both, ["task", "part"]).mapInArrow(conclude, "task int, row int, chances double")
        result = result.drop("score").join(chances.withColumnRenamed("chances", "score"), ["task", "row"], "left")
    return (result.join(rare, ["task", "row"], "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(model.tokens).cast("long").alias("train_tokens"),
                    (F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * F.log10(whole))
                    .alias("base_score"), "score"))


_SCORED = pa.schema([("task", pa.int32()), ("row", pa.int32()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()),
                     ("n_known", pa.int64()), ("log_counts", pa.float64()), ("score", pa.float64()),
                     ("segment", pa.int32()), ("rows", pa.binary()), ("keys", pa.binary()), ("part", pa.int32()),
                     ("start", pa.int32()), ("pairs", pa.binary()), ("singles", pa.binary())])


def _scored(columns: dict) -> pa.RecordBatch:
    """Scored texts, the rare words of a segment, or questions to the filter, in one layout."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if isinstance(columns.get(f.name), np.ndarray)
         else columns.get(f.name, pa.nulls(n, f.type)) for f in _SCORED], schema=_SCORED)


def _questions(task: int, part: int, waiting: list[tuple[np.ndarray, ...]], bits: int) -> Iterator[pa.RecordBatch]:
    """What a task asks the filter for some texts: the distinct keys by segment, and the tokens that wait for the answers.

    Each token has its row, the number of its pair's key, and its own count, or -1 minus the number of its key.
    """
    owner, pairs, tokens, counts = (np.concatenate(x) for x in zip(*waiting))
    unknown = counts < 0
    keys, index = np.unique(np.concatenate((pairs, tokens[unknown])), return_inverse=True)
    counts[unknown] = -1 - index[len(pairs):]
    name = {"task": np.array([task], np.int32), "part": np.array([part], np.int32)}
    yield _scored(name | {"start": np.array([-1], np.int32), "rows": pa.array([owner.tobytes()]),
                          "pairs": pa.array([index[:len(pairs)].astype(np.int32).tobytes()]),
                          "singles": pa.array([counts.astype(np.int64).tobytes()])})
    cuts = np.searchsorted(segments(keys, bits), np.arange(2**bits + 1))
    for k in np.flatnonzero(np.diff(cuts)):
        yield _scored(name | {"segment": np.array([k], np.int32), "start": np.array([cuts[k]], np.int32),
                              "keys": pa.array([keys[cuts[k]:cuts[k + 1]].tobytes()])})

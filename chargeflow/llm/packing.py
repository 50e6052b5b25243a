"""Packing of tokenised documents into training sequences that follow a mixture of sources.

The tokens of each source are dealt evenly over the packing tasks, however the rows are stored. There each source has a
queue, and deficit round-robin takes tokens from them: in every round a source earns tokens by its share of the mixture and
sends as many as it has earned, from as many documents as that takes or from a part of one. So each sequence holds
the mixture, whatever the lengths of documents. Each task fills sequences to the last token and passes its unfinished one on
to a second step, which packs those of many tasks together. What is left there goes into sequences whose lengths are
powers of two, so nothing is padded.
"""

from __future__ import annotations

import heapq
import json
import math
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chargeflow.llm.bpe import byte_letters
from chargeflow.llm.links import grouped, sorted_groups
from chargeflow.llm.words import slices
from chargeflow.plans.workspace import materialize, ship_package

LENGTH = 2048
END = 1
#: Bytes of text for each packing task, about, and tasks whose last sequences are packed together.
TASK_TEXT, TOGETHER = 16_000_000, 256
#: Tokens of a source that go to one packing task before the next one gets some.
DEALT = 512
#: The fewest tokens that a source sends at a time; one with a smaller share waits for some sequences.
LEAST = 32
#: The pieces that the vocabulary makes of a word.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Signs that part words for ``str.split``, but belong to them for the vocabulary; and the white space without them.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WHITE_SPACE = regex.compile(rf"[^\S{SEPARATORS}]+")
#: Words with these go through the library: marks of added tokens, the mark of a word's end, and the separators.
UNLIKE = regex.compile(rf"<\||[\0{SEPARATORS}]")
#: Encoded words that a Python worker remembers at a time; it then begins anew.
REMEMBERED = 600_000

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_COLUMNS = [c.split()[0] for c in _PIECE.split(", ")]


class WordEncoder:
    """Encodes texts as the ``tokenizers`` library does, each word between white space once.

    This needs a vocabulary with word ends that drops white space and lower-cases, so that words don't depend on their
    neighbours. Words of Latin-1 letters go through ``tiktoken``, which merges faster; the others through the library.
    """

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.words: dict[str, bytes] = {}
        model, letters = json.loads(content)["model"], byte_letters()
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        # tiktoken ranks: a zero byte marks a word's end and joins the last letter first, then come the merges
        ranks, self.ids = {}, []
        for ending in (suffix, ""):
            for letter, byte in letters.items():
                ranks[bytes([byte]) + b"\0" * bool(ending)] = len(self.ids)
                self.ids.append(vocabulary[letter + ending])
        for pair in model["merges"]:
            both = "".join(pair if isinstance(pair, list) else pair.split(" "))
            word = both.removesuffix(suffix)
            token = bytes(letters[c] for c in word) + b"\0" * (word != both)
            if token not in ranks:
                ranks[token] = len(self.ids)
                self.ids.append(vocabulary[both])
        self.ids = np.array(self.ids, "<u4")
        self.gap = ranks[b" "]
        self.merging = tiktoken.Encoding("words", pat_str=r" |[^ \x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def _learn(self, new: set[str]) -> None:
        plain = [w for w in new if not UNLIKE.search(w) and (w.isascii() or max(w) < "\u0100")]
        if plain:
            marked = PIECES.sub("\\g<0>\0", " ".join(plain).lower())
            tokens = np.array(self.merging.encode_ordinary(marked), np.int64)
            gaps = np.flatnonzero(tokens == self.gap)
            ids = self.ids[np.delete(tokens, gaps)].tobytes()
            ends = [*(4 * (gaps - np.arange(len(gaps)))).tolist(), len(ids)]
            self.words.update(zip(plain, (ids[a:b] for a, b in zip([0, *ends], ends))))
        others = list(new.difference(plain))
        for word, encoding in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.words[word] = np.array(encoding.ids, "<u4").tobytes()

    def split(self, text: str) -> list[str]:
        if any(c in text for c in SEPARATORS):
            return [w for w in WHITE_SPACE.split(text) if w]
        try:
            if "<|" not in text:  # marks of added tokens count before lower-casing
                text.encode("latin-1")  # letters whose small forms don't depend on context or Unicode version
                text = text.lower()
        except UnicodeEncodeError:
            pass
        return text.split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        split = [self.split(t or "") for t in texts]
        words = set().union(*split)
        new = words - self.words.keys()
        if len(self.words) + len(new) > REMEMBERED:
            self.words, new = {}, words
        self._learn(new)
        return [b"".join(map(self.words.__getitem__, s)) for s in split]


@lru_cache(maxsize=1)
def encoder_of(content: str) -> WordEncoder:
    """The worker's encoder; later tasks find its words again."""
    return WordEncoder(content)


class Mixer:
    """Deficit round-robin over source queues, cut into sequences."""

    def __init__(self, shares: dict[str | None, float], first_sequence: int):
        self.quantum = {s: max(x * LENGTH, 1e-3) for s, x in shares.items()}
        self.least = min(self.quantum.values(), default=1.0)
        self.queues: dict[str | None, deque] = defaultdict(deque)
        self.earned: dict[str | None, float] = {}
        self.turns: list[tuple[int, int, str | None]] = []
        self.order: dict[str | None, int] = {}
        self.round = self.queued = self.filled = 0
        self.sequence = first_sequence
        self.open: list[tuple] = []  # pieces of the sequence that is being filled
        self.done: list[tuple] = []

    def _take_turn(self, source: str | None) -> None:
        """Put the source in line for the next round in which it has earned enough to send."""
        quantum = self.quantum.get(source, self.least)
        rounds = max(1, math.ceil((LEAST - self.earned[source]) / quantum))
        self.earned[source] += rounds * quantum
        heapq.heappush(self.turns, (self.round + rounds, self.order[source], source))

    def add(self, source: str | None, doc_id: int | None, start: int, ids: bytes, doc_tokens: int) -> None:
        if source not in self.order:
            self.order[source] = len(self.order)
            self.earned[source] = LEAST * (0.618 * len(self.order) % 1)  # small sources begin in different rounds
        self.queues[source].append((doc_id, start, memoryview(ids), doc_tokens))
        self.queued += len(ids) // 4
        if len(self.queues[source]) == 1:
            self._take_turn(source)

    def pack(self, leave: int = 0) -> None:
        """Place tokens until about ``leave`` wait, or fewer."""
        while self.queued > leave:
            self.round, _, source = heapq.heappop(self.turns)
            queue, due = self.queues[source], max(1, int(self.earned[source]))
            while due and queue:
                doc_id, start, ids, doc_tokens = queue.popleft()
                length = min(due, len(ids) // 4, LENGTH - self.filled)
                self.open.append((source, doc_id, start, ids[:4 * length], doc_tokens))
                if 4 * length < len(ids):
                    queue.appendleft((doc_id, start + length, ids[4 * length:], doc_tokens))
                due -= length
                self.earned[source] -= length
                self.queued -= length
                self.filled += length
                if self.filled == LENGTH:
                    self.close()
            if queue:
                self._take_turn(source)

    def close(self) -> None:
        """End the open sequence."""
        offset = 0
        for _, doc_id, start, ids, doc_tokens in self.open:
            length = len(ids) // 4
            self.done.append((doc_id, start, length, zlib.crc32(ids), doc_tokens, self.sequence, offset))
            offset += length
        self.sequence, self.filled, self.open = self.sequence + 1, 0, []

    def close_in_powers(self) -> None:
        """End the open sequence as several, each as long as a power of two."""
        pieces, self.open = deque(self.open), []
        left = self.filled
        while left:
            size = room = 1 << (left.bit_length() - 1)
            while room:
                source, doc_id, start, ids, doc_tokens = pieces.popleft()
                length = min(room, len(ids) // 4)
                self.open.append((source, doc_id, start, ids[:4 * length], doc_tokens))
                if 4 * length < len(ids):
                    pieces.appendleft((source, doc_id, start + length, ids[4 * length:], doc_tokens))
                room -= length
            self.close()
            left -= size

    def pieces(self) -> pa.RecordBatch:
        """The finished pieces, which are then forgotten."""
        done, self.done = self.done, []
        columns = zip(*done) if done else [[] for _ in _COLUMNS]
        return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], _COLUMNS)


def _mixer(rows: list[tuple], shares: dict[str | None, float] | None, first_sequence: int) -> Mixer:
    """A mixer that has packed all rows (source and what else ``Mixer.add`` takes); without ``shares``, by their own."""
    if shares is None:
        tokens: dict[str | None, int] = defaultdict(int)
        for row in rows:
            tokens[row[0]] += len(row[3]) // 4
        total = sum(tokens.values())
        shares = {s: n / total for s, n in tokens.items()}
    mixer = Mixer(shares, first_sequence)
    for row in rows:
        mixer.add(*row)
    mixer.pack()
    return mixer


_PART = ["source", "doc_id", "start", "ids", "doc_tokens"]
_PARTS = pa.schema([("task", pa.int32()), ("source", pa.string()), ("doc_id", pa.int64()), ("start", pa.int64()),
                    ("ids", pa.binary()), ("doc_tokens", pa.int64())])
_REST = "task int, source string, ids binary"


def _parts(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in _PARTS]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PARTS)], schema=_PARTS)


def _with_rest(pieces: pa.RecordBatch, rest: list[dict]) -> pa.RecordBatch:
    """Finished pieces and, with ids, those still to be packed, in one layout."""
    schema = pa.schema([*((c, pa.int64()) for c in _COLUMNS), ("task", pa.int32()), ("source", pa.string()),
                        ("ids", pa.binary())])
    if rest:
        return pa.RecordBatch.from_pylist(rest, schema)
    nulls = [pa.nulls(pieces.num_rows, f.type) for f in list(schema)[len(_COLUMNS):]]
    return pa.RecordBatch.from_arrays([*pieces.columns, *nulls], schema=schema)


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                   source: str = "source", shares: dict[str | None, float] | None = None) -> DataFrame:
    """Pieces of documents in sequences of at most 2048 tokens.

    Returns (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset): tokens ``start`` to
    ``start + length`` of a document lie in the sequence from ``offset`` on. A document's tokens are those of its text by
    the ``tokenizers`` file at path ``tokenizer``, then the end token 1; a null text counts as empty. ``shares`` are the
    target proportions of tokens by source; by default each packing task takes those of its own tokens, which are the corpus's
    as far as the tokens of a source can be dealt evenly, so that all queues end together. Sources without a target get
    the smallest one. A null source is a source of its own. Every row is packed, also those that repeat an id.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as f:
        content = f.read()
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       F.col(source).cast("string").alias("source"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = 1 + size // TASK_TEXT
    vocabulary = docs.sparkSession.sparkContext.broadcast(content)  # the size of the vocabulary file

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, encoder, dealt = TaskContext.get().partitionId(), encoder_of(vocabulary.value), {}
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch):
                rows, encoded = [], encoder.encode(part.column("text").to_pylist())
                for s, d, ids in zip(part.column("source").to_pylist(), part.column("doc_id").to_pylist(), encoded):
                    ids += end
                    at, tokens = 0, len(ids) // 4
                    place = dealt[s] if s in dealt else zlib.crc32(f"{own} {s}".encode()) % (tasks * DEALT)
                    while at < tokens:
                        length = min(tokens - at, DEALT - place % DEALT)
                        rows.append((place // DEALT % tasks, s, d, at, ids[4 * at:4 * (at + length)], tokens))
                        at, place = at + length, place + length
                    dealt[s] = place
                yield _parts(rows)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        rows = [row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in _PART))]
        mixer = _mixer(rows, shares, task << 32)
        yield _with_rest(mixer.pieces(), [])
        rest = [{"task": task // TOGETHER, "source": s, "doc_id": d, "start": a, "ids": bytes(ids), "doc_tokens": n}
                for s, d, a, ids, n in mixer.open]
        if rest:
            yield _with_rest(mixer.pieces(), rest)

    def pack_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["task"]):
            rows = list(zip(*(group.column(c).to_pylist() for c in _PART)))
            mixer = _mixer(rows, shares, (2**30 + group.column("task")[0].as_py()) << 32)
            mixer.close_in_powers()
            yield mixer.pieces()

    parts = docs.mapInArrow(deal, "task int, source string, doc_id long, start long, ids binary, doc_tokens long")
    packed = materialize(parts.repartitionById(tasks, "task").mapInArrow(pack, f"{_PIECE}, {_REST}"), "packed")
    rest = grouped(packed.where("task IS NOT NULL"), ["task"]).mapInArrow(pack_rest, _PIECE)
    return packed.where("task IS NULL").select(*_COLUMNS).unionByName(rest)

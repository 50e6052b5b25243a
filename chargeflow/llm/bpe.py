"""Byte-level BPE encoding and decoding of whole texts.

A text splits into words, and each distinct word is encoded once. The words are visited in the depth-first order of
their prefix trie (which is their sorted order), with one state for each letter on the path: the last
token of the prefix that ends there. Words that share a prefix thus share its encoding.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from chargeflow.llm.batches import add_columns

_SPACE = r"\t-\r \x85\xa0  -     　"
#: The words of the byte-level vocabulary: contractions, letters, digits, other signs, white space.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
                      rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Encoded words that a Python worker remembers at a time; it then begins anew.
REMEMBERED = 800_000


def byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: printable ones as they are, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """A byte-level BPE vocabulary read from the content of a ``tokenizers`` JSON file."""

    def __init__(self, content: str):
        model = json.loads(content)
        added = {t["content"]: t["id"] for t in model["added_tokens"]}
        letters = byte_letters()
        vocabulary = {w: i for w, i in model["model"]["vocab"].items() if w not in added}
        self.ids = {bytes(letters[c] for c in word): i for word, i in vocabulary.items()}
        self.added = added
        self.added_pattern = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})")
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b, both = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.rank[a, b] = rank
            self.parts.setdefault(both, (a, b, rank))
        self.known_neighbours: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        content_of = {i: w for w, i in self.ids.items()} | {i: w.encode() for w, i in added.items()}
        pieces = [content_of.get(i, b"") for i in range(max(content_of) + 1)]
        self.piece_ends = np.cumsum([0, *map(len, pieces)])
        self.pieces = np.frombuffer(b"".join(pieces), np.uint8)
        self.lengths = list(map(len, pieces))

    def neighbours(self, a: int, b: int) -> bool:
        """Whether token ``b`` can follow ``a`` within a word: no earlier merge joins their touching parts."""
        never = len(self.rank)
        left, left_joined, stays = a, never, True
        while stays:
            right, right_joined = b, never
            while True:
                rank = self.rank.get((left, right), never)
                if rank < left_joined and rank <= right_joined and rank < never:
                    stays = False
                    break
                if right not in self.parts:
                    break
                right, _, right_joined = self.parts[right]
            if left not in self.parts:
                break
            _, left, left_joined = self.parts[left]
        self.known_neighbours[a, b] = stays
        return stays

    def encode_words(self, words: Iterable[bytes]) -> Iterable[tuple[bytes, list[int]]]:
        """Each word with its tokens, in sorted order."""
        find, lengths = self.ids.get, self.lengths
        known, neighbours = self.known_neighbours, self.neighbours
        last, before = [-1], b""
        for word in sorted(words):
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                # exactly one token fits; most often it is the last one with a letter more
                grown = end - 1 - lengths[last[-1]] if end > 1 else 0
                for begin in chain((grown,), range(end - 1, -1, -1)):
                    token = find(word[begin:end])
                    if token is not None:
                        if not begin:
                            break
                        pair = last[begin], token
                        if known[pair] if pair in known else neighbours(*pair):
                            break
                last.append(token)
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end])
                end -= lengths[last[end]]
            before = word
            yield word, tokens[::-1]

    def learn(self, words: set[str]) -> None:
        """Encode the words that are not remembered yet."""
        new = words - self.words.keys()
        if len(self.words) + len(new) > REMEMBERED:
            self.words, new = {}, words
        for word, tokens in self.encode_words({w.encode() for w in new}):
            self.words[word.decode()] = array("i", tokens).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as 32-bit integers."""
        split = []
        for text in texts:
            parts = self.added_pattern.split(text) if text and any(t in text for t in self.added) else [text or ""]
            split.append([WORDS.findall(p) if k % 2 == 0 else p for k, p in enumerate(parts)])
        self.learn({w for parts in split for words in parts[::2] for w in words})
        get = self.words.__getitem__
        return [b"".join(b"".join(map(get, p)) if k % 2 == 0 else np.int32(self.added[p]).tobytes()
                         for k, p in enumerate(parts)) for parts in split]

    def decode(self, tokens: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        begins, lengths = self.piece_ends[tokens], self.piece_ends[tokens + 1] - self.piece_ends[tokens]
        ends = np.cumsum(lengths)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - (ends - lengths), lengths)
        return self.pieces[places].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=1)
def encoder_of(content: str) -> Encoder:
    """The worker's encoder; later tasks find its words again."""
    return Encoder(content)


def _encode_and_decode(content: str, text: str, decoded: bool):
    encoder = encoder_of(content)

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        encoded = encoder.encode(batch.column(text).to_pylist())
        tokens = np.frombuffer(b"".join(encoded), np.int32)
        ends = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens))
        if not decoded:
            return [ids]
        return [ids, pa.array([encoder.decode(tokens[a:b]) for a, b in zip(ends, ends[1:])], pa.string())]

    return columns


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", decoded: bool = False,
                 drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``ids``, the tokens of each whole text, and on request ``decoded``, the text of those tokens.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers`` library, read once by the caller's
    process. A text that is null counts as empty and gets no tokens. The strings of added tokens are those tokens.
    Columns of these names are replaced.
    """
    with open(tokenizer, encoding="utf-8") as f:
        content = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(content)  # the size of the vocabulary file
    schema = "ids array<int>" + ", decoded string" * decoded
    return add_columns(docs, schema, lambda: _encode_and_decode(shared.value, text, decoded), text, drop)

"""Words of Arrow text columns, found and hashed with NumPy instead of one string at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Lower-cases A-Z only, byte by byte.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
#: Bytes of words that end at white space: all but the blank and 0x09 to 0x0D.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (multiply and shift; a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each begins (one more entry for the end). Null counts as empty."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return content[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in turns of about ``most`` bytes of text; a longer text gets its own turn."""
    _, offsets = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Byte positions where words start and end, and the number of each text's first word (one more for the end)."""
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial in its bytes, spread evenly."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    begins = np.concatenate(([0], np.cumsum(lengths)))
    place = np.arange(begins[-1]) - np.repeat(begins[:-1], lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP), dtype=np.uint64)
    codes = data[np.repeat(starts, lengths) + place].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(codes * powers[place], begins[:-1]))


def hashed_texts(column: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, A-Z lower-cased, and the number of each text's first word."""
    data, offsets = text_bytes(column)
    starts, ends, first = find_words(data, offsets, word_bytes)
    return hash_words(FOLD[data], starts, ends), first


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each ``width`` consecutive words, whatever texts they lie in."""
    out = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        out = out * _STEP + hashes[k:k + len(out)]
    return mix(out + np.uint64(width))


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, text after text, and where each text's begin.

    A text with fewer words has one run: all its words. One without words has none.
    """
    words = np.diff(first)
    counts = np.where(words >= width, words - width + 1, np.minimum(words, 1))
    begins = np.concatenate(([0], np.cumsum(counts)))
    out = np.zeros(begins[-1], np.uint64)
    full = words >= width
    whole = np.repeat(full, counts)
    text_end = np.repeat(first[1:], words)
    fits = np.arange(len(hashes)) + width <= text_end
    fits = fits[:max(0, len(hashes) - width + 1)]
    out[whole] = runs(hashes, width)[fits]
    short = np.flatnonzero(~full & (words > 0))
    if len(short):
        value = np.zeros(len(short), np.uint64)
        for k in range(width - 1):
            has = words[short] > k
            value[has] = value[has] * _STEP + hashes[first[short[has]] + k]
        out[~whole] = mix(value + words[short].astype(np.uint64))
    return out, begins

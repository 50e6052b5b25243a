"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector binds its letters: each one's
vector, rotated by its place, multiplied together. A text's vector bundles (adds) those of its trigrams,
and a language's profile bundles the unit vectors of its labelled texts. A text gets the language whose
profile has the largest cosine with its own vector.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.batches import add_columns, filter_rows
from chargeflow.llm.words import slices
from chargeflow.plans.workspace import ship_package

DIMENSIONS = 512
#: Letters share so many vectors: a to z have their own, all others are dealt over the rest; 0 is any non-letter.
SLOTS = 64
UNDETERMINED = "und"
#: Characters that are read, and trigrams by text that are counted, at a time.
TURN, CELLS = 250_000, 1_000_000
#: Texts of at least so many letters are judged by how much they resemble their language.
LETTERS = 200
#: A text is prose of a language if it resembles it by this part of what all but 1 in 100 labelled texts of its length do.
#: Lengths count by doublings; those with fewer labelled texts than ``ENOUGH`` take the lowest limit of the others.
PART, ENOUGH = 0.7, 30


@dataclass(frozen=True)
class Profiles:
    languages: tuple[str, ...]
    vectors: np.ndarray  # a unit vector for each language
    limits: np.ndarray  # by language and doublings of the number of letters: the least cosine of prose


@cache
def letter_slots() -> np.ndarray:
    """Slot of each code point; capital letters share those of their small ones."""
    slots = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            small = ord(letter.lower()[0])
            slots[point] = small - 96 if 97 <= small <= 122 else 27 + small % (SLOTS - 27)
    return slots


@cache
def letter_vectors() -> tuple[np.ndarray, ...]:
    """Letter vectors as rotated for the first, second and third place of a trigram."""
    vectors = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SLOTS, DIMENSIONS))
    return np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors


def text_trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A number for the trigram around each letter, text after text, and the texts' numbers of letters."""
    points = np.frombuffer("\n".join(["", *(t or "" for t in texts), ""]).encode("utf-32-le"), np.uint32)
    slots = letter_slots()[points].astype(np.int32)
    middle = np.flatnonzero(slots[1:-1]) + 1
    code = (slots[middle - 1] * SLOTS + slots[middle]) * SLOTS + slots[middle + 1]
    ends = np.cumsum([1 + len(t or "") for t in texts])
    return code, np.diff(np.searchsorted(middle, ends), prepend=0)


def text_vectors(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of texts and their numbers of letters; a text without any has a zero vector.

    Texts are read in turns of about ``TURN`` characters, or one longer text, so that many of them take little memory.
    """
    ends = np.cumsum([0, *(len(t or "") for t in texts)])
    codes, letters = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + TURN, "right")) - 1)
        code, letters[a:b] = text_trigrams(texts[a:b])
        codes.append(code)
        a = b
    code, bounds = np.concatenate(codes), np.cumsum([0, *letters])
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    if len(code):
        seen = np.zeros(SLOTS ** 3, bool)
        seen[code] = True
        grams = np.flatnonzero(seen)
        place = np.zeros(SLOTS ** 3, np.int32)
        place[grams] = np.arange(len(grams))
        one, two, three = letter_vectors()
        bound = one[grams // SLOTS ** 2]
        bound *= two[grams // SLOTS % SLOTS]
        bound *= three[grams % SLOTS]
        bound = bound.astype(np.float32)
        turn = max(1, CELLS // len(grams))
        for a in range(0, len(texts), turn):
            b = min(a + turn, len(texts))
            row = np.repeat(np.arange(b - a), letters[a:b])
            counts = np.bincount(row * len(grams) + place[code[bounds[a]:bounds[b]]], minlength=(b - a) * len(grams))
            out[a:b] = np.sqrt(counts.reshape(b - a, -1), dtype=np.float32) @ bound
    length = np.linalg.norm(out, axis=1, keepdims=True)
    out /= np.where(length > 0, length, 1)
    return out, letters


def learn_profiles(docs: DataFrame, text: str = "text", language: str = "lang") -> Profiles:
    """Profiles of all languages with labelled texts, from all of these.

    Copies of a text count once. Rows without a language or a letter teach nothing. Without any others there are no profiles.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(text).alias("text"), F.col(language).alias("language"))
    docs = docs.where("language IS NOT NULL AND text IS NOT NULL")

    def bundles(batches):
        bundled: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                vectors, letters = text_vectors(part.column("text").to_pylist())
                spoken = np.array(part.column("language").to_pylist(), dtype=object)
                for name in set(spoken[letters > 0]):
                    own = vectors[(letters > 0) & (spoken == name)].sum(axis=0, dtype=np.float64)
                    bundled[name] = bundled.get(name, 0) + own
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(bundled), pa.string()), pa.array([v.tolist() for v in bundled.values()], pa.list_(pa.float64()))],
            ["language", "total"])

    totals: dict[str, np.ndarray] = {}
    for r in docs.distinct().mapInArrow(bundles, "language string, total array<double>").collect():
        totals[r["language"]] = totals.get(r["language"], 0) + np.array(r["total"])
    names = tuple(sorted(totals))
    vectors = np.array([totals[n] / np.linalg.norm(totals[n]) for n in names], np.float32)
    vectors = vectors.reshape(len(names), DIMENSIONS)
    return Profiles(names, vectors, _limits(docs, names, vectors))


def doublings(letters: np.ndarray) -> np.ndarray:
    return np.frexp(letters.astype(np.float64))[1]


def _limits(docs: DataFrame, names: tuple[str, ...], vectors: np.ndarray) -> np.ndarray:
    """The least cosine of prose by language and doublings of its letters; 0 where too few labelled texts tell it.

    Cosines count to four places, so that a group has few different ones however many texts it has.
    """
    def cosines(batches):
        for batch in batches:
            for part in slices(batch):
                own, letters = text_vectors(part.column("text").to_pylist())
                number = np.array([places.get(x, -1) for x in part.column("language").to_pylist()], np.int32)
                judged = (letters >= LETTERS) & (number >= 0)
                cosine = (own[judged] * vectors[number[judged]]).sum(axis=1).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("hash").filter(pa.array(judged)), pa.array(number[judged]),
                     pa.array(doublings(letters[judged]).astype(np.int32)), pa.array(cosine.round(4))],
                    ["hash", "number", "doublings", "cosine"])

    places, limits = {n: k for k, n in enumerate(names)}, np.zeros((len(names), 64))
    if not names:
        return limits
    found = (docs.withColumn("hash", F.xxhash64("text"))
             .mapInArrow(cosines, "hash long, number int, doublings int, cosine double")
             .groupBy("hash", "number", "doublings").agg(F.min("cosine").alias("cosine"))
             .groupBy("number", "doublings", "cosine").agg(F.count(F.lit(1)).alias("texts"))
             .groupBy("number", "doublings")
             .agg(F.percentile("cosine", F.lit(0.01), F.col("texts")).alias("low"), F.sum("texts").alias("texts"))
             .where(F.col("texts") >= ENOUGH))
    for r in found.collect():
        limits[r["number"], r["doublings"]] = max(PART * r["low"], 0)
    for own in limits:
        if own.any():
            own[own == 0] = own[own > 0].min()
    return limits


def predict(profiles: Profiles, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, cosines with their profiles, and numbers of letters."""
    vectors, letters = text_vectors(texts)
    if not profiles.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), letters
    cosines = vectors @ profiles.vectors.T
    names = [profiles.languages[k] if n else UNDETERMINED for k, n in zip(cosines.argmax(axis=1), letters)]
    return names, np.where(letters > 0, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64), letters


def identify_language(docs: DataFrame, profiles: Profiles, text: str = "text",
                      drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language's profile (0 to 1).

    Whole texts count. A text that is null or has no letter gets ``und`` and 0, and so does every text
    if there are no profiles. Columns of these names are replaced.
    """
    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        names, score, _ = predict(profiles, batch.column(text).to_pylist())
        return [pa.array(names, pa.string()), pa.array(score)]

    return add_columns(docs, "lang_pred string, score double", lambda: columns, text, drop)


def drop_unidentified(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts are in one of the languages.

    Out go texts that are null or have no letter, and those of 200 letters or more that resemble no language as much as
    labelled texts of that length do, such as one word repeated over and over. Shorter texts can't be judged so and
    stay, and so do all texts nearest to a language with too few long labelled texts.
    """
    places = {n: k for k, n in enumerate(profiles.languages)}

    def keep(batch: pa.RecordBatch) -> np.ndarray:
        names, score, letters = predict(profiles, batch.column(text).to_pylist())
        limits = np.array([profiles.limits[places[n], k] if n in places else 0 for n, k in zip(names, doublings(letters))])
        return (np.array(names) != UNDETERMINED) & ((letters < LETTERS) | (score >= limits))

    return filter_rows(docs, lambda: keep, text)

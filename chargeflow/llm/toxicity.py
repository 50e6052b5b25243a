"""Toxicity scores from a small bidirectional gated recurrent network.

The network reads windows of 32 words that overlap by half. A word comes in as the sum of learned vectors: its own,
those of its first four and five letters, so that unseen forms of a known stem count, and those
of runs of three characters, so that altered spellings do: several hashes each pick the run with the smallest value from all
of the word's, so two words share about as many as their spellings have in common. A sign within a word, such as a
star for a letter, belongs to it. One gated recurrent layer reads
the window forwards and one backwards, attention pools their states, and a logistic unit scores them. A text's
score is that of its most toxic window. Everything is NumPy; the network is trained on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.batches import add_columns, filter_rows
from chargeflow.llm.licenses import WORD_BYTES
from chargeflow.llm.words import find_words, hash_words, mix, slices, text_bytes

WINDOW, STRIDE = 32, 16
#: Vectors for each kind of input of a word, their size, and the states of each direction.
BUCKETS, SIZE, STATES = 2**15, 8, 8
#: Odd factors of the hashes that pick runs of characters; all runs share one kind of vectors.
PICKS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xD3A2646D], np.uint32)
#: All vectors; the last stays zero and stands in for inputs that an altered spelling would change.
VECTORS = 4 * BUCKETS + 1
#: Share of words that are altered in training, and of their runs of characters that change.
ALTERED, CHANGED = 0.3, 0.4
#: Signs that stand for letters; between two letters they count as one.
SIGNS = np.isin(np.arange(256), list(b"*@$"))
#: Labelled texts to learn from, about, of each label. Of texts with more characters, so many passages of equal length are
#: drawn from places all over the text.
SAMPLE, SAMPLE_LENGTH, PASSAGES = 2500, 20_000, 10
#: Texts are called toxic from this score on.
THRESHOLD = 0.3


def small_letters(column: pa.Array) -> pa.Array:
    """The texts in small letters, of all scripts; bytes that are no UTF-8 become replacement characters."""
    try:
        return pc.utf8_lower(column)
    except pa.ArrowInvalid:
        texts = [x if x is None else x.decode("utf-8", "replace") for x in column.cast(pa.binary()).to_pylist()]
        return pc.utf8_lower(pa.array(texts, pa.string()))


def word_inputs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vector numbers of each word, in small letters, and the number of each text's first word."""
    data, offsets = text_bytes(small_letters(column))
    letter = WORD_BYTES[data]
    within = SIGNS[data]
    within[1:] &= letter[:-1]
    within[:-1] &= letter[1:]
    bounds = offsets[(offsets > 0) & (offsets < len(data))]
    within[bounds] = within[bounds - 1] = within[:1] = within[-1:] = False  # the next text's letters don't count
    data = np.where(within, np.uint8(0xFF), data)  # no byte of UTF-8
    starts, ends, first = find_words(data, offsets, WORD_BYTES)
    inputs = [hash_words(data, starts, np.minimum(ends, starts + most)) % np.uint64(BUCKETS) + np.uint64(k * BUCKETS)
              for k, most in enumerate((10**9, 4, 5))]
    inputs += [mix(x.astype(np.uint64)) % np.uint64(BUCKETS) + np.uint64(3 * BUCKETS) for x in picked_runs(data, starts, ends)]
    return np.stack(inputs, axis=1).astype(np.int32), first


def sample_inputs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`word_inputs`, for about 2 MB of text at a time, which takes a fraction of the memory."""
    parts = [word_inputs(turn.column("text")) for turn in slices(pa.RecordBatch.from_arrays([texts], ["text"]))]
    words = np.concatenate([np.zeros(1, np.int64), *(np.diff(first) for _, first in parts)])
    return np.concatenate([inputs for inputs, _ in parts]), np.cumsum(words)


def picked_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """For each of ``PICKS``, the smallest hash of each word's runs of three bytes; a zero stands before and after a word."""
    if not len(starts):
        return [np.zeros(0, np.uint32) for _ in PICKS]
    lengths = ends - starts
    begins = np.cumsum(lengths) - lengths
    own = data[np.repeat(starts - begins, lengths) + np.arange(lengths.sum())].astype(np.uint32)
    before, after = np.concatenate((own[:1], own[:-1])), np.concatenate((own[1:], own[:1]))
    before[begins] = after[begins + lengths - 1] = 0
    runs = before << np.uint32(16) | own << np.uint32(8) | after
    return [np.minimum.reduceat(runs * factor, begins) for factor in PICKS]


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each window and the number of its text. Texts without words have none."""
    words = np.diff(first)
    count = np.where(words > 0, 1 + np.maximum(0, -(-(words - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(words)), count)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return first[text] + STRIDE * place, text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Parameters, the pass from words to window scores, and the way back for training."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) * 0.3).astype(np.float32)
        self.vectors = draw(VECTORS, SIZE) * np.float32(0.03)
        self.weights = {"inputs": draw(SIZE, 6 * STATES), "bias": np.zeros(6 * STATES, np.float32),
                        "forward": draw(STATES, 3 * STATES), "backward": draw(STATES, 3 * STATES),
                        "attention": draw(2 * STATES), "out": draw(2 * STATES), "level": np.full(1, -1, np.float32)}

    def project(self, inputs: np.ndarray) -> np.ndarray:
        """What each word adds to the gates of both directions, with a last row for places after a text's end."""
        total = sum(self.vectors[column] for column in inputs.T)
        after = np.zeros((1, 6 * STATES), np.float32)
        after[:, :STATES] = after[:, 3 * STATES:4 * STATES] = 30  # the update gate keeps the state as it is
        return np.concatenate((total @ self.weights["inputs"] + self.weights["bias"], after))

    @staticmethod
    def _read(gates: np.ndarray, recurrent: np.ndarray, steps: range, trace: list | None) -> np.ndarray:
        """States of one direction after each step: (step, window, state)."""
        states = np.zeros((WINDOW, gates.shape[1], STATES), np.float32)
        h = np.zeros((gates.shape[1], STATES), np.float32)
        for t in steps:
            own = h @ recurrent
            both = _sigmoid(gates[t, :, :2 * STATES] + own[:, :2 * STATES])
            z, r = both[:, :STATES], both[:, STATES:]
            new = np.tanh(gates[t, :, 2 * STATES:] + r * own[:, 2 * STATES:])
            if trace is not None:
                trace.append((t, h, z, r, new, own[:, 2 * STATES:]))
            h = new + z * (h - new)
            states[t] = h
        return states

    def score(self, projected: np.ndarray, place: np.ndarray, traces: tuple[list, list] | None = None):
        """Logits of windows; ``place`` (step, window) holds row numbers of ``projected``."""
        gates = projected[place]
        forth, back = traces or (None, None)
        states = np.concatenate((
            self._read(gates[:, :, :3 * STATES], self.weights["forward"], range(WINDOW), forth),
            self._read(gates[:, :, 3 * STATES:], self.weights["backward"], range(WINDOW - 1, -1, -1), back)), axis=2)
        focus = states @ self.weights["attention"]
        focus[place == len(projected) - 1] = -1e9
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = np.einsum("tn,tnk->nk", focus, states)
        return pooled @ self.weights["out"] + self.weights["level"], states, focus, pooled

    def gradients(self, inputs: np.ndarray, place: np.ndarray, labels: np.ndarray, weight: np.ndarray):
        """Gradients of the weighted log loss by weights and by what the words added to the gates."""
        traces: tuple[list, list] = ([], [])
        projected = self.project(inputs)
        logits, states, focus, pooled = self.score(projected, place, traces)
        slope = ((_sigmoid(logits) - labels) * weight / len(labels)).astype(np.float32)
        out = {"out": pooled.T @ slope, "level": slope.sum(keepdims=True)}
        by_pooled = slope[:, None] * self.weights["out"]
        by_focus = np.einsum("tnk,nk->tn", states, by_pooled)
        by_focus = focus * (by_focus - (focus * by_focus).sum(axis=0))
        out["attention"] = np.einsum("tn,tnk->k", by_focus, states)
        by_states = focus[:, :, None] * by_pooled + by_focus[:, :, None] * self.weights["attention"]
        by_gates = np.zeros((*place.shape, 6 * STATES), np.float32)
        for k, name in enumerate(("forward", "backward")):
            recurrent, carried = self.weights[name], np.zeros((place.shape[1], STATES), np.float32)
            out[name] = np.zeros_like(recurrent)
            for t, h, z, r, new, own in reversed(traces[k]):
                by_h = carried + by_states[t, :, k * STATES:(k + 1) * STATES]
                by_new = by_h * (1 - z) * (1 - new * new)
                by_z = by_h * (h - new) * z * (1 - z)
                by_r = by_new * own * r * (1 - r)
                inner = np.concatenate((by_z, by_r, by_new * r), axis=1)
                out[name] += h.T @ inner
                carried = by_h * z + inner @ recurrent.T
                by_gates[t, :, 3 * k * STATES:3 * (k + 1) * STATES] = np.concatenate((by_z, by_r, by_new), axis=1)
        inside = place != len(projected) - 1
        by_gates, words = by_gates[inside], inputs[place[inside]]
        total = self.vectors[words].sum(axis=1)
        out["inputs"], out["bias"] = total.T @ by_gates, by_gates.sum(axis=0)
        return out, words, by_gates @ self.weights["inputs"].T


@dataclass(frozen=True)
class Scorer:
    """A trained network and the logit at which texts count as toxic."""

    network: Network
    cut: float
    steepness: float

    def texts(self, column: pa.Array) -> np.ndarray:
        """Scores of whole texts; those without words get 0."""
        inputs, first = word_inputs(column)
        logits, text = window_logits(self.network, inputs, first)
        best = np.full(len(column), -np.inf)
        np.maximum.at(best, text, logits)
        return 1 / (1 + np.exp(-np.clip((best - self.cut) * self.steepness + np.log(THRESHOLD / (1 - THRESHOLD)),
                                        -700, 700))) * (best > -np.inf)


def places(starts: np.ndarray, ends: np.ndarray, after: int) -> np.ndarray:
    """Word numbers of windows by step; ``after`` stands for places beyond the text's end."""
    place = starts + np.arange(WINDOW)[:, None]
    return np.where(place < ends, place, after)


def window_logits(network: Network, inputs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The logit of every window and the number of its text."""
    starts, text = windows(first)
    ends, out = first[text + 1], np.zeros(len(starts))
    for k in range(0, len(starts), 2048):  # consecutive windows share their words
        part = slice(k, k + 2048)
        low = starts[k]
        high = min(starts[part][-1] + WINDOW, ends[part][-1])
        projected = network.project(inputs[low:high])
        out[part] = network.score(projected, places(starts[part] - low, ends[part] - low, high - low))[0]
    return out, text


def altered(inputs: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Inputs of which some words have lost what an altered spelling changes: all but a part of the runs of characters."""
    lost = random.random(inputs.shape) < CHANGED
    lost[:, :3] = True
    return np.where(lost & (random.random((len(inputs), 1)) < ALTERED), VECTORS - 1, inputs)


def train(texts: pa.Array, toxic: np.ndarray, rounds: int = 3, epochs: int = 3) -> Scorer:
    """Learn from labelled texts.

    Labels are those of texts, not of windows. Each toxic text teaches by its most toxic window: at first the
    one whose words speak most for toxic texts, in later rounds the one that the network finds. Other texts teach by their
    worst window and two drawn ones. A quarter of the texts sets the cut.
    """
    inputs, first = sample_inputs(texts)
    words, toxic = np.diff(first), toxic.astype(bool)
    random, network = np.random.default_rng(5), Network()
    teaches = (random.random(len(toxic)) >= 0.25) & (words > 0)
    if not (toxic & teaches).any() or not (~toxic & teaches).any():
        return Scorer(network, 1e9, 1.0)
    share = np.zeros((2, VECTORS))
    for k in np.flatnonzero(teaches):
        share[0 if toxic[k] else 1, np.unique(inputs[first[k]:first[k + 1]])] += 1
    odds = np.log((share[0] + 0.5) / ((toxic & teaches).sum() + 1)) - np.log((share[1] + 0.5) / ((~toxic & teaches).sum() + 1))
    odds = np.where(share[0] + share[1] >= 3, odds, 0)
    network.vectors[:, 0] = np.clip(odds, -1, 4) / 4
    network.vectors[-1] = 0

    starts, text = windows(first)
    evidence = np.concatenate(([0], np.cumsum(np.maximum(odds - 1, 0)[inputs].sum(axis=1))))
    rank = evidence[np.minimum(starts + WINDOW, first[text + 1])] - evidence[starts]
    moments = {k: [np.zeros_like(w), np.zeros_like(w)] for k, w in network.weights.items()}
    spread, step = np.full(VECTORS, 1e-8, np.float32), 0
    for _ in range(rounds):
        order = np.lexsort((-rank, text))
        worst = order[np.concatenate(([True], text[order][1:] != text[order][:-1]))]
        clean = np.flatnonzero((~toxic & teaches)[text])
        chosen = np.concatenate((worst[teaches[text[worst]]],
                                 random.choice(clean, min(len(clean), 2 * int((~toxic & teaches).sum())), False)))
        balance = (~toxic[text[chosen]]).sum() / max(1, toxic[text[chosen]].sum())
        for _ in range(epochs):
            random.shuffle(chosen)
            for k in range(0, len(chosen), 256):
                own = chosen[k:k + 256]
                labels = toxic[text[own]].astype(np.float32)
                found = places(starts[own], first[text[own] + 1], -1)
                used, place = np.unique(found, return_inverse=True)
                used, place = used[used >= 0], place.reshape(found.shape) - (used[0] < 0)
                place = np.where(place < 0, len(used), place)
                slopes, rows, by_vectors = network.gradients(altered(inputs[used], random), place, labels,
                                                             np.where(labels > 0, np.sqrt(balance), 1))
                step += 1
                for name, slope in slopes.items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope * slope - square)
                    network.weights[name] -= (0.01 * (mean / (1 - 0.9**step))
                                              / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
                total = np.zeros((VECTORS, SIZE), np.float32)
                for side in range(rows.shape[1]):
                    np.add.at(total, rows[:, side], by_vectors)
                touched = np.unique(rows)
                spread[touched] += (total[touched] ** 2).mean(axis=1)
                network.vectors[touched] -= 0.02 * total[touched] / np.sqrt(spread[touched])[:, None]
                network.vectors[-1] = 0
        rank = window_logits(network, inputs, first)[0]
    best = np.full(len(words), -np.inf)
    np.maximum.at(best, text, rank)
    judged = ~teaches & (words > 0)
    if not (toxic & judged).any() or not (~toxic & judged).any():
        judged = words > 0
    return Scorer(network, *_cut(best[judged], toxic[judged]))


def _cut(logits: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """The logit that parts the labels with the best F1 (the middle of the best gap), and the steepness around it."""
    order = np.argsort(-logits)
    hits = np.cumsum(toxic[order])
    quality = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    best = np.flatnonzero(quality >= quality.max() - 1e-12)[-1]
    above = logits[order[best]]
    below = logits[order[best + 1]] if best + 1 < len(order) else above - 1
    spread = np.mean(logits[toxic]) - np.mean(logits[~toxic])
    return float(above + below) / 2, float(6 / max(spread, 1e-3))


def passages(text: str, doc_id: str) -> Column:
    """The text, or passages of a long one: each at a place drawn from its own part of the text."""
    size = SAMPLE_LENGTH // PASSAGES
    room = f"(char_length({text}) div {PASSAGES} - {size} + 1)"
    place = f"1 + k * (char_length({text}) div {PASSAGES}) + pmod(xxhash64({doc_id}, k), {room})"
    drawn = F.expr(f"array_join(transform(sequence(0, {PASSAGES - 1}), k -> substring({text}, int({place}), {size})), ' ')")
    return F.when(F.char_length(text) > SAMPLE_LENGTH, drawn).otherwise(F.col(text))


def learn_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", toxic: str = "toxic", doc_id: str = "doc_id",
                   sample: int = SAMPLE) -> Scorer:
    """Train on the texts of about ``sample`` labels of each kind, drawn by a hash of the id. Long texts teach by
    passages.

    ``labels`` has the ids of ``docs`` and 0 or 1. Rows without a text or a label teach nothing. Without texts of both
    kinds all scores are about 0.
    """
    labels = (labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).cast("int").alias("toxic"))
              .where(F.col("toxic").isin(0, 1)))
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, sample / counts.get(1, 1))).otherwise(min(1.0, sample / counts.get(0, 1)))
    few = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < share)  # about 2 * sample rows
    drawn = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
             .where("text IS NOT NULL").join(F.broadcast(few), "doc_id")
             .select(passages("text", "doc_id").alias("text"), "toxic").toArrow())
    drawn = drawn.sort_by([("text", "ascending")]).combine_chunks()
    if not drawn.num_rows:
        return Scorer(Network(), 1e9, 1.0)
    return train(drawn.column("text").combine_chunks(), drawn.column("toxic").to_numpy())


def score_toxicity(docs: DataFrame, scorer: Scorer, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: more toxic) and ``predicted`` (1 from 0.3 on, else 0).

    All windows of each whole text count. Texts that are null or have no words get 0. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)  # of fixed size, about 4 MB

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        score = shared.value.texts(batch.column(text))
        return [pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))]

    return add_columns(docs, "score double, predicted int", lambda: columns, text, drop)


def drop_toxic(docs: DataFrame, scorer: Scorer, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts score below 0.3."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)  # of fixed size, about 4 MB
    return filter_rows(docs, lambda: lambda batch: shared.value.texts(batch.column(text)) < THRESHOLD, text)

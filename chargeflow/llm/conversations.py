"""Repair of conversations whose messages are missing, repeated, cut off or under a wrong role.

A sound conversation may begin with a system message and then alternates between user and assistant, who has the last word.
Every message is kept (K, free), gets another role (R, 1) or is deleted (D, 2); an empty message may be inserted anywhere
(I, 5), and a message that breaks off costs 5 unless deleted. Blank and repeated messages must go. The cheapest sequence of
edits wins, and of equally cheap ones the first in ASCII order.

Hirschberg's method finds it in linear space. Four states say what may follow. From the start forward and from the end backward a
vector of four costs runs to the middle of the conversation; the state where they meet most cheaply splits the work in two,
and each half is solved alike. The forward vector also ranks the edits that lead to each state, so ties are settled where they meet.

The same vectors let a long conversation be worked on in parts, on many machines: parts are cut anywhere, each one
tells what it costs to get from any state to any other, and from that follows where each begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chargeflow.llm.words import slices
from chargeflow.plans.workspace import materialize, ship_package

RELABEL, DELETE, INSERT, BROKEN = 1, 2, 5, 5
#: States by the last role's initial; nothing yet: 0. What an initial leads to from each state, and the empty end of a conversation.
FOLLOWS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
STATES = range(4)
#: What the missing answers cost if the messages end in each state.
CLOSING = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))
ROLES = {"u": "user", "a": "assistant"}
SOUND_PAIRS = ("su", "ua", "au")
_NEVER = 1 << 60
_BLANKS = " \t\n\x0b\x0c\r"


def _free_role(state: int) -> str:
    """The initial of the role that a relabelled or inserted message gets in a state."""
    return "a" if state == 2 else "u"


@lru_cache(maxsize=None)
def _edits(kind: str) -> tuple[tuple[tuple[int, int, str], ...], ...]:
    """For each state a message of this kind can lead to: (state before, cost, edits), inserted messages included.

    Kinds are the role's initial (o: other), as a capital if the message breaks off; b: blank; d: repeated.
    """
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in STATES:
        state = before
        for inserted in range(3):
            cost, edits = INSERT * inserted, "I" * inserted
            options = [(state, cost + DELETE, edits + "D")]
            if kind not in "bd":
                broken = BROKEN * kind.isupper()
                options.append((FOLLOWS[_free_role(state)][state], cost + broken + RELABEL, edits + "R"))
                if state in FOLLOWS.get(kind.lower(), {}):
                    options.append((FOLLOWS[kind.lower()][state], cost + broken, edits + "K"))
            for after, *option in options:
                best[before, after] = min(best.get((before, after), (_NEVER, "")), tuple(option))
            state = FOLLOWS[_free_role(state)][state]
    return tuple(tuple((b, *best[b, a]) for b in STATES if (b, a) in best) for a in STATES)


def forward(kinds: str, start: int) -> list[tuple[int, int]]:
    """For each state the least cost to reach it from ``start``, and the rank of the edits that do so."""
    vector = [(0 if s == start else _NEVER, s) for s in STATES]
    for kind in kinds:
        reached = [min((vector[b][0] + cost, vector[b][1], edits) for b, cost, edits in ways) if ways else (_NEVER, s, "")
                   for s, ways in enumerate(_edits(kind))]
        order = sorted(STATES, key=lambda s: reached[s][1:])
        vector = [(min(reached[s][0], _NEVER), order.index(s)) for s in STATES]
    return vector


def backward(kinds: str, end: int) -> list[int]:
    """For each state the least cost to get from it to ``end``."""
    costs = [0 if s == end else _NEVER for s in STATES]
    for kind in reversed(kinds):
        before = [_NEVER] * 4
        for after, ways in enumerate(_edits(kind)):
            for b, cost, _ in ways:
                before[b] = min(before[b], costs[after] + cost)
        costs = before
    return costs


@lru_cache(maxsize=100_000)
def cheapest_edits(kinds: str, start: int, end: int) -> str:
    """The first of the cheapest edits, in ASCII order, that lead from one state to another."""
    if not kinds:
        return ""
    if len(kinds) == 1:
        return next(edits for before, _, edits in _edits(kinds)[end] if before == start)
    middle = len(kinds) // 2
    there, back = forward(kinds[:middle], start), backward(kinds[middle:], end)
    meet = min(STATES, key=lambda s: (there[s][0] + back[s], there[s][1]))
    return cheapest_edits(kinds[:middle], start, meet) + cheapest_edits(kinds[middle:], meet, end)


def last_state(vector: list[tuple[int, int]]) -> int:
    """The state in which the messages of the cheapest repair end."""
    return min(STATES, key=lambda s: (vector[s][0] + CLOSING[s][0], vector[s][1]))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of conversations from messages in order: a row for each conversation in about 2 MB of text."""
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        for rows in slices(batch):
            owner = pc.dictionary_encode(rows.column("conversation"), null_encoding="encode").indices.to_numpy()
            cuts = np.concatenate(([0], np.flatnonzero(owner[1:] != owner[:-1]) + 1, [rows.num_rows]))
            kinds = np.array(rows.column("kind").to_pylist(), "S1")
            again = pd.DataFrame({"owner": owner, "digest": rows.column("digest").to_pylist()}).duplicated().to_numpy()
            kinds[again & (kinds != b"b")] = b"d"
            bounds, parts = pa.array(cuts, pa.int32()), len(cuts) - 1
            messages = pa.StructArray.from_arrays([rows.column(c) for c in ("turn", "role", "text")], ["turn", "role", "text"])
            edge = np.zeros(parts, dtype=bool)
            edge[[0, -1]] = True  # all others lie whole in these rows
            yield pa.RecordBatch.from_arrays(
                [rows.column("conversation").take(pa.array(cuts[:-1])), pa.array(number + np.arange(parts)), pa.array(edge),
                 pa.StringArray.from_buffers(parts, bounds.buffers()[1], pa.py_buffer(kinds.tobytes())),
                 pa.ListArray.from_arrays(bounds, rows.column("digest")), pa.ListArray.from_arrays(bounds, messages)],
                ["conversation", "part", "edge", "kinds", "digests", "messages"])
            number += parts


def _marked(row: dict) -> str:
    """The kinds of a part's messages once those that an earlier part holds count as repeated."""
    known = set(row["repeated"] or ())
    return "".join("d" if d in known and k != "b" else k for k, d in zip(row["kinds"], row["digests"])) if known else row["kinds"]


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each part costs from any state to any other, with the ranks of the edits."""
    for batch in batches:
        kinds = [_marked(r) for r in batch.select(["kinds", "digests", "repeated"]).to_pylist()]
        ways = [[x for s in STATES for way in forward(k, s) for x in way] for k in kinds]
        columns = [batch.column(c) for c in ("conversation", "part", "first_turn", "last_turn", "first_role", "last_role")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(kinds, pa.string()), pa.array(ways, pa.list_(pa.int64()))],
            ["conversation", "part", "first_turn", "last_turn", "first_role", "last_role", "marked", "ways"])


def _chain(parts: list[dict]) -> Iterator[tuple]:
    """(part, marked, begins, ends, same turn and wrong role order as the part before) for all parts of a conversation."""
    vector, steps = [(0 if s == 0 else _NEVER, s) for s in STATES], []
    for p in parts:
        ways = np.array(p["ways"]).reshape(4, 4, 2).tolist()
        reached = [min((vector[b][0] + ways[b][s][0], vector[b][1], ways[b][s][1], b) for b in STATES) for s in STATES]
        order = sorted(STATES, key=lambda s: reached[s][1:3])
        steps.append([r[3] for r in reached])
        vector = [(min(reached[s][0], _NEVER), order.index(s)) for s in STATES]
    states = [last_state(vector)]
    for came in reversed(steps):
        states.append(came[states[-1]])
    states.reverse()
    for k, p in enumerate(parts):
        before = parts[k - 1] if k else None
        yield (p["part"], p["marked"], states[k], states[k + 1], k == len(parts) - 1,
               int(before is not None and p["first_turn"] is not None and before["last_turn"] == p["first_turn"]),
               int(before is not None and before["last_role"] + p["first_role"] not in SOUND_PAIRS))


_PLAN = "part bigint, marked string, begins int, ends int, closes boolean, same_turn bigint, wrong_order bigint"


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (r for batch in batches for r in batch.to_pylist())
    for _, parts in groupby(rows, key=lambda r: r["conversation"]):
        columns = list(zip(*_chain(list(parts))))
        types = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         [c.split()[0] for c in _PLAN.split(", ")])


_RESULT = ("part bigint, least_turn bigint, greatest_turn bigint, turns bigint, blank bigint, duplicate bigint, truncated bigint, "
           "illegal bigint, cost bigint, audit string, messages array<struct<role: string, text: string>>")


def _mend(row: dict) -> tuple:
    """The result of one part; a part without a plan is a whole conversation."""
    kinds, messages = row["marked"] or row["kinds"], row["messages"]
    begins, ends, closes = row["begins"] or 0, row["ends"], row["closes"] is not False
    if ends is None:
        ends = last_state(forward(kinds, 0))
    audit = cheapest_edits(kinds, begins, ends) + (CLOSING[ends][1] if closes else "")
    repaired, state, left = [], begins, iter(zip(kinds, messages))
    cost = 0
    for edit in audit:
        kind, message = next(left) if edit != "I" else ("", {"text": ""})
        cost += {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}[edit] + BROKEN * (kind.isupper() and edit != "D")
        if edit != "D":
            initial = kind.lower() if edit == "K" else _free_role(state)
            state = FOLLOWS[initial][state]
            repaired.append({"role": message["role"] if edit == "K" else ROLES[initial], "text": message["text"]})
    turns = {m["turn"] for m in messages} - {None}
    initials = [m["role"][:1] for m in messages]
    illegal = sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:])) + (row["wrong_order"] or 0)
    return (row["part"], min(turns, default=None), max(turns, default=None), len(turns) - (row["same_turn"] or 0),
            kinds.count("b"), kinds.count("d"), sum(map(str.isupper, kinds)), illegal, cost, audit, repaired)


def _mended(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
            columns = zip(*map(_mend, rows.to_pylist()))
            yield pa.RecordBatch.from_arrays([rows.column("conversation"), *(
                pa.array(c, schema.field(k).type) for k, c in enumerate(columns))], ["conversation", *schema.names])


def repair_conversations(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row for each conversation of a table of messages, with its faults and its repaired messages.

    Messages count in the order of their turn (null first), then of role and text. Returns the conversation's id;
    ``gaps``, the numbers missing between its turns; its messages that are ``blank``, ``duplicate`` (role and text seen earlier) or
    ``truncated`` (no full stop, exclamation or question mark at the end), each counted once in this order; ``illegal``, the neighbours
    whose roles can't follow each other; ``cost`` and ``audit``, the edits' initials; and ``messages``, an array of (role, text).
    Null roles and texts count as empty; messages without an id make up one conversation.
    """
    ship_package(df.sparkSession)
    ending = F.substring(F.rtrim(F.col("text"), F.lit(_BLANKS)), -1, 1)
    initial = F.substring("role", 1, 1)
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    kind = F.when(ending == "", "b").when(ending.isin(".", "!", "?"), kind).otherwise(F.upper(kind))
    messages = df.select(F.col(conversation).alias("conversation"), F.col(turn).cast("bigint").alias("turn"),
                         *(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))))
    messages = messages.withColumns({
        "kind": kind, "digest": F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256),
        "row": F.monotonically_increasing_id()})  # equal messages may go to several tasks
    order = ["conversation", "turn", "role", "text", "row"]
    id_type = messages.schema["conversation"].dataType.simpleString()
    parts = materialize(messages.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _cut, f"conversation {id_type}, part bigint, edge boolean, kinds string, digests array<string>, "
              "messages array<struct<turn: bigint, role: string, text: string>>"), "conversations")

    edges = parts.where("edge").select(
        "conversation", "part", "kinds", "digests", F.expr("array_min(messages.turn)").alias("first_turn"),
        F.expr("array_max(messages.turn)").alias("last_turn"), F.expr("left(messages[0].role, 1)").alias("first_role"),
        F.expr("left(element_at(messages, -1).role, 1)").alias("last_role"))
    seen = edges.select("conversation", "part", F.explode(F.array_distinct("digests")).alias("digest"))
    earlier = F.min("part").over(Window.partitionBy("conversation", "digest"))
    repeated = (seen.withColumn("first", earlier).where("part > first").groupBy("part")
                .agg(F.collect_list("digest").alias("repeated")))
    weighed = edges.join(repeated, "part", "left").mapInArrow(
        _weigh, f"conversation {id_type}, part bigint, first_turn bigint, last_turn bigint, first_role string, last_role string, "
                "marked string, ways array<bigint>")
    plan = weighed.repartition("conversation").sortWithinPartitions("conversation", "part").mapInArrow(_plan, _PLAN)

    schema = to_arrow_schema(T.StructType.fromDDL(_RESULT))
    mend = partial(_mended, schema=schema)
    result = f"conversation {id_type}, {_RESULT}"
    unplanned = [F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in _PLAN.split(", ")[1:]]
    whole = parts.where("NOT edge").select("*", *unplanned).mapInArrow(mend, result)
    joined = parts.where("edge").join(plan, "part").mapInArrow(mend, result).groupBy("conversation").agg(
        F.min("least_turn").alias("least_turn"), F.max("greatest_turn").alias("greatest_turn"),
        *(F.sum(c).alias(c) for c in ("turns", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.sort_array(F.collect_list(F.struct("part", "audit", "messages"))).alias("own")).select(
        "*", F.array_join("own.audit", "").alias("audit"), F.flatten("own.messages").alias("messages"))
    columns = [F.coalesce(F.expr("greatest_turn - least_turn + 1 - turns"), F.lit(0)).alias("gaps"), "blank", "duplicate",
               "truncated", "illegal", "cost", "audit", "messages"]
    id_column = F.col("conversation").alias(conversation)
    return whole.select(id_column, *columns).unionByName(joined.select(id_column, *columns))

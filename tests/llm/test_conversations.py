"""Repair of conversations against a search of all edits. All chat turns are made up for the test."""

import heapq
import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargeflow.llm import conversations


def cheapest(kinds):
    """The cheapest edits by trying them in order of cost, then of ASCII."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(waiting)
        if at == len(kinds) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        nexts = [(5, "I", at, r) for r in "ua"]
        if at < len(kinds):
            kind = kinds[at]
            nexts.append((2, "D", at + 1, ""))
            if kind not in "bd":
                broken = 5 * kind.isupper()
                nexts += [(broken, "K", at + 1, kind.lower()), *((1 + broken, "R", at + 1, r) for r in "ua")]
        for more, edit, to, role in nexts:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(waiting, (cost + more, audit + edit, to, roles + role))


@settings(max_examples=400, deadline=None)
@given(st.text("suaoSUAObd", max_size=7))
def test_edits_equal_a_search(kinds):
    end = conversations.last_state(conversations.forward(kinds, 0))
    audit = conversations.cheapest_edits(kinds, 0, end) + conversations.CLOSING[end][1]
    assert audit == cheapest(kinds)[1]


def expected(rows):
    """Faults and repair of one conversation's (turn, role, text), in order."""
    seen, kinds, counts = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        kinds += {"blank": "b", "duplicate": "d", "truncated": initial.upper(), None: initial}[fault]
    cost, audit = cheapest(kinds)
    left, repaired = iter(rows), []
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (0, "", "")
        if edit != "D":
            free = "assistant" if repaired and repaired[-1][0][0] == "u" else "user"
            repaired.append((role if edit == "K" else free, text))
    turns = {t for t, *_ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    return gaps, *counts.values(), illegal, cost, audit, repaired


CHATS = {
    1: [(0, "system", "Be brief."), (1, "user", "Why?"), (2, "assistant", "So.")],
    2: [(0, "user", "Why?"), (0, "user", "Why?"), (1, "user", "And"), (5, "assistant", "Yes!\n")],
    3: [(None, "assistant", "Hello."), (None, None, None), (7, "tool", "42."), (8, "user", " \t")],
    4: [(3, "user", "")],
    None: [(1, "user", "No id?"), (2, "assistant", "None.")],
    6: [(k, "uas"[k % 5 % 3:][:1] + "x", f"{k % 9} words." if k % 4 else "cut") for k in range(13)],
}


@pytest.mark.parametrize("size", [2_000_000, 12])
def test_conversations(spark, monkeypatch, size):
    whole = conversations.slices  # with few bytes, parts are cut between any messages
    monkeypatch.setattr(conversations, "slices", lambda batch: whole(batch, "text", size))
    rows = [(i, *m, "mine") for i, chat in CHATS.items() for m in chat]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    got = {r.conv_id: r for r in conversations.repair_conversations(df.repartition(4)).collect()}
    assert got.keys() == CHATS.keys()
    for i, chat in CHATS.items():
        chat = sorted(((t, r or "", x or "") for t, r, x in chat), key=lambda m: (m[0] is not None, m[0] or 0, *m[1:]))
        r = got[i]
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit,
                [(m.role, m.text) for m in r.messages]) == expected(chat)
    assert conversations.repair_conversations(df.limit(0)).count() == 0

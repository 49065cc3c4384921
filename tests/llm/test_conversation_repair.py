"""Conversation repair against an exhaustive search, on chat turns made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from skewlog.llm.conversation_repair import (
    AFTER_ASSISTANT,
    START,
    Message,
    Outlook,
    moves,
    repair,
    repair_conversations,
    report_repairs,
    summarize,
)

SCHEMA = "conv_id long, turn long, role string, text string, step string"


def cheapest_by_trying_all(rows):
    """Least cost and then least letters of all edit sequences, cheapest first."""
    heap, done = [(0, "", 0, START)], set()
    while True:
        cost, letters, place, state = heapq.heappop(heap)
        if place == len(rows) and state in (START, AFTER_ASSISTANT):
            return cost, letters
        if (place, state) not in done:
            done.add((place, state))
            for letter, to, then, price in moves(rows, place, state):
                heapq.heappush(heap, (cost + price, letters + letter, to, then))


def made_up_rows(draw, size, disorder):
    """Alternating roles with faults and wrong roles mixed in."""
    rows, due = [], "user"
    for turn in range(size):
        role = due if draw.random() > disorder else draw.choice(["user", "assistant", "system", " "])
        text = draw.choice([f"Text {turn}.", f"Text {turn}.", f"cut {turn}", "", "Again."]) if draw.random() < disorder else f"Line {turn}!"
        rows.append((turn, role, text))
        due = "assistant" if role == "user" else "user"
    return rows


def test_repairs_are_the_cheapest_and_least():
    draw = random.Random(4)
    for _ in range(1500):
        rows = made_up_rows(draw, draw.randrange(0, 25), draw.choice([0.05, 0.3, 0.8]))
        edits = list(repair(1, rows))
        faulty = [Message(e.turn, e.old_role, "", e.fault) for e in edits if e.edit != "I"]
        cost, letters = cheapest_by_trying_all(faulty)
        assert (summarize(edits)[5], "".join(e.edit for e in edits)) == (cost, letters)
        assert Outlook(faulty)(0, START) <= cost


def test_repaired_conversations_are_sound(spark):
    draw = random.Random(5)
    rows = [(c, *row, "x") for c in range(60) for row in made_up_rows(draw, 12, 0.4)]
    repaired = {}
    for edit in sorted(repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()):
        if edit["role"] is not None:
            repaired.setdefault(edit["conv_id"], []).append((edit["role"], edit["text"]))
    for messages in repaired.values():
        roles = [role for role, _ in messages]
        roles = roles[1:] if roles[0] == "system" else roles
        assert roles and roles == ["user", "assistant"] * (len(roles) // 2)


def test_report(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 4, "user", "And"), (1, 4, "user", "And"),
        (2, None, None, None), (2, None, "user", None),
        (None, 3, "user", "No id?"), (None, 4, "assistant", "None."),
    ]
    found = {r["conv_id"]: tuple(r)[1:] for r in report_repairs(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    # The cut question goes, which costs as much as answering it.
    assert found[1] == (2, 0, 1, 1, 1, 6, "KKDD", sha("user:Hello.\nassistant:Hi!"))
    assert found[2] == (0, 2, 0, 0, 1, 6, "DD", sha(""))
    assert found[None] == (0, 0, 0, 0, 0, 0, "KK", sha("user:No id?\nassistant:None."))
    assert report_repairs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_long_conversation_is_repaired_piece_by_piece():
    rows = [(i, "assistant" if i % 2 else "user", "same" if i % 1000 == 7 else f"Turn {i}.") for i in range(100_000)]
    gaps, blank, duplicate, truncated, *_ = summarize(repair(1, iter(rows)))
    assert (gaps, blank, duplicate, truncated) == (0, 0, 99, 1)

"""Repair the turn structure of conversations with the fewest, cheapest edits.

A sound conversation is an optional system message followed by pairs of a user
and an assistant message.  Rows are taken by turn, those without a turn first.
Each row has at most one fault: ``blank`` (no word in it), ``duplicate`` (role and
text came earlier) or ``truncated`` (it ends without ``.``, ``!`` or ``?``).

Edits and their costs: keep a row 0, give it the role that is due 2, delete it 3,
insert an empty message of the role that is due 2.  Blank and duplicate rows must
go; a truncated row that stays costs 1.  Iterative-deepening A* finds the cheapest
edits: a depth-first search tries them in the order of their letters (D, I, K, R)
below a bound on the whole cost, which rises until a path fits.  A table keeps what
each failed state has shown to be missing, so that it isn't searched again until the
bound allows for it.  The first path found is the answer, so that ties go to the least
sequence of letters.

Long conversations are searched piece by piece.  In a run of sound rows every
cheapest path is in step with the roles, so the rows before and after its middle
can be repaired on their own.  A task therefore holds the texts of one piece, and a
short digest of each earlier message of the conversation, however long that is.

Defined results: a null role or text counts as a single space; a role that begins
with none of ``s``, ``u`` and ``a`` is never due; rows that share a turn are taken by
role and text; rows without conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
DELETE, INSERT, RELABEL, KEEP_TRUNCATED = 3, 2, 2, 1
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
DUE = "uuau"
NEXT = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}
# Sound rows needed on each side of a place where a conversation is cut into pieces.
MARGIN = 3
BATCH_ROWS, BATCH_CHARACTERS = 2_000, 4_000_000


class Message(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """One step of a repair; ``turn``, ``old_role`` and ``fault`` are null for inserted messages."""

    conv_id: object
    step: int
    edit: str
    turn: int | None
    old_role: str | None
    fault: str | None
    role: str | None
    text: str | None


class Outlook:
    """A lower bound on the cost of repairing the rows from each place on.

    Rows that must go cost 3 each, truncated rows 1 and roles other than user and
    assistant 2.  Neighbours of equal role need an edit, which can mend two such pairs
    if they are next to each other: a run of ``n`` pairs needs half of ``n``, rounded up.
    """

    def __init__(self, rows: list[Message]):
        self.fixed, self.system, self.due, self.run = [0], [False], ["u"], [0]
        for row in reversed(rows):
            fixed, system, due, run = self.fixed[-1], self.system[-1], self.due[-1], self.run[-1]
            initial = row.role[:1]
            if row.fault in ("blank", "duplicate"):
                fixed += DELETE
            else:
                fixed += KEEP_TRUNCATED if row.fault else 0
                if initial in ("u", "a"):
                    run = run + 1 if due == initial else 0
                    fixed += RELABEL * (run % 2)
                    due = initial
                else:
                    fixed, system, due, run = fixed + RELABEL, system or initial == "s", "", 0
            for values, value in zip((self.fixed, self.system, self.due, self.run), (fixed, system, due, run)):
                values.append(value)
        for values in (self.fixed, self.system, self.due, self.run):
            values.reverse()

    def __call__(self, place: int, state: int) -> int:
        out_of_step = self.due[place] not in ("", DUE[state]) and self.run[place] % 2 == 0
        spared = state == START and self.system[place]
        return self.fixed[place] + RELABEL * (out_of_step - spared)


def moves(rows: list[Message], place: int, state: int) -> list[tuple[str, int, int, int]]:
    """The edits possible at a place as ``(letter, next place, next state, cost)``, in letter order."""
    due = DUE[state]
    insert = ("I", place, NEXT[due], INSERT)
    if place == len(rows):
        return [insert]
    found = [("D", place + 1, state, DELETE), insert]
    role, fault = rows[place].role[:1], rows[place].fault
    if fault in (None, "truncated"):
        stays = KEEP_TRUNCATED if fault else 0
        if role == due or role == "s" and state == START:
            found.append(("K", place + 1, NEXT[role], stays))
        if role != due:
            found.append(("R", place + 1, NEXT[due], RELABEL + stays))
    return found


def cheapest_edits(rows: list[Message], state: int = START) -> str:
    """Letters of the cheapest edits that end after an assistant message or leave nothing."""
    outlook = Outlook(rows)
    # What failed states have shown the rest to cost at least; it also bounds later searches.
    least: dict[tuple[int, int], int] = {}
    rest = lambda place, now: least.get((place, now)) or outlook(place, now)
    while True:
        bound = rest(0, state)
        # One entry per step of the path: where it leads, its cost so far and the edits left to try there.
        stack = [(0, state, 0, iter(moves(rows, 0, state)))]
        letters: list[str] = []
        while stack:
            place, now, cost, left = stack[-1]
            if place == len(rows) and now in (START, AFTER_ASSISTANT):
                return "".join(letters)
            for letter, to, then, price in left:
                if cost + price + rest(to, then) <= bound:
                    letters.append(letter)
                    stack.append((to, then, cost + price, iter(moves(rows, to, then))))
                    break
            else:
                least[place, now] = min(price + rest(to, then) for _, to, then, price in moves(rows, place, now))
                stack.pop()
                if letters:
                    letters.pop()


def find_fault(role: str, text: str, seen: set[bytes]) -> str | None:
    """The message's first fault; ``seen`` gathers digests of the conversation's messages."""
    digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
    known = digest in seen
    seen.add(digest)
    body = text.strip(SPACE)
    if not body:
        return "blank"
    return "duplicate" if known else None if body[-1] in SENTENCE_ENDS else "truncated"


def in_pieces(messages: Iterable[Message]) -> Iterator[list[Message]]:
    """Runs of messages that can be repaired on their own."""
    piece: list[Message] = []
    sound = 0
    for message in messages:
        before = piece[-1].role[:1] if piece else ""
        initial = message.role[:1]
        sound = 0 if message.fault or initial not in ("u", "a") else sound + 1 if before != initial else 1
        piece.append(message)
        if sound >= 2 * MARGIN and initial == "u":
            yield piece[:-MARGIN]
            piece = piece[-MARGIN:]
            sound = MARGIN
    if piece:
        yield piece


def repair(conv_id, rows: Iterable[tuple]) -> Iterator[Edit]:
    """The edits of one conversation, given its ``(turn, role, text)`` in order."""
    seen: set[bytes] = set()
    filled = ((turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows)
    messages = (Message(*row, find_fault(row[1], row[2], seen)) for row in filled)
    step, state = 0, START
    for piece in in_pieces(messages):
        left = iter(piece)
        for letter in cheapest_edits(piece, state):
            due = DUE[state]
            if letter == "I":
                row, role, text = (None, None, None), ROLES[due], ""
            else:
                message = next(left)
                row, text = (message.turn, message.role, message.fault), message.text
                role = message.role if letter == "K" else ROLES[due]
            if letter == "D":
                role = text = None
            else:
                state = NEXT[role[:1]]
            yield Edit(conv_id, step, letter, *row, role, text)
            step += 1


def summarize(edits: Iterable[Edit]) -> tuple:
    """``gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256`` of one conversation."""
    faults = {None: 0, "blank": 0, "duplicate": 0, "truncated": 0}
    first = last = before = None
    turns = illegal = cost = 0
    letters, digest, joint = bytearray(), hashlib.sha256(), ""
    for edit in edits:
        letters += edit.edit.encode()
        cost += {"D": DELETE, "I": INSERT, "K": 0, "R": RELABEL}[edit.edit]
        if edit.edit != "I":
            faults[edit.fault] += 1
            cost += KEEP_TRUNCATED * (edit.fault == "truncated" and edit.edit != "D")
            if edit.turn is not None and edit.turn != last:
                first, last, turns = edit.turn if first is None else first, edit.turn, turns + 1
            illegal += before is not None and before + edit.old_role[:1] not in ("su", "ua", "au")
            before = edit.old_role[:1]
        if edit.role is not None:
            digest.update(f"{joint}{edit.role}:{edit.text}".encode())
            joint = "\n"
    gaps = last - first + 1 - turns if turns else 0
    counts = faults["blank"], faults["duplicate"], faults["truncated"]
    return gaps, *counts, illegal, cost, letters.decode(), digest.hexdigest()


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        yield conv_id, (row[1:] for row in group)


def _in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(held) >= BATCH_ROWS or size >= BATCH_CHARACTERS:
            yield pack()
            held, size = [], 0
    if held:
        yield pack()


def _per_conversation(conversations: DataFrame, columns: str, rows_of) -> DataFrame:
    """Give ``rows_of`` each conversation's id and ordered rows; what it yields becomes the result."""
    order = [F.asc_nulls_first(c) for c in ("conv_id", "turn", "role", "text")]
    placed = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(*order)
    key = conversations.schema["conv_id"].dataType.simpleString()
    result = f"conv_id {key}, {columns}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}
        schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in result.split(", "))])
        yield from _in_batches((row for c in _conversations(batches) for row in rows_of(*c)), schema)

    return placed.mapInArrow(run, result)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per edit: ``conv_id, step, edit, turn, old_role, fault, role, text``.

    Rows with a ``role``, in the order of ``step``, are the repaired conversation.
    """
    columns = "step bigint, edit string, turn bigint, old_role string, fault string, role string, text string"
    return _per_conversation(conversations, columns, repair)


def report_repairs(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its missing turns, faults and illegal neighbours, and its cheapest repair.

    ``audit`` holds the letters of the edits and ``repaired_sha256`` the digest of the
    repaired ``role:text`` lines.
    """
    columns = (
        "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
        "audit string, repaired_sha256 string"
    )
    return _per_conversation(conversations, columns, lambda conv_id, rows: [(conv_id, *summarize(repair(conv_id, rows)))])

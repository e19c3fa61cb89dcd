"""Repair of conversations whose turns are damaged or out of order.

A sound conversation has an optional system turn and then turns of user and assistant
in pairs, or no turns at all.  Each turn may be kept (cost 0), given the other role (1)
or deleted (2), and an empty turn may be inserted anywhere (5).  Blank and repeated turns
must go, and keeping a turn that breaks off costs 5 more.  The cheapest edits win; among
equally cheap ones, those whose initials (K, R, D, I) come first in the alphabet.

That choice is one minimum over integers.  The high digits of a weight carry the cost, and
the low digits spell the initials so far from the left, one digit each, with zeros up to
a fixed width.  So a smaller weight is a cheaper repair or an equally cheap, earlier one.

Turns of a conversation stream through a task in order, sorted by Spark, and a weight is
kept for each of four states only: nothing yet, after the system, a user or an assistant
turn.  After every :data:`CHUNK` turns the low digits give way to the rank of their state, so weights
stay short however long a conversation is.  Each state also carries a running digest of
its repaired text, so no text is held back.

Defined results: a null role or text counts as one space and a null turn comes first.
Turns with the same number are taken by role, then text.  No rows give no conversation.
Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The space and the control characters from tab to carriage return.
WHITE = " \t\n\x0b\x0c\r"

#: States of a repaired conversation, by the last turn in it.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND = (EMPTY, ASSISTANT)

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
LETTERS = " DIKR"  # in alphabetical order; a digit is a letter's place here

CHUNK = 64
DIGITS = 1 + 3 * CHUNK  # the rank of a state, then at most two insertions and one edit a turn
LOW = (1 << 3 * DIGITS) - 1

RESULT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)
NAMES = ["conv_id", *(column.split()[0] for column in RESULT.split(", "))]


def _insertions(state: int) -> Iterator[tuple[int, int, str, tuple[str, ...]]]:
    """No, one and two inserted turns: the state after them, cost, initials and roles.

    A third would only repeat what fewer do.
    """
    roles: tuple[str, ...] = ()
    for n in range(3):
        yield state, n * INSERT, "I" * n, roles
        state = NEXT[state]
        roles = (*roles, ROLES[state])


@cache
def _edits(initial: str, fault: str) -> tuple:
    """The best way from each state to each other one over a turn with this initial and fault.

    Gives ``(after, before, cost, initials, inserted roles, role)``, where the role is None for a deleted
    turn and '' for a kept one.
    """
    best = {}
    for before in range(4):
        for state, cost, letters, roles in _insertions(before):
            options = [(state, DELETE, "D", None)]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault == "truncated" else 0
                options.append((NEXT[state], REROLE + extra, "R", ROLES[NEXT[state]]))
                if initial == ROLES[NEXT[state]][0]:
                    options.append((NEXT[state], extra, "K", ""))
                if initial == "s" and state == EMPTY:
                    options.append((SYSTEM, extra, "K", ""))
            for after, more, letter, role in options:
                found = (cost + more, letters + letter, roles, role)
                best[after, before] = min(best.get((after, before), found), found, key=lambda edit: edit[:2])
    return tuple((after, before, *edit) for (after, before), edit in best.items())


def _digits(letters: str, place: int) -> int:
    """``letters`` as digits of a weight, the first at ``place`` from the left."""
    value = 0
    for i, letter in enumerate(letters, place):
        value |= LETTERS.index(letter) << 3 * (DIGITS - 1 - i)
    return value


class Repair:
    """The faults and the cheapest repair of one conversation, fed turn by turn."""

    def __init__(self) -> None:
        self.faults = Counter()
        self.gaps = self.illegal = self.turns = 0
        self.last_turn = self.initial = None
        # For each reachable state: weight, digits used, initials of earlier chunks, digest.
        self.best = {EMPTY: (0, 1, None, hashlib.sha256())}

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        """Take the next turn; ``fault`` is '', 'blank', 'duplicate' or 'truncated'."""
        if turn is not None:
            self.gaps += max(0, turn - (turn if self.last_turn is None else self.last_turn) - 1)
            self.last_turn = turn
        self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        self.faults[fault] += 1
        found: dict[int, tuple] = {}
        for after, before, cost, letters, roles, own in _edits(role[:1], fault):
            if before in self.best:
                weight, place = self.best[before][:2]
                weight += (cost << 3 * DIGITS) + _digits(letters, place)
                if after not in found or weight < found[after][0]:
                    found[after] = weight, place + len(letters), before, roles, own
        best = {}
        for after, (weight, place, before, roles, own) in found.items():
            _, _, earlier, digest = self.best[before]
            lines = [f"{r}:" for r in roles]
            if own is not None:
                lines.append(f"{own or role}:{text}")
            if lines:
                digest = digest.copy()
                digest.update((("" if before == EMPTY else "\n") + "\n".join(lines)).encode())
            best[after] = weight, place, earlier, digest
        self.best = best
        self.turns += 1
        if self.turns % CHUNK == 0:
            self._close_chunk()

    def _close_chunk(self) -> None:
        """Store the initials of this chunk, and rank the states by all their initials so far."""
        ranked = sorted(self.best, key=lambda state: self.best[state][0] & LOW)
        for rank, state in enumerate(ranked):
            weight, _, earlier, digest = self.best[state]
            weight_now = (weight >> 3 * DIGITS << 3 * DIGITS) + (rank << 3 * (DIGITS - 1))
            self.best[state] = weight_now, 1, (earlier, self._spell(weight)), digest

    @staticmethod
    def _spell(weight: int) -> str:
        """The initials in the low digits after the rank."""
        places = (weight >> 3 * i & 7 for i in range(DIGITS - 2, -1, -1))
        return "".join(LETTERS[place] for place in places if place)

    def finish(self) -> tuple:
        """The result columns of the conversation."""
        ends = []
        for before, (weight, place, earlier, digest) in self.best.items():
            for state, cost, letters, roles in _insertions(before):
                if state in SOUND:
                    total = weight + (cost << 3 * DIGITS) + _digits(letters, place)
                    ends.append((total, before, earlier, digest, roles))
                    break
        weight, _, chunk, digest, roles = min(ends, key=lambda end: end[0])
        if roles:
            digest.update("".join(f"\n{role}:" for role in roles).encode())
        parts = [self._spell(weight)]
        while chunk:
            chunk, letters = chunk
            parts.append(letters)
        faults = (self.faults[fault] for fault in ("blank", "duplicate", "truncated"))
        audit = "".join(reversed(parts))
        return self.gaps, *faults, self.illegal, weight >> 3 * DIGITS, audit, digest.hexdigest()


def _results(turns: Iterable[tuple]) -> Iterator[tuple]:
    """One result for each conversation of sorted turns, which are read one at a time."""
    for conv_id, own in groupby(turns, itemgetter(0)):
        repair = Repair()
        for _, *turn in own:
            repair.add(*turn)
        yield conv_id, *repair.finish()


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The faults and the cheapest repair of every conversation.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  The result holds,
    per ``conv_id``, the turn numbers missing (``gaps``), the turns that are ``blank``,
    ``duplicate`` or ``truncated`` (each by its first fault), the ``illegal`` pairs of
    neighbouring roles, and the ``cost``, initials (``audit``) and digest of the repair.

    Repeats are found by conversation and content, so that they meet in one task without
    the rest of their conversation.
    """
    text = F.coalesce("text", F.lit(" "))
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    rows = rows.withColumn("digest", F.unhex(F.md5("text"))).withColumn("number", F.row_number().over(same))
    ending = F.rtrim("text", F.lit(WHITE))
    fault = (
        F.when(ending == "", "blank")
        .when(F.col("number") > 1, "duplicate")
        .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    turns = rows.select("conv_id", "turn", "role", "text", fault.alias("fault"), "number")
    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "number")
    schema = f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}, {RESULT}"

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (turn for batch in batches for turn in zip(*(c.to_pylist() for c in batch.columns[:5]), strict=True))
        for results in batched(_results(turns), 1000):
            yield pa.record_batch(list(map(pa.array, zip(*results, strict=True))), NAMES)

    return in_order.mapInArrow(repair, schema)

"""Conversation repair against a search through all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from platewise.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
WHITE = " \t\n\x0b\x0c\r"


def sort_key(row):
    turn, role, text = row
    return (turn is not None, turn or 0, role, text)


def brute_force(rows):
    """Faults and best edits by trying every edit of every turn and all insertions of up to two turns."""
    rows = sorted(((turn, *(" " if value is None else value for value in row)) for turn, *row in rows), key=sort_key)
    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(WHITE)
        faults.append("b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    options = []
    for (_, role, text), fault in zip(rows, faults):
        own = [("D", 2, None)]
        if fault not in ("b", "d"):
            extra = 5 * (fault == "t")
            own += [("K", extra, (role, text)), ("R", 1 + extra, ("user", text)), ("R", 1 + extra, ("assistant", text))]
        options.append(own)
    before = [("", 0, ())] + [
        ("I" * n, 5 * n, tuple((r, "") for r in roles)) for n in (1, 2) for roles in product(("user", "assistant"), repeat=n)
    ]
    # The best ways so far by their last role; 40 of each leave room for ties that later turns decide.
    ways = {"": [(0, "", ())]}
    for own in [*options, None]:
        grown = {}
        for kept in ways.values():
            for cost, audit, out in kept:
                for letters, more, inserted in before:
                    for letter, last, row in own or [("", 0, None)]:
                        new = (cost + more + last, audit + letters + letter, out + inserted + ((row,) if row else ()))
                        roles = "".join(r[:1] or "?" for r, _ in new[2])
                        if re.fullmatch("s?(ua)*u?", roles):
                            key = roles[-1:], not roles
                            grown.setdefault(key, set()).add(new)
        ways = {key: sorted(found)[:40] for key, found in grown.items()}
    whole = [w for found in ways.values() for w in found if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in w[2]))]
    cost, audit, out = min(whole)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, digest


def repaired(spark, made):
    rows = [(conv, *row, "a clashing column") for conv, some in made.items() for row in some]
    return {r.conv_id: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}


def test_repairs_match_a_search_through_all_edits(spark):
    pick = random.Random(6)
    texts = ["Fine.", "Yes!", "cut off", "", " \n", None, "Why?", "Ünïcode.", "Ends. \t"]
    roles = ["user", "assistant", "system", "user", "assistant", "tool", None, ""]
    made = {
        i: [(pick.choice([None, *range(9)]), pick.choice(roles), pick.choice(texts)) for _ in range(pick.randrange(1, 9))]
        for i in range(120)
    }
    made[None] = [(0, "user", "Hi.")]
    assert repaired(spark, made) == {conv: brute_force(some) for conv, some in made.items()}


def test_weights_of_many_chunks_decide_like_one(spark):
    pick = random.Random(7)
    rows = [(i, pick.choice(["user", "assistant", "system"]), pick.choice(["Fine.", "cut", f"{i}."])) for i in range(400)]
    made = {conv: [(turn, role, text) for turn, role, text in rows[conv:]] for conv in (0, 1, 2)}
    assert repaired(spark, made) == {conv: brute_force(some) for conv, some in made.items()}


def test_a_sound_conversation_is_left_alone_and_no_turns_give_nothing(spark):
    sound = [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")]
    assert repaired(spark, {1: sound})[1][:7] == (0, 0, 0, 0, 0, 0, "KKK")
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_very_long_turn_is_digested_whole(spark):
    long = "word " * 400_000 + "end."
    digest = hashlib.sha256(f"user:{long}\nassistant:Yes.".encode()).hexdigest()
    assert repaired(spark, {1: [(0, "user", long), (1, "assistant", "Yes.")]})[1][5:] == (0, "KK", digest)

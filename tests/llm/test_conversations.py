"""Conversation repair against all edits tried by dynamic programming.

All turns are made up for the tests.
"""

import hashlib
import random
import re

import pytest

from socialstream.llm.conversation_repair import FINISHED, FOLLOWS, Repair, cheapest_edits, transcript_hashes

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place int, conversation string"
SPACE = "\x20\t\n\x0b\x0c\r"


def best_by_table(turns, start=0, ends=FINISHED):
    """Cheapest and then smallest edits from a table over turns and states."""
    best = {start: (0, "")}

    def with_inserts(states):
        for _ in range(3):
            for state, (cost, edits) in list(states.items()):
                for speaker in "ua":
                    if (state, speaker) in FOLLOWS:
                        to = FOLLOWS[state, speaker]
                        states[to] = min(states.get(to, (10**9, "")), (cost + 3, edits + "I"))
        return states

    for turn in turns:
        following = {}
        for state, (cost, edits) in with_inserts(best).items():
            options = [(state, cost + 4, "D")]
            if turn != "-":
                more = 3 * turn.isupper()
                options += [(FOLLOWS[state, turn.lower()], cost + more, "K")] if (state, turn.lower()) in FOLLOWS else []
                options += [(FOLLOWS[state, s], cost + 3 + more, "R") for s in "ua" if (state, s) in FOLLOWS]
            for to, total, letter in options:
                following[to] = min(following.get(to, (10**9, "")), (total, edits + letter))
        best = following
    found = [v for k, v in with_inserts(best).items() if k in ends]
    return min(found) if found else None


def test_search_equals_table():
    rng = random.Random(5)
    for _ in range(1500):
        turns = "".join(rng.choices("uauasxUASX-", k=rng.randrange(9)))
        assert cheapest_edits(turns) == best_by_table(turns), turns
        start, end = rng.randrange(4), rng.randrange(4)
        assert cheapest_edits(turns, start, (end,)) == best_by_table(turns, start, (end,)), (turns, start, end)


def expected(rows):
    """Faults, edits and transcript of one conversation of (turn, role, text) rows in order."""
    seen, codes, counts = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    for _, role, text in rows:
        bare = text.strip(SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        initial = role[:1] if role[:1] in tuple("sua") else "x"
        codes += "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
        if fault:
            counts[fault] += 1
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit = best_by_table(codes)
    lines, place, state = [], 0, 0
    for letter in audit:
        if letter in "IR":
            speaker = "assistant" if state == 2 else "user"
            lines.append(speaker + ":" + ("" if letter == "I" else rows[place][2]))
            state = FOLLOWS[state, speaker[0]]
        elif letter == "K":
            lines.append(rows[place][1] + ":" + rows[place][2])
            state = FOLLOWS[state, rows[place][1][0]]
        place += letter != "I"
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up_conversations(seed):
    rng, rows = random.Random(seed), {}
    for conversation in [None, *range(40)]:
        n = {7: 64, 8: 65, 9: 300}.get(conversation, rng.randrange(1, 9))
        turns = []
        for turn in range(n):
            role = rng.choice([("user", "assistant")[turn % 2]] * 5 + ["system", "user", None, "tool"])
            text = rng.choice([f"Turn {turn}.", f"Turn {turn}!  \n", f"Turn {turn}", "Again.", "", " \t", None, "é" * 2000 + "?"])
            turns.append((None if turn == 0 and n % 2 else turn, role, text))
            if rng.random() < 0.1:
                turns.append(turns[-1])
        rows[conversation] = [t for t in turns if rng.random() > 0.1] or turns
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_repair_equals_plain_version(spark, seed):
    rows = made_up_conversations(seed)
    table = [(c, *t, 0, "x") for c, turns in rows.items() for t in turns]
    random.Random(0).shuffle(table)
    repair = Repair(spark.createDataFrame(table, SCHEMA).repartition(5))
    hashes = {r["conv_id"]: r["transcript_sha256"] for r in transcript_hashes(repair.turns).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    found = {r["conv_id"]: (*r[1:], hashes.get(r["conv_id"], empty)) for r in repair.audits.collect()}
    assert found == {c: expected(turns) for c, turns in rows.items()}
    roles = {}
    for r in sorted(repair.turns.collect(), key=lambda r: r["place"]):
        roles[r["conv_id"]] = roles.get(r["conv_id"], "") + r["role"][0]
    assert all(re.fullmatch("s?(ua)+", r) for r in roles.values())


def test_no_conversations(spark):
    repair = Repair(spark.createDataFrame([], SCHEMA))
    assert repair.audits.count() == repair.turns.count() == transcript_hashes(repair.turns).count() == 0

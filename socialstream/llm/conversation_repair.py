"""Repair conversations so that user and assistant take turns, with the cheapest edits.

A conversation is in order if it is empty or has an optional system turn and then pairs of a
user and an assistant turn.  Turns are kept (K), given another role (R) or deleted (D), and turns
without text are inserted (I); blank and repeated turns have to go.  The answer has the lowest
cost and, among equals, the first edits in ASCII order.

The edits are found by iterative-deepening A* (Korf, 1985): a depth-first search in ASCII order of
the edits within a bound that grows by the least excess.  A transposition table keeps, for
every state that failed, the least cost still needed from there, so no state is searched
again before the bound allows for it.  The search sees one letter per turn; texts stay in Spark.

Long conversations are cut into stretches of ``STRETCH`` turns that are searched apart, from every
state they can begin in to every state they can end in, and then joined.  Neither a stretch nor
its search grows with the conversation.  Only the list of edits of one conversation, a few bytes
per turn, comes together in one place.

Turns follow each other by turn number, null first, then by role and the digest of their text.  A
null role or text counts as one space; a null conversation id is an id of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialstream.operators.arrival import range_parts
from socialstream.session import cut_lineage

STRETCH = 64
DELETE, INSERT, REROLE, MEND = 4, 3, 3, 3
SOLID = r"[^\x20\x09-\x0D]"

# What the conversation ends in: nothing yet, its system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FINISHED = (NOTHING, ASSISTANT)
FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}


def _edits(turns: str, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits in ASCII order: letter, cost, next turn, next state."""
    speaker = ASSISTANT if state == USER else USER
    turn = turns[at : at + 1]
    if turn:
        yield "D", DELETE, at + 1, state
    yield "I", INSERT, at, speaker
    if turn and turn != "-":
        mend = MEND if turn.isupper() else 0
        if (state, turn.lower()) in FOLLOWS:
            yield "K", mend, at + 1, FOLLOWS[state, turn.lower()]
        yield "R", REROLE + mend, at + 1, speaker


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str, start: int = NOTHING, ends: tuple[int, ...] = FINISHED) -> tuple[int, str] | None:
    """Cost and letters of the best edits that lead from ``start`` over all turns to one of ``ends``.

    ``turns`` has the initial of each role, ``x`` for other roles, in upper case if the text is
    truncated, and ``-`` for a turn that has to go.  None if no edits lead there.
    """
    needed = [0]
    for turn in reversed(turns):
        needed.append(needed[-1] + (DELETE if turn in "-X" else MEND if turn.isupper() or turn == "x" else 0))
    least = [[cost] * 4 for cost in reversed(needed)]

    def descend(at: int, state: int, budget: int) -> str | None:
        if at == len(turns) and state in ends:
            return ""
        excess = []
        for letter, cost, following, reached in _edits(turns, at, state):
            if cost + least[following][reached] <= budget:
                rest = descend(following, reached, budget - cost)
                if rest is not None:
                    return letter + rest
            excess.append(cost + least[following][reached])
        least[at][state] = max(least[at][state], min(excess))
        return None

    while (bound := least[0][start]) <= DELETE * len(turns) + 3 * INSERT:
        letters = descend(0, start, bound)
        if letters is not None:
            return bound, letters
    return None


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ways through every stretch: ``start, end, cost, edits``."""
    ways = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
    for batch in batches:
        found = []
        for stretch, turns in zip(batch.column("stretch").to_pylist(), batch.column("turns").to_pylist()):
            if stretch == 0 and len(turns) < STRETCH:  # the whole conversation
                cases = [(NOTHING, FINISHED)]
            else:
                cases = [(start, (end,)) for start in (range(4) if stretch else [NOTHING]) for end in range(4)]
            results = [(start, ends[-1], cheapest_edits(turns, start, ends)) for start, ends in cases]
            found.append([{"start": a, "end": b, "cost": r[0], "edits": r[1]} for a, b, r in results if r])
        yield pa.RecordBatch.from_arrays([batch.column("conversation"), batch.column("stretch"), pa.array(found, ways)], ["conversation", "stretch", "ways"])


def _join_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best way through all stretches of a conversation."""
    for batch in batches:
        costs, audits = [], []
        for stretches in batch.column("stretches").to_pylist():
            best = {NOTHING: (0, "")}
            for stretch in stretches:
                reached = {}
                for way in stretch["ways"]:
                    if way["start"] in best:
                        cost, edits = best[way["start"]]
                        reached.setdefault(way["end"], []).append((cost + way["cost"], edits + way["edits"]))
                best = {end: min(options) for end, options in reached.items()}
            cost, edits = min(best[end] for end in FINISHED if end in best)
            costs.append(cost)
            audits.append(edits)
        yield pa.RecordBatch.from_arrays([batch.column("conversation"), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["conversation", "cost", "audit"])


def _numbered(turns: DataFrame) -> DataFrame:
    """Add ``place``, the number of each turn in its conversation from 0, without one task per conversation."""
    order = ["turn", "role", "digest"]
    ranged = range_parts(turns, ["conversation", *order])[0]
    earlier = Window.partitionBy("conversation").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("conversation", "_part").count().select("conversation", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    own = Window.partitionBy("conversation", "_part").orderBy(*order)
    numbered = ranged.withColumn("number", F.row_number().over(own)).join(starts, ["conversation", "_part"])
    return cut_lineage(numbered.withColumn("place", F.col("first") + F.col("number") - 1).drop("_part", "first", "number"))


class Repair:
    """The faults and cheapest edits of all conversations, and the repaired turns.

    ``audits`` has one row per conversation: its id, ``gaps`` in the turn numbers, turns that are
    ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated`` (no end mark; each turn
    counts once, for the first of these), ``illegal`` neighbours, the ``cost`` and the ``audit``, one
    letter per edit.  ``turns`` has the id, ``place``, ``role`` and ``text`` of every repaired turn.
    An empty table gives empty results; other columns are ignored.
    """

    def __init__(self, turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"):
        role, text = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" ")) for c in (role_col, text_col))
        conversation = F.struct(F.col(f"`{id_col}`").alias("id"))
        last = F.regexp_extract(text, rf"({SOLID})[\x20\x09-\x0D]*\z", 1)
        narrow = turns.select(
            conversation.alias("conversation"), F.col(f"`{turn_col}`").cast("bigint").alias("turn"), role.alias("role"), F.sha2(text, 256).alias("digest"),
            (~text.rlike(SOLID)).alias("blank"), (~last.isin(".", "!", "?")).alias("open"),
        )
        numbered = _numbered(narrow)
        first = numbered.groupBy("conversation", "role", "digest").agg(F.min("place").alias("place")).select("conversation", "place", F.lit(True).alias("first"))
        fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("open"), "truncated").otherwise("")
        initial = F.substring("role", 1, 1)
        initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
        rows = cut_lineage(numbered.join(first, ["conversation", "place"], "left").select(
            "conversation", "place", "turn", "role", "digest", fault.alias("fault"), initial.alias("initial")
        ))
        self.id_col = id_col
        self.audits = self._audit(rows)
        self.turns = self._repaired(rows, turns.select(conversation.alias("conversation"), role.alias("role"), F.sha2(text, 256).alias("digest"), text.alias("text")))

    def _audit(self, rows: DataFrame) -> DataFrame:
        letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
        joined = lambda column: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", column.alias("letter")))), lambda t: t["letter"]), "")
        stretches = cut_lineage(rows.groupBy("conversation", F.expr(f"place div {STRETCH}").alias("stretch")).agg(
            joined(letter).alias("turns"), joined(F.col("initial")).alias("initials")
        ))
        kind = rows.schema["conversation"].dataType.simpleString()
        ways = stretches.select("conversation", "stretch", "turns").mapInArrow(
            _search, f"conversation {kind}, stretch bigint, ways array<struct<start: int, end: int, cost: bigint, edits: string>>"
        )
        edits = ways.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("stretch", "ways"))).alias("stretches")).mapInArrow(
            _join_stretches, f"conversation {kind}, cost bigint, audit string"
        )

        # Neighbours are compared within a stretch and across its end.
        following = stretches.select("conversation", (F.col("stretch") - 1).alias("stretch"), F.substring("initials", 1, 1).alias("next"))
        pairs = F.concat("initials", F.coalesce("next", F.lit("")))
        legal = F.regexp_count(pairs, F.lit("s(?=u)|u(?=a)|a(?=u)"))
        illegal = stretches.join(following, ["conversation", "stretch"], "left").groupBy("conversation").agg(F.sum(F.length(pairs) - 1 - legal).alias("illegal"))

        number = lambda name: F.count_if(F.col("fault") == name).alias(name)
        faults = rows.groupBy("conversation").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"), number("blank"), number("duplicate"), number("truncated")
        )
        return cut_lineage(faults.join(illegal, "conversation").join(edits, "conversation").select(
            F.col("conversation.id").alias(self.id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
        ))

    def _repaired(self, rows: DataFrame, texts: DataFrame) -> DataFrame:
        """Every turn that stays, with its text, and the inserted ones.

        Repeated turns are gone, so role and text name a turn of its conversation.
        """
        kind = rows.schema["conversation"].dataType.simpleString()
        audits = self.audits.select(F.struct(F.col(f"`{self.id_col}`").alias("id")).alias("conversation"), "audit")
        outcomes = audits.mapInArrow(_outcomes, f"conversation {kind}, number bigint, place bigint, speaker string")
        kept = outcomes.where("place is not null").join(rows.select("conversation", "place", "role", "digest"), ["conversation", "place"])
        texts = texts.groupBy("conversation", "role", "digest").agg(F.first("text").alias("text"))
        spoken = kept.join(texts, ["conversation", "role", "digest"]).select("conversation", "number", F.coalesce("speaker", "role").alias("role"), "text")
        inserted = outcomes.where("place is null").select("conversation", "number", F.col("speaker").alias("role"), F.lit("").alias("text"))
        return spoken.unionByName(inserted).select(F.col("conversation.id").alias(self.id_col), F.col("number").alias("place"), "role", "text")


def _outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn of the repaired conversation: its number, the turn it comes from, and its new role if it gets one."""
    names = ["conversation", "number", "place", "speaker"]
    for batch in batches:
        for i, audit in enumerate(batch.column("audit").to_pylist()):
            # A repaired conversation has an odd number of turns only if a system turn opens it.
            system = len(audit.replace("D", "")) % 2
            places, speakers, place = [], [], 0
            for letter in audit:
                if letter != "D":
                    speaker = ("user", "assistant")[(len(places) - system) % 2]
                    speakers.append(None if letter == "K" else speaker)
                    places.append(None if letter == "I" else place)
                place += letter != "I"
            n = len(places)
            conversation = batch.column("conversation").take(pa.array([i] * n, pa.int32()))
            yield pa.RecordBatch.from_arrays([conversation, pa.array(range(n), pa.int64()), pa.array(places, pa.int64()), pa.array(speakers, pa.string())], names)


def transcript_hashes(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines: ``id_col, transcript_sha256``.

    Takes ``id_col, place, role, text``.  Turns are hashed as they pass by in order, so no
    conversation is held in memory.
    """
    kind = turns.schema[id_col].dataType.simpleString()
    lines = turns.select(F.col(f"`{id_col}`").alias("id"), "place", F.concat_ws(":", "role", "text").alias("line"))

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        done = lambda: pa.RecordBatch.from_arrays([pa.array([current], ids), pa.array([running.hexdigest()])], [id_col, "transcript_sha256"])
        for batch in batches:
            ids = batch.column(0).type
            for conversation, line in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if running is not None and conversation == current:
                    running.update(b"\n")
                else:
                    if running is not None:
                        yield done()
                    current, running = conversation, hashlib.sha256()
                running.update(line.encode())
        if running is not None:
            yield done()

    return lines.repartition("id").sortWithinPartitions("id", "place").mapInArrow(hash_lines, f"`{id_col}` {kind}, transcript_sha256 string")

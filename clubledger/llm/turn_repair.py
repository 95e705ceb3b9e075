"""Conversations put back in order: the cheapest edits after which user and assistant take turns.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user's and an assistant's turn. Turns can be kept, given another role,
deleted, or inserted empty. Between two turns, a repaired conversation is in one
of four states (nothing yet, after the system, the user, the assistant), so a
stretch of turns is summed up by the least cost from each state to each other.

The edits come from Hirschberg's divide and conquer: costs up to the middle and
costs after it meet there, the best state to cross in is fixed, and both halves
are solved alone. Only costs of two rows are ever held, never a table of them.
A long conversation lies in several tasks: their stretches are summed up apart,
joined at the seams, and then solved apart.

Of equally cheap repairs, the one is taken whose edits, written as a string of
``D`` (delete), ``I`` (insert), ``K`` (keep) and ``R`` (new role), come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import product

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .common import written

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The speaker whose turn comes next in each state, and the state after that turn.
NEXT = ("user", "user", "assistant", "user")
AFTER = {"user": USER, "assistant": ASSISTANT}
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
#: Added for a truncated turn that stays.
TRUNCATED = 1
NEVER = 1 << 40
BLANK = r"[^\x20\x09-\x0D]"
ENDED = r"[.!?][\x20\x09-\x0D]*\z"

Step = tuple[int, str]


@lru_cache(maxsize=None)
def steps(role: str, fault: str | None) -> dict[tuple[int, int], Step]:
    """How a turn can lead from one state to another: the cost and the edits, inserted turns before it included."""
    found: dict[tuple[int, int], Step] = {}
    late = TRUNCATED if fault == "truncated" else 0
    for state, inserted in product(STATES, range(3)):
        at = state
        for _ in range(inserted):
            at = AFTER[NEXT[at]]
        moves = [(at, COSTS["D"], "D")]
        if fault not in ("blank", "duplicate"):
            moves.append((AFTER[NEXT[at]], COSTS["R"] + late, "R"))
            if role == NEXT[at][0] or (role == "s" and at == START):
                moves.append((SYSTEM if role == "s" else AFTER[NEXT[at]], COSTS["K"] + late, "K"))
        for to, cost, edit in moves:
            option = (inserted * COSTS["I"] + cost, "I" * inserted + edit)
            found[state, to] = min(found.get((state, to), option), option)
    return found


#: Costs and inserted turns that end a conversation after its last turn.
ENDINGS: dict[int, Step] = {START: (0, ""), SYSTEM: (2 * COSTS["I"], "II"), USER: (COSTS["I"], "I"), ASSISTANT: (0, "")}

#: For each state, the least cost to be there and the place of its edits in the order of strings.
Front = tuple[tuple[int, int], ...]


def front_at(state: int) -> Front:
    return tuple((0 if s == state else NEVER, 0) for s in STATES)


@lru_cache(maxsize=1 << 16)
def advance(front: Front, stretch: tuple[tuple[int, int, int, object], ...]) -> Front:
    """The front after a turn or a whole stretch, given as ``(from, to, cost, order)``.

    No string of edits begins another one with as many turns, so of equal costs
    the order before the stretch decides, and the order within it only if that is equal.
    """
    best: dict[int, tuple] = {}
    for state, to, cost, order in stretch:
        if front[state][0] < NEVER:
            option = (front[state][0] + cost, front[state][1], order)
            best[to] = min(best.get(to, option), option)
    ranks = {key: i for i, key in enumerate(sorted(option[1:] for option in best.values()))}
    return tuple((best[s][0], ranks[best[s][1:]]) if s in best else (NEVER, 0) for s in STATES)


@lru_cache(maxsize=None)
def turn(code: str) -> tuple[tuple[int, int, int, object], ...]:
    """A turn as a stretch; its code is the role's initial, in upper case if the turn must go, and ``!`` if it is cut off."""
    return tuple((a, b, *step) for (a, b), step in steps(*read_code(code)).items())


CODES = {"s": "sS1", "u": "uU2", "a": "aA3", "?": "?X4"}


def read_code(code: str) -> tuple[str, str | None]:
    for role, (whole, gone, cut) in CODES.items():
        if code in (whole, gone, cut):
            return role, None if code == whole else "blank" if code == gone else "truncated"
    raise ValueError(code)


def relative(front: Front) -> tuple[int, Front]:
    """The least cost of a front, and the front without it, of which there are few."""
    least = min(cost for cost, _ in front)
    return least, tuple((cost - least if cost < NEVER else NEVER, rank) for cost, rank in front)


def run(front: Front, codes: str) -> Front:
    total = 0
    for code in codes:
        least, front = relative(advance(front, turn(code)))
        total += least
    return tuple((cost + total if cost < NEVER else NEVER, rank) for cost, rank in front)


@lru_cache(maxsize=1 << 16)
def retreat(costs: tuple[int, ...], code: str) -> tuple[int, ...]:
    """For each state before a turn, the least cost to the end, given those after it."""
    return tuple(min((cost + costs[b] for a, b, cost, _ in turn(code) if a == state), default=NEVER) for state in STATES)


def run_back(state: int, codes: str) -> list[int]:
    costs, total = tuple(0 if s == state else NEVER for s in STATES), 0
    for code in reversed(codes):
        costs = retreat(costs, code)
        least = min(costs)
        costs, total = tuple(min(c - least, NEVER) for c in costs), total + least
    return [c + total for c in costs]


def summed_up(codes: str) -> list[int]:
    """Cost and order of the best edits between all pairs of states, ``from`` by ``to``."""
    return [value for state in STATES for pair in run(front_at(state), codes) for value in pair]


def crossings(stretches: list[list[int]]) -> list[int]:
    """The states before, between and after the stretches of one conversation, on its best path."""
    options = [tuple((a, b, values[8 * a + 2 * b], values[8 * a + 2 * b + 1]) for a in STATES for b in STATES
                     if values[8 * a + 2 * b] < NEVER) for values in stretches]
    fronts = [front_at(START)]
    for stretch in options:
        fronts.append(advance(fronts[-1], stretch))
    state = min(STATES, key=lambda s: (fronts[-1][s][0] + ENDINGS[s][0], fronts[-1][s][1]))
    path = [state]
    for front, stretch in zip(reversed(fronts[:-1]), reversed(options)):
        state = min((front[a][0] + cost, front[a][1], order, a) for a, b, cost, order in stretch if b == state)[3]
        path.append(state)
    return path[::-1]


def solve(codes: str, state: int, to: int) -> list[str]:
    """The best edits of each turn between two states."""
    edits, open_parts = [], [(0, len(codes), state, to)]
    while open_parts:
        start, end, state, to = open_parts.pop()
        if end - start == 1:
            edits.append(steps(*read_code(codes[start]))[state, to][1])
            continue
        middle = (start + end) // 2
        before, after = run(front_at(state), codes[start:middle]), run_back(to, codes[middle:end])
        cross = min(STATES, key=lambda s: (before[s][0] + after[s], before[s][1]))
        open_parts += [(middle, end, cross, to), (start, middle, state, cross)]
    return edits


def repaired_roles(codes: str, edits: list[str], state: int) -> list[tuple[list[str], str | None]]:
    """For each turn, the roles of the turns inserted before it and its own new role, if it gets one."""
    found = []
    for code, edit in zip(codes, edits):
        new = []
        for _ in range(edit.count("I")):
            new.append(NEXT[state])
            state = AFTER[NEXT[state]]
        found.append((new, NEXT[state] if edit[-1] == "R" else None))
        if edit[-1] != "D":
            state = SYSTEM if edit[-1] == "K" and code in CODES["s"] else AFTER[NEXT[state]]
    return found


def initial(role: Column) -> Column:
    letter = F.substring(F.coalesce(role, F.lit("")), 1, 1)
    return F.when(letter.isin("s", "u", "a"), letter).otherwise("?")


def judged_turns(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` with its ``fault``, its ``stretch`` of the conversation and its ``place`` in it.

    Turns come in the order of their number, missing ones first; equal numbers
    are ordered by role and text. The first fault counts: ``blank`` (no text),
    ``duplicate`` (an earlier turn has the same role and text), ``truncated``
    (the text does not end a sentence). Missing roles and texts are blanks.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")),
                        F.monotonically_increasing_id().alias("row"))
    order = ["conv_id", "turn", "role", "text", "row"]
    rows = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("stretch"), F.monotonically_increasing_id().alias("place")), "turns")
    said = [F.xxhash64("role", "text").alias("said"), F.sha2(F.concat_ws("\n", "role", "text"), 256).alias("said_also")]
    firsts = rows.groupBy("conv_id", *said).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    fault = (F.when(~F.col("text").rlike(BLANK), "blank").when(F.col("is_first").isNull(), "duplicate")
             .when(~F.col("text").rlike(ENDED), "truncated"))
    return rows.join(firsts, "place", "left").withColumn("fault", fault).drop("is_first", "row")


EDITS = "array<struct<before array<string>, role string, edit string>>"


def sums_of(codes: pd.Series) -> pd.Series:
    return codes.map(summed_up)


def path_through(stretches: pd.Series) -> pd.Series:
    return stretches.map(lambda parts: crossings([part["sums"] for part in parts]))


def best_edits(codes: pd.Series, state: pd.Series, to: pd.Series) -> pd.Series:
    def edits(codes: str, state: int, to: int) -> list[tuple]:
        found = solve(codes, state, to)
        return [(new, role, edit[-1]) for edit, (new, role) in zip(found, repaired_roles(codes, found, state))]

    return pd.Series([edits(*row) for row in zip(codes, state, to)], dtype=object)


def code_of(role: Column, fault: Column) -> Column:
    """One character for all that the choice of edits depends on."""
    kind = F.when(fault.isin("blank", "duplicate"), 2).when(fault == "truncated", 3).otherwise(1)
    first = initial(role)
    codes = F.lit(CODES["?"])
    for letter in "sua":
        codes = F.when(first == letter, CODES[letter]).otherwise(codes)
    return F.substring(codes, kind, F.lit(1))


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation of ``turns(conv_id, turn, role, text)``, one row each.

    ``edit`` is D, K or R for the turns there are, with their ``fault`` and the
    role they had (``was``), and I for inserted turns, which have no number and
    an empty text. ``role`` and ``text`` are those after the repair; ``place``
    and ``part`` give the order. Rows without a ``conv_id`` form one
    conversation; columns other than the four are ignored.
    """
    judged = judged_turns(turns)
    stretches = judged.groupBy("conv_id", "stretch").agg(
        F.array_sort(F.collect_list(F.struct("place", code_of(F.col("role"), F.col("fault")).alias("code")))).alias("turns"))
    stretches = written(stretches.select("conv_id", F.col("turns.place")[0].alias("head"), F.col("turns.place").alias("places"),
                                         F.array_join("turns.code", "").alias("codes")), "stretches")
    paths = stretches.select("conv_id", "head", F.pandas_udf(sums_of, "array<bigint>")("codes").alias("sums")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("head", "sums"))).alias("parts"))
    seams = paths.select("parts", F.pandas_udf(path_through, "array<int>")("parts").alias("path")).select(F.posexplode("parts.head").alias("i", "head"), "path")
    after = F.get("path", F.col("i") + 1)
    closing = (F.when(F.col("i") + 2 < F.size("path"), F.array()).when(after == USER, F.array(F.lit("assistant")))
               .when(after == SYSTEM, F.array(F.lit("user"), F.lit("assistant"))).otherwise(F.array()))
    edits = stretches.join(seams, "head").select(
        "places", F.pandas_udf(best_edits, EDITS)("codes", F.get("path", "i"), after).alias("edits"), closing.alias("closing")).select(
        F.posexplode(F.arrays_zip("places", "edits")).alias("i", "of"), F.size("places").alias("n"), "closing").select(
        F.col("of.places").alias("place"), "of.edits.*", F.when(F.col("i") == F.col("n") - 1, F.col("closing")).alias("closing"))

    def turn_row(part: Column, edit: Column, role: Column, text: Column, of_turn: bool) -> Column:
        own = lambda name: F.col(name) if of_turn else F.lit(None).cast(rows.schema[name].dataType)
        return F.struct(part.cast("int").alias("part"), own("turn").alias("turn"), role.alias("role"), text.alias("text"),
                        edit.alias("edit"), own("fault").alias("fault"), own("was").alias("was"))

    rows = judged.withColumnRenamed("role", "was").join(edits, "place")
    inserted = lambda roles, first: F.transform(roles, lambda role, i: turn_row(i + first, F.lit("I"), role, F.lit(""), False))
    itself = turn_row(F.lit(0), F.col("edit"), F.coalesce("role", "was"), F.col("text"), True)
    return rows.select("conv_id", "place", F.inline(F.concat(
        inserted(F.col("before"), -F.size("before")), F.array(itself), inserted(F.coalesce("closing", F.array()), F.lit(1)))))


REPORT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
          "repaired_sha256 string")


class Summary:
    """What a report says of one conversation, from its edits in order."""

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.speaker = None
        self.numbers = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.text, self.joint = sha256(), ""

    def add(self, turn: int | None, role: str, text: str, edit: str, fault: str | None, was: str | None) -> None:
        if edit != "I":
            self.illegal += self.speaker is not None and self.speaker + was[:1] not in ("su", "ua", "au")
            self.speaker = was[:1]
            if turn is not None and turn != self.last:
                self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        if fault:
            self.faults[fault] += 1
        self.cost += COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        self.audit.append(edit)
        if edit != "D":
            self.text.update(f"{self.joint}{role}:{text}".encode())
            self.joint = "\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest())


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair costs, edits and a digest of the repaired text for every one of ``conversations(conv_id)``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose
    speakers may not follow each other. Conversations without turns have zeros
    and the digest of an empty text. A conversation's edits stream through one
    task, as its digest needs them in order; only their letters are kept.
    """
    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, summary = None, None
        for batch in batches:
            done = []
            for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if summary is None or conv_id != current:
                    if summary:
                        done.append((current, *summary.row()))
                    current, summary = conv_id, Summary()
                summary.add(*row)
            yield from rows_of(done)
        if summary:
            yield from rows_of([(current, *summary.row())])

    def rows_of(found: list[tuple]) -> list[pa.RecordBatch]:
        return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in found], schema).to_batches()

    names = ["conv_id", "turn", "role", "text", "edit", "fault", "was"]
    edits = repair_turns(turns).repartition("conv_id").sortWithinPartitions("place", "part").select(*names)
    report = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT}"
    schema = to_arrow_schema(StructType.fromDDL(report))
    found = edits.mapInArrow(summaries, report).withColumnRenamed("conv_id", "of")
    nothing = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return conversations.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id", *(F.coalesce(name, nothing.get(name, F.lit(0).cast("long"))).alias(name) for name in schema.names[1:]))

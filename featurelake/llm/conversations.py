"""Repair of conversations whose turns are missing, repeated, cut short or out of order.

A conversation should be empty, or alternate between user and assistant, after at most one
system turn, and end with the assistant. The cheapest edits that achieve this are found by
dynamic programming over the turns: the costs of all that is still to come form a vector over
the grammar's states. Less their least, only a few such vectors exist. So the step over every
block of turns is looked up in a table of all vectors and blocks, in the way of the Four
Russians. To write down the edits, each block is expanded backward from the vector behind it,
and among equally cheap edits the first in ASCII order is taken at every turn.

Conversations of any length are handled in segments, which tasks take on their own: a segment
maps each vector behind it to the one before it, and each state before it to the one behind.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelake.llm.common import saved

#: Costs of the edits. An undeleted turn that is cut short costs ``CUT_SHORT`` more.
REROLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1
#: Roles are told apart by their initials; any other initial is the last of these.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
#: For each state (nothing yet, after system, after user, after assistant): the states that a
#: system, user, assistant or other turn leads to; -1: not allowed there.
NEXT = ((1, 2, -1, -1), (-1, 2, -1, -1), (-1, -1, 3, -1), (-1, 2, -1, -1))
#: A turn is a symbol: its role's number, 4 more if it is cut short, or this if it must go.
GONE = 8
SYMBOLS = 9
BLOCK = 4
#: A turn's first fault.
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
#: Names of the roles by number, and the role of the last turn in each state.
NAMES = ("system", "user", "assistant")
ROLE_AFTER = (OTHER, SYSTEM, USER, ASSISTANT)
LEGAL = np.zeros((4, 4), bool)
LEGAL[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True
WHITE = " \t\n\x0b\f\r"


class Step(NamedTuple):
    """The cheapest edits from one state over one turn: their initials and the next state."""

    edits: str
    state: int


class BlockTables:
    """Vectors of costs to come, and the steps between them, for single turns and for blocks.

    A vector is known by its number; number 0 stands at the end of a conversation.
    """

    def __init__(self) -> None:
        end, self.ends = self._with_inserts([0, 99, 99, 0], [Step("", x) for x in range(4)])
        self.vectors, known, single, self.steps = [end], {end: 0}, [], []
        for after in self.vectors:  # grows as new vectors are found
            found = [self._before(after, symbol) for symbol in range(SYMBOLS)]
            for costs, _ in found:
                if costs not in known:
                    known[costs] = len(self.vectors)
                    self.vectors.append(costs)
            single.append([known[costs] for costs, _ in found])
            self.steps.append([steps for _, steps in found])
        self.single = np.array(single)  # by vector and symbol: the vector before the turn
        self.blocks = np.arange(len(single))[:, None]
        for _ in range(BLOCK):  # one more turn in front; a block's first turn counts least
            self.blocks = self.single[self.blocks].reshape(len(single), -1)

    @staticmethod
    def _with_inserts(costs: list[int], steps: list[Step]) -> tuple[tuple[int, ...], list[Step]]:
        """The costs, less their least, and steps if turns may be inserted first."""
        for _ in range(2):
            for x, to in enumerate(NEXT):
                for y in {to[USER], to[ASSISTANT]} - {-1}:
                    found = (INSERT + costs[y], "I" + steps[y].edits)
                    if found < (costs[x], steps[x].edits):
                        costs[x], steps[x] = found[0], Step(found[1], steps[y].state)
        return tuple(c - min(costs) for c in costs), steps

    def _before(self, after: tuple[int, ...], symbol: int) -> tuple[tuple[int, ...], list[Step]]:
        """The costs before a turn, from those after it, and the first cheapest edits in ASCII order."""
        role, more = symbol % 4, CUT_SHORT * (symbol // 4)
        costs, steps = [], []
        for x, to in enumerate(NEXT):
            options = [(DELETE + after[x], "D", x)]
            if symbol != GONE:
                options += [(more + after[to[role]], "K", to[role])] * (to[role] >= 0)
                options += [(REROLE + more + after[y], "R", y) for y in {to[USER], to[ASSISTANT]} - {-1}]
            cost, edit, state = min(options)
            costs.append(cost)
            steps.append(Step(edit, state))
        return self._with_inserts(costs, steps)

    def _split(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the whole blocks, and the turns left over behind them."""
        whole = len(symbols) - len(symbols) % BLOCK
        return symbols[:whole].reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK), symbols[whole:]

    def before(self, symbols: np.ndarray) -> np.ndarray:
        """For every vector behind these turns, the one before them."""
        blocks, rest = self._split(symbols)
        vector = np.arange(len(self.vectors))
        for s in rest[::-1]:
            vector = self.single[vector, s]
        for block in blocks[::-1]:
            vector = self.blocks[vector, block]
        return vector

    def trace(self, symbols: np.ndarray, vector: int, state: int) -> tuple[list[str], int]:
        """The edits at each turn, given the vector behind the turns and the state before them,
        and the state behind them. At the end of a conversation, ``ends`` has more inserts."""
        blocks, rest = self._split(symbols)
        behind = [vector]
        for s in rest[::-1]:
            vector = self.single[vector, s]
        for block in blocks[::-1]:
            behind.append(vector)
            vector = self.blocks[vector, block]
        edits = []
        for start in range(0, len(symbols), BLOCK):
            steps, v = [], behind.pop() if start < len(blocks) * BLOCK else behind[0]
            for s in symbols[start : start + BLOCK][::-1]:
                steps.append(self.steps[v][s])
                v = self.single[v, s]
            for step in reversed(steps):
                edits.append(step[state].edits)
                state = step[state].state
        return edits, state


@lru_cache(maxsize=1)
def tables() -> BlockTables:
    """The tables, built once per Python worker from the costs and the grammar."""
    return BlockTables()


def coded_turns(turns: DataFrame) -> DataFrame:
    """A light row per turn: ``conv`` (its id, which may be null), ``place`` (by which turns of a
    conversation are ordered), ``initial`` of its role by number, and ``fault``.

    Equal turns are counted first, so that
    a turn repeated a million times is one row until its copies are spread again.
    """
    ending = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    shape = keyed_turns(turns).select("conv", "key", (ending == "").alias("blank"), (~ending.isin(".", "!", "?")).alias("cut"))
    counted = saved(shape.groupBy("conv", "key", "blank", "cut").count(), "turn-shapes")
    said = F.struct("key.role", "key.a", "key.b").alias("said")
    again = counted.filter("not blank").groupBy("conv", said).agg(F.min("key").alias("first"), F.count("*").alias("turns")).filter("turns > 1")
    joined = counted.withColumn("said", said).join(saved(again.drop("turns"), "repeated-turns"), ["conv", "said"], "left")
    spread = joined.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "count")))
    seen = (F.col("copy") > 1) | F.coalesce(F.col("key") > F.col("first"), F.lit(False))
    start = F.left("key.role", F.lit(1))
    initial = F.when(start == "s", SYSTEM).when(start == "u", USER).when(start == "a", ASSISTANT).otherwise(OTHER)
    fault = F.when(F.col("blank"), BLANK).when(seen, DUPLICATE).when(F.col("cut"), TRUNCATED).otherwise(0)
    return saved(spread.select("conv", F.struct("key", "copy").alias("place"), initial.cast("long").alias("initial"), fault.cast("long").alias("fault")), "coded-turns")


def keyed_turns(turns: DataFrame) -> DataFrame:
    """``conv``, ``key`` (equal for equal turns; nulls first, then by turn) and ``text``."""
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.struct(turns["turn"].alias("turn"), role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"))
    return turns.select(F.struct(turns["conv_id"].alias("id")).alias("conv"), key.alias("key"), text.alias("text"))


def segments_of(coded: DataFrame) -> DataFrame:
    """Neighbouring turns of one conversation, as many as an Arrow batch has.

    ``at`` is the first one's place; ``whole`` tells that no other segment has turns of the
    conversation, which is certain unless the segment begins or ends its batch.
    """
    ordered = coded.repartitionByRange("conv", "place").sortWithinPartitions("conv", "place")
    schema = coded.select(
        "conv", F.col("place").alias("at"), F.array("place").alias("places"), F.array("initial").alias("initials"), F.array("fault").alias("faults"), F.lit(True).alias("whole")
    ).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            conv = np.asarray(batch["conv"].field("id").dictionary_encode().indices.fill_null(-1))
            starts = np.flatnonzero(np.concatenate(([True], np.diff(conv) != 0)))
            offsets = pa.array(np.append(starts, len(batch)), "i4")
            lists = [pa.ListArray.from_arrays(offsets, batch[c]) for c in ("place", "initial", "fault")]
            inner = np.ones(len(starts), bool)
            inner[[0, -1]] = False
            first = [batch[c].take(pa.array(starts)) for c in ("conv", "place")]
            yield pa.RecordBatch.from_arrays([*first, *lists, pa.array(inner)], names=schema.names)

    return saved(ordered.mapInArrow(run, schema), "conversation-segments")


def symbols_of(segment: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The symbols of each segment's turns."""
    for initials, faults in zip(segment["initials"], segment["faults"], strict=True):
        initial, fault = np.asarray(initials.values), np.asarray(faults.values)
        yield np.where((fault == BLANK) | (fault == DUPLICATE), GONE, initial + 4 * (fault == TRUNCATED))


def carried(segments: DataFrame, order: Column, step: Callable[[np.ndarray, int], list[int]]) -> DataFrame:
    """``conv``, ``at``, ``value`` and ``n``: the segments of each conversation numbered from 1,
    and what each is given if the first gets 0 and every other what the one before it makes of
    its own value: ``step(symbols, vector)[value]``. Only these short lists are grouped."""
    maps = segments.select("conv", "at", F.array(F.lit(0).cast("long")).alias("step"))
    schema = segments.select("conv", "at", F.lit(0).cast("long").alias("value"), F.lit(1).alias("n")).schema

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [list(map(int, step(s, v))) for s, v in zip(symbols_of(batch), batch["vector"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["conv"], batch["at"], pa.array(made, pa.list_(pa.int64()))], ["conv", "at", "step"])

    def carry(group: pa.Table) -> pa.Table:
        steps, value, given = group["step"].to_pylist(), 0, np.zeros(len(group), "i8")
        for i in np.argsort(np.asarray(group["n"])):
            given[i] = value
            value = steps[i][value]
        return pa.table([group["conv"], group["at"], pa.array(given), group["n"]], names=schema.names)

    ranked = segments.mapInArrow(apply, maps.schema).withColumn("n", F.row_number().over(Window.partitionBy("conv").orderBy(order)))
    return saved(ranked.groupBy("conv").applyInArrow(carry, schema), "segment-links")


def linked_segments(segments: DataFrame) -> DataFrame:
    """All segments with the ``vector`` behind them, the ``state`` before them, whether they are
    the ``last`` of their conversation, and ``before``, the initial of the turn before them."""
    parts = segments.filter("not whole").withColumn("vector", F.lit(0).cast("long"))
    vectors = carried(parts, F.desc("at"), lambda symbols, _: tables().before(symbols))
    vectors = vectors.select("conv", "at", F.col("value").alias("vector"), (F.col("n") == 1).alias("last"))
    behind = parts.drop("vector").join(vectors, ["conv", "at"])
    states = carried(behind, F.asc("at"), lambda symbols, vector: [tables().trace(symbols, vector, x)[1] for x in range(4)])
    ends = parts.select("conv", "at", F.element_at("initials", -1).alias("end"))
    before = ends.select("conv", "at", F.lag("end").over(Window.partitionBy("conv").orderBy("at")).alias("before"))
    links = vectors.join(states.select("conv", "at", F.col("value").alias("state")), ["conv", "at"]).join(before, ["conv", "at"])
    joined = segments.join(links, ["conv", "at"], "left")
    return joined.fillna({"vector": 0, "state": 0, "last": True})


def edited_segments(segments: DataFrame) -> DataFrame:
    """Per segment: ``audit``, ``cost``, ``illegal`` and ``turns``, those of the repaired
    conversation: ``key`` (null: inserted) and ``role`` (null: as it was)."""
    turn = F.struct(F.when(F.col("last"), F.col("at.key")).alias("key"), F.lit(None).cast("string").alias("role"))  # both may be null
    zero = F.lit(0).cast("long")
    schema = segments.select("conv", "at", "whole", F.lit("").alias("audit"), zero.alias("cost"), zero.alias("illegal"), F.array(turn).alias("turns")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use = tables()
        for batch in batches:
            audits, costs, illegal, made, sizes = [], [], [], [], []
            keys, known = batch["places"].flatten().field("key"), 0
            context = zip(*(batch[c].to_pylist() for c in ("vector", "state", "last", "before")), strict=True)
            for symbols, initials, (vector, state, last, before) in zip(symbols_of(batch), batch["initials"], context, strict=True):
                edits, end = use.trace(symbols, vector, state)
                edits = edits + [use.ends[end].edits] * last
                cost, turns, role = 0, len(made), ROLE_AFTER[state]
                for i, letters in enumerate(edits):
                    for letter in letters:
                        cost += COSTS[letter]
                        if letter == "D":
                            continue
                        kept = letter == "K"
                        role = SYSTEM if kept and symbols[i] % 4 == SYSTEM else ASSISTANT if role == USER else USER
                        made.append((None if letter == "I" else known + i, None if kept else NAMES[role]))
                        cost += CUT_SHORT * (letter != "I" and symbols[i] >= 4)
                known += len(symbols)
                audits.append("".join(edits))
                costs.append(cost)
                sizes.append(len(made) - turns)
                row = np.asarray(initials.values)
                row = row if before is None else np.append(before, row)
                illegal.append(int((~LEGAL[row[:-1], row[1:]]).sum()))
            source, roles = pa.array([m[0] for m in made], pa.int64()), pa.array([m[1] for m in made], pa.string())
            items = pa.StructArray.from_arrays([keys.take(source), roles], ["key", "role"])
            turns = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), "i4"), items)
            yield pa.RecordBatch.from_arrays(
                [batch["conv"], batch["at"], batch["whole"], pa.array(audits), pa.array(costs, pa.int64()), pa.array(illegal, pa.int64()), turns], names=schema.names
            )

    return saved(segments.mapInArrow(run, schema), "edited-segments")


class Repair(NamedTuple):
    """``summary``: a row per conversation; ``turns``: those of all repaired conversations."""

    summary: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken in order of ``turn``, nulls first; equal places are ordered by role. A null
    role or text counts as empty, and a null ``conv_id`` is a conversation of its own. A turn's
    first fault counts: ``blank`` (only white space), ``duplicate`` (role and text came earlier
    in the conversation) or ``truncated`` (its last character but white space is not one of
    ``.!?``). Blank and duplicate turns are deleted.

    ``summary``: conv_id, gaps (turn numbers missing between the first and the last), blank,
    duplicate, truncated, illegal (neighbours whose roles may not follow each other), cost and
    audit, the initials of the cheapest edits in order: Keep, Rerole, Delete, Insert.
    ``turns``: conv_id, position from 0, role and text. Inserted turns have an empty text.
    Other columns of the input are left out. An empty table gives none of either.
    """
    coded = coded_turns(turns)
    edited = edited_segments(linked_segments(segments_of(coded)))
    number = F.col("place.key.turn")
    faults = [F.count_if(F.col("fault") == code).alias(name) for code, name in enumerate(("blank", "duplicate", "truncated"), 1)]
    counts = coded.groupBy("conv").agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).cast("long").alias("gaps"), *faults
    )
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "audit"))), lambda s: s["audit"]), "")
    edits = edited.groupBy("conv").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), audit.alias("audit"))
    summary = counts.join(edits, "conv").select(F.col("conv.id").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    size = edited.filter("not whole").select("conv", "at", F.size("turns").alias("size"))
    earlier = Window.partitionBy("conv").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    shifts = size.select("conv", "at", F.sum("size").over(earlier).alias("shift"))
    shifted = edited.join(shifts, ["conv", "at"], "left").select("conv", F.coalesce("shift", F.lit(0)).alias("shift"), F.posexplode("turns").alias("i", "made"))
    result = shifted.select("conv", "made.key", "made.role", (F.col("shift") + F.col("i")).alias("position"))
    texts = keyed_turns(turns).groupBy("conv", "key").agg(F.any_value("text").alias("text"))
    kept = result.filter("key is not null").join(texts, ["conv", "key"]).select("conv", "position", F.coalesce("role", "key.role").alias("role"), "text")
    inserted = result.filter("key is null").select("conv", "position", "role", F.lit("").alias("text"))
    return Repair(summary, kept.union(inserted).select(F.col("conv.id").alias("conv_id"), "position", "role", "text"))

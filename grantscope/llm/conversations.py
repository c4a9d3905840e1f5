"""Finds faults in conversations and repairs them to the order of speakers that chat training expects.

A repaired conversation is empty, or one optional system turn followed by pairs of a user's and an assistant's
turn.  A generalised LR parser reads the turns over this grammar and may, at a cost, delete a turn, give it
another role or insert an empty one.  Its alternatives share a graph-structured stack: those whose stacks end
in the same state accept the same continuations, so only the cheapest of them stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.plans.materialize import materialize

BLANKS = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added for a truncated turn that stays.
TRUNCATED_COST = 5

# Parser states, named for what the stack ends in.
START, SYSTEM, USER, PAIRS = range(4)
#: State after reading the initial of a role.  An assistant's turn completes a pair, which is reduced at once:
#: "pairs: user assistant | pairs user assistant".
MOVES = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (PAIRS, "u"): USER, (USER, "a"): PAIRS}
COMPLETE = (START, PAIRS)
#: Letters of an audit after which the part that all alternatives share is set aside.
SETTLE = 256


class Path(NamedTuple):
    """The cheapest way to one stack top; of equally cheap ones, that whose audit sorts first."""

    cost: int
    audit: str


class Parser:
    """Reads one conversation, a turn at a time."""

    def __init__(self) -> None:
        self.settled: list[str] = []
        self.tops = self._with_inserts({START: Path(0, "")})

    @staticmethod
    def _offer(tops: dict[int, Path], state: int | None, path: Path) -> bool:
        if state is None or (state in tops and tops[state] <= path):
            return False
        tops[state] = path
        return True

    def _with_inserts(self, tops: dict[int, Path]) -> dict[int, Path]:
        """``tops`` and what empty turns inserted after them lead to."""
        waiting = list(tops)
        while waiting:
            state = waiting.pop()
            path = Path(tops[state].cost + COSTS[INSERT], tops[state].audit + INSERT)
            waiting += [to for role in "ua" if self._offer(tops, to := MOVES.get((state, role)), path)]
        return tops

    def read(self, initial: str, fault: str | None) -> None:
        """Take the next turn: the first letter of its role, and its fault if it has one."""
        tops: dict[int, Path] = {}
        for state, (cost, audit) in self.tops.items():
            self._offer(tops, state, Path(cost + COSTS[DELETE], audit + DELETE))
            if fault in (BLANK, DUPLICATE):
                continue
            cost += TRUNCATED_COST if fault == TRUNCATED else 0
            self._offer(tops, MOVES.get((state, initial)), Path(cost + COSTS[KEEP], audit + KEEP))
            for role in "ua":
                self._offer(tops, MOVES.get((state, role)), Path(cost + COSTS[REROLE], audit + REROLE))
        self.tops = self._with_inserts(tops)
        if len(self.tops[START].audit) >= SETTLE and (shared := commonprefix([x.audit for x in self.tops.values()])):
            self.settled.append(shared)
            self.tops = {state: Path(cost, audit[len(shared) :]) for state, (cost, audit) in self.tops.items()}

    def result(self) -> Path:
        """Cost and audit of the cheapest repair."""
        cost, audit = min(self.tops[state] for state in COMPLETE if state in self.tops)
        return Path(cost, "".join(self.settled) + audit)


def examined_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, at, turn, role, text, fault, illegal)`` per row of ``turns(conv_id, turn, role, text)``.

    ``at`` numbers a conversation's rows from 1 by turn, nulls first, and rows of one turn by role and text.
    ``fault`` is the first that applies: ``blank`` text, ``duplicate`` of an earlier role and text, or a
    ``truncated`` text, whose last visible character ends no sentence.  ``illegal`` is true if the role can't follow
    the one before it.  A null role or text counts as empty.  Other columns are ignored.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("role", "text")])
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("at")
    initial = F.left("role", F.lit(1))
    pair = F.concat(F.lag(initial).over(in_order), initial)
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = (
        F.when(last == "", BLANK)
        .when(F.row_number().over(alike) > 1, DUPLICATE)
        .when(~last.isin(".", "!", "?"), TRUNCATED)
    )
    numbered = filled.select("*", F.row_number().over(in_order).alias("at"), F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"))
    return numbered.select("conv_id", "at", "turn", "role", "text", fault.alias("fault"), "illegal")


def cheapest_repairs(examined: DataFrame) -> DataFrame:
    """``(conv_id, cost, audit)`` per conversation of ``examined_turns``.

    ``audit`` has one letter for each edit in order: K keeps a turn, R gives it another role, D deletes it and I
    inserts an empty one.  A conversation passes through one task turn by turn, without its texts.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])
        current, parser = None, None
        for batch in batches:
            done = []
            for conv_id, initial, fault in zip(*(x.to_pylist() for x in batch.columns)):
                if parser is None or conv_id != current:
                    if parser:
                        done.append((current, *parser.result()))
                    current, parser = conv_id, Parser()
                parser.read(initial, fault)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), schema.types)], schema=schema)
        if parser:
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((current, *parser.result()), schema.types)], schema=schema)

    ordered = examined.repartition("conv_id").sortWithinPartitions("conv_id", "at")
    signs = ordered.select(F.col("conv_id").cast("long"), F.left("role", F.lit(1)).alias("initial"), "fault")
    return signs.mapInArrow(parse, "conv_id long, cost long, audit string")


def fault_counts(examined: DataFrame) -> DataFrame:
    """Per conversation: turn numbers missing between its first and last (``gaps``), and rows with each fault."""
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return examined.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.coalesce(F.col("fault") == x, F.lit(False))).alias(x) for x in (BLANK, DUPLICATE, TRUNCATED)],
        F.count_if("illegal").alias("illegal"),
    )


def repaired_turns(examined: DataFrame, repairs: DataFrame) -> DataFrame:
    """``(conv_id, position, role, text)``: the turns that ``repairs`` leaves, numbered from 1 in each conversation.

    The audit settles the new roles: a repaired conversation alternates between user and assistant, after a system
    turn if its length is odd.
    """
    so_far = Window.partitionBy("conv_id").orderBy("step")
    letters = repairs.select("conv_id", F.posexplode(F.split("audit", "")).alias("step", "edit")).where("edit != ''")
    counted = letters.select(
        F.col("conv_id").alias("of"),
        "edit",
        F.count_if(F.col("edit") != INSERT).over(so_far).alias("row"),
        F.count_if(F.col("edit") != DELETE).over(so_far).alias("position"),
        F.count_if(F.col("edit") != DELETE).over(Window.partitionBy("conv_id")).alias("length"),
    ).where(F.col("edit") != DELETE)
    own = (F.col("edit") != INSERT) & (F.col("at") == F.col("row")) & F.col("conv_id").eqNullSafe(F.col("of"))
    speaker = F.when((F.col("length") - F.col("position")) % 2 == 1, "user").otherwise("assistant")
    return counted.join(examined.select("conv_id", "at", "role", "text"), own, "left").select(
        F.col("of").alias("conv_id"),
        "position",
        F.when(F.col("edit") == KEEP, F.col("role")).otherwise(speaker).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


class RepairedConversations(NamedTuple):
    """``report`` has one row per conversation, ``turns`` one per repaired turn."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> RepairedConversations:
    """Faults and cheapest repair of every conversation of ``turns(conv_id, turn, role, text)``.

    Rows without a conv_id form one conversation.  An empty table gives empty results.  See ``examined_turns``,
    ``fault_counts``, ``cheapest_repairs`` and ``repaired_turns`` for the columns.
    """
    examined = materialize(examined_turns(turns))
    repairs = materialize(cheapest_repairs(examined))
    counts = fault_counts(examined).withColumnRenamed("conv_id", "of")
    report = repairs.join(counts, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit"
    )
    return RepairedConversations(report, repaired_turns(examined, repairs))

"""Repair the turn structure of conversations at the least cost, by weighted interval parsing.

A sound conversation is empty, or pairs of a user's and an assistant's turn, perhaps after a system
turn. The grammar of repairs is in Chomsky normal form. Its symbols stand for the turns that lead
from one state of a conversation to another (nothing yet, after the system, the user or the
assistant); a symbol becomes one edited turn, or two symbols that meet in a state between. A span of
turns has a cell for each symbol with its cheapest edits, as (cost, audit); turns that may be
inserted around a turn are closed over in the cells of that single turn.

Cells are combined from shorter to longer spans. There is a symbol for every state in between, so a
parse of a span can be cut in two at any turn: one cut per span finds its best cells, and a long
conversation may be parsed in pieces by many tasks. Cells of equal cost hold the same turns'
letters with as many insertions, so that none of their audits begins another, and the least one
stays the least when more is joined to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.llm.common import BLANKS, broadcast_within
from aerocast.llm.digests import EMPTY_SHA256, joined_sha256
from aerocast.session import cut_lineage, temporary_tables

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
START, SYSTEM, USER, ASSISTANT = range(4)
MOVES = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SYMBOLS = [(START, START), (START, SYSTEM), (START, USER), (START, ASSISTANT), (SYSTEM, SYSTEM), (SYSTEM, USER),
           (SYSTEM, ASSISTANT), (USER, USER), (USER, ASSISTANT), (ASSISTANT, USER), (ASSISTANT, ASSISTANT)]
# Binary rules: a symbol and the two that it becomes.
RULES = [(SYMBOLS.index((p, r)), SYMBOLS.index((p, q)), SYMBOLS.index((q, r)))
         for p, r in SYMBOLS for q in range(4) if (p, q) in SYMBOLS and (q, r) in SYMBOLS]
Cells = list[tuple[int, str] | None]


def combine(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken as one."""
    best: Cells = [None] * len(SYMBOLS)
    for whole, first, second in RULES:
        x, y, z = left[first], right[second], best[whole]
        if x and y:
            cost = x[0] + y[0]
            if z is None or cost < z[0] or cost == z[0] and x[1] + y[1] < z[1]:
                best[whole] = (cost, x[1] + y[1])
    return best


@cache
def turn_cells(initial: str, fault: str | None) -> Cells:
    """The cells of a single turn, with insertions before and after it."""
    inserted: Cells = [(0, "") if p == q else None for p, q in SYMBOLS]
    step: Cells = [(INSERT, "I") if q in (MOVES.get((p, r)) for r in ROLES) else None for p, q in SYMBOLS]
    for _ in MOVES:
        longer = combine(inserted, step)
        inserted = [min(filter(None, pair), default=None) for pair in zip(inserted, longer)]
    edited: Cells = []
    for p, q in SYMBOLS:
        ways = [(DELETE, "D")] if p == q else []
        if fault in (None, "truncated"):
            extra = TRUNCATED if fault else 0
            ways += [(extra, "K")] * (MOVES.get((p, initial)) == q)
            ways += [(REROLE + extra, "R")] * (q in (MOVES.get((p, r)) for r in ROLES))
        edited.append(min(ways, default=None))
    return combine(combine(inserted, edited), inserted)


class Span(NamedTuple):
    """Neighbouring turns of one conversation: what they count, their ends, and their cells."""

    low: int | None
    high: int | None
    turns: int
    first: str
    last: str
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cells: Cells

    def __add__(self, other: Span) -> Span:
        same = self.high is not None and self.high == other.low
        return Span(
            other.low if self.low is None else self.low, self.high if other.high is None else other.high,
            self.turns + other.turns - same, self.first, other.last, self.blank + other.blank, self.duplicate + other.duplicate,
            self.truncated + other.truncated, self.illegal + other.illegal + (self.last + other.first not in ("su", "ua", "au")),
            combine(self.cells, other.cells))


def span_of_turn(turn: int | None, initial: str, fault: str | None) -> Span:
    counts = [int(fault == name) for name in ("blank", "duplicate", "truncated")]
    return Span(turn, turn, int(turn is not None), initial, initial, *counts, 0, turn_cells(initial, fault))


def span_of_record(*fields) -> Span:
    return Span(*fields[:-1], [None if c is None else (c["cost"], c["audit"]) for c in fields[-1]])


SPAN_SCHEMA = ("low long, high long, turns long, first string, last string, blank long, duplicate long, truncated long, "
               "illegal long, cells array<struct<cost: long, audit: string>>")


def parse(rows: DataFrame, span: Callable[..., Span]) -> DataFrame:
    """Join the spans of rows that follow each other in a partition and have the same ``conv_id``.

    ``span`` makes one from a row's columns after ``conv_id`` and ``row``. Spans of equal length are
    joined first, so that every length is built from its halves.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, open_spans, current = [], [], None

        def close() -> None:
            whole = open_spans.pop()[1]
            while open_spans:
                whole = open_spans.pop()[1] + whole
            cells = [None if c is None else {"cost": c[0], "audit": c[1]} for c in whole.cells]
            done.append({"conv_id": current[0], "row": current[1], **whole._asdict(), "cells": cells})

        def flush() -> pa.RecordBatch:
            found = pa.RecordBatch.from_pylist(done, schema)
            done.clear()
            return found

        for batch in batches:
            for conv_id, row, *fields in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != current[0]:
                    if current is not None:
                        close()
                    current = (conv_id, row)
                length, new = 1, span(*fields)
                while open_spans and open_spans[-1][0] == length:
                    length, new = 2 * length, open_spans.pop()[1] + new
                open_spans.append((length, new))
            yield flush()
        if current is not None:
            close()
            yield flush()

    text, number = pa.string(), pa.int64()
    cell = pa.list_(pa.struct([("cost", number), ("audit", text)]))
    schema = pa.schema([("conv_id", number), ("row", number), *((f, text if f in ("first", "last") else number) for f in Span._fields[:-1]), ("cells", cell)])
    return rows.mapInArrow(run, f"conv_id long, row long, {SPAN_SCHEMA}")


def judged_turns(conversations: DataFrame) -> DataFrame:
    """A written table of all turns in order: ``row`` (increasing), ``conv_id``, ``turn``, ``role``, ``text`` and ``fault``.

    The fault is the turn's first of: ``blank`` (white space alone), ``duplicate`` (role and text of an
    earlier turn), ``truncated`` (no mark at its end that ends a sentence). Equal turn numbers are
    ordered by role and text.
    """
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # Spark draws a sample of the partitioning columns to the driver, so long texts count by their start there.
    rows = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32)).sortWithinPartitions("conv_id", "turn", "role", "text")
    stripped = F.rtrim("text", F.lit(BLANKS))
    same = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    rows = cut_lineage(rows.select(F.monotonically_increasing_id().alias("row"), "*", (stripped == "").alias("_blank"),
                                   F.right(stripped, F.lit(1)).isin(".", "!", "?").alias("_ended"), F.unhex(same).alias("_same")), "turns")
    repeated = rows.groupBy("conv_id", "_same").agg(F.min("row").alias("_first"), F.count("*").alias("_n")).filter("_n > 1")
    repeated = cut_lineage(repeated.select(F.col("conv_id").alias("_conv"), F.col("_same").alias("_digest"), "_first"), "repeated-turns")
    found = rows.join(broadcast_within(repeated, F.lit(60)), rows.conv_id.eqNullSafe(F.col("_conv")) & (F.col("_same") == F.col("_digest")), "left")
    fault = F.when(F.col("_blank"), "blank").when(F.col("row") > F.col("_first"), "duplicate").when(~F.col("_ended"), "truncated")
    return cut_lineage(found.select("row", "conv_id", "turn", "role", "text", fault.alias("fault")), "judged-turns")


def cheapest_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation of ``judged_turns``: its counts, and the ``cost`` and ``audit`` of its repair."""
    marks = turns.select("conv_id", "row", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    pieces = parse(marks.repartitionByRange("row").sortWithinPartitions("row"), span_of_turn)
    whole = parse(pieces.repartition("conv_id").sortWithinPartitions("conv_id", "row"), span_of_record)
    best = F.array_min(F.array(*[F.col("cells")[SYMBOLS.index((START, end))] for end in (START, ASSISTANT)]))
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0))
    return whole.select("conv_id", gaps.alias("gaps"), "blank", "duplicate", "truncated", "illegal", best["cost"].alias("cost"), best["audit"].alias("audit"))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that the repairs leave: ``conv_id``, ``position`` (from 0), ``role`` and ``text``.

    Each conversation's turns follow each other in one partition, in order.
    """
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, letters, state, position, conv_id = [], "", START, 0, None

        def emit(role: str, text: str) -> None:
            nonlocal state, position
            out.append((conv_id, position, role, text))
            state, position = MOVES[state, role[0]], position + 1

        def insert() -> None:
            nonlocal at
            while letters[at:at + 1] == "I":
                emit(ROLES["a" if state == USER else "u"], "")
                at += 1

        at = 0
        for batch in batches:
            for own, row, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if row is None:  # a conversation's audit comes before its turns
                    conv_id, letters, state, position, at = own, text, START, 0, 0
                else:
                    letter, at = letters[at], at + 1
                    if letter != "D":
                        emit(role if letter == "K" else ROLES["a" if state == USER else "u"], text)
                insert()
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "position", "role", "text"])
            out.clear()

    types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
    audits = repairs.select("conv_id", F.lit(None).cast("long").alias("row"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = audits.unionByName(turns.select("conv_id", "row", "role", "text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "row").mapInArrow(edit, "conv_id long, position long, role string, text string")


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find each conversation's faults and its cheapest repair, and apply it.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are ignored. A
    null role or text counts as one space, turns without a number come first, and a null ``conv_id``
    is a conversation of its own. Returns ``cheapest_repairs`` and ``repaired_turns``.
    """
    turns = judged_turns(conversations)
    repairs = cut_lineage(cheapest_repairs(turns), "repairs")
    return repairs, repaired_turns(turns, repairs)


def repair_report(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Per conversation its faults, the repair's cost and audit, and the digest of the repaired turns.

    ``conv_ids`` lists conversations that must be in the result even if no turn of theirs is left.
    """
    with temporary_tables(conversations.sparkSession) as keep:
        repairs, turns = repair_conversations(conversations)
        digests = joined_sha256(turns.withColumn("line", F.concat("role", F.lit(":"), "text")), "conv_id", "line", "\n", "repaired_sha256")
        ids = (conversations if conv_ids is None else conv_ids.unionByName(conversations.select("conv_id"))).select("conv_id").distinct()
        zeros = [F.lit(0).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        # One row a conversation in each part: the sum of counts and the greatest text are its own values.
        nothing = ids.select(F.col("conv_id").cast("long").alias("conv_id"), *zeros, F.lit("").alias("audit"), F.lit("").alias("repaired_sha256"))
        parts = nothing.unionByName(repairs, allowMissingColumns=True).unionByName(digests, allowMissingColumns=True)
        sha256 = F.max("repaired_sha256")
        return keep(parts.groupBy("conv_id").agg(
            *[F.sum(c).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], F.max("audit").alias("audit"),
            F.when(sha256 == "", EMPTY_SHA256).otherwise(sha256).alias("repaired_sha256")), "repair-report")

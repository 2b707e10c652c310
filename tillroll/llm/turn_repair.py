"""Repair the structure of conversations: after an optional system turn, user and assistant take turns.

The repaired roles must read ``(s?(ua)+)?`` by their initials. A turn may be
kept, given another role or deleted, and empty turns inserted, each at a cost.
The cheapest edits are found by parsing spans of turns bottom-up: a cell holds,
for every symbol of a grammar in Chomsky normal form, the least (cost, audit)
that turns the span into that symbol, where the audit is the edits' initials.

The symbols are the runs of alternating roles, told apart by their first and
last role. Any run can be cut anywhere into two such runs, so one cut per span
finds its cheapest parse, and spans of 1, 2, 4, ... turns are all that is needed,
however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir

Cell = dict[str, tuple[int, str]]

KEEP, REROLE, INSERT, DELETE, TRUNCATED = 0, 3, 3, 4, 3
# What may follow what; a system turn only opens a conversation.
FOLLOWS = {"su", "ua", "au"}
RUNS = ["uu", "ua", "au", "aa", "ss", "su", "sa"]
# Symbol -> its two parts: a run is cut between two roles that may follow each other, or is whole on one side.
RULES = [(a, b, a[0] + b[1]) for a in RUNS for b in RUNS if a[1] + b[0] in FOLLOWS]
RULES += [("", "", "")] + [(r, "", r) for r in RUNS] + [("", r, r) for r in RUNS]
WHOLE = ["", "ua", "sa"]
SPACE = " \t\n\x0b\f\r"


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    cell: Cell = {}
    for a, b, whole in RULES:
        if a in left and b in right:
            found = (left[a][0] + right[b][0], left[a][1] + right[b][1])
            if whole not in cell or found < cell[whole]:
                cell[whole] = found
    return cell


INSERTED: Cell = {"": (0, ""), "uu": (INSERT, "I"), "aa": (INSERT, "I"), "ua": (2 * INSERT, "II"), "au": (2 * INSERT, "II")}


def turn_cell(initial: str, fault: str | None) -> Cell:
    """The cell of one turn, with what may be inserted around it."""
    cell: Cell = {"": (DELETE, "D")}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        cell |= {"uu": (REROLE + extra, "R"), "aa": (REROLE + extra, "R")}
        if initial in ("s", "u", "a"):
            cell[initial * 2] = (KEEP + extra, "K")
    return joined(joined(INSERTED, cell), INSERTED)


TURN_CELLS = {(i, f): turn_cell(i, f) for i in ("s", "u", "a", "") for f in (None, "blank", "duplicate", "truncated")}


def cheapest_edits(turns: Iterable[tuple[str, str | None]]) -> tuple[int, str]:
    """Least cost and audit for turns given as (role initial, fault); ties go to the least audit."""
    # Spans yet to be joined, each longer than the next, as (turns, cell).
    spans: list[tuple[int, Cell]] = []
    for initial, fault in turns:
        size, cell = 1, TURN_CELLS[initial if initial in ("s", "u", "a") else "", fault]
        while spans and spans[-1][0] == size:
            cell = joined(spans.pop()[1], cell)
            size *= 2
        spans.append((size, cell))
    whole: Cell = {"": (0, "")}
    while spans:
        whole = joined(spans.pop()[1], whole)
    return min(whole[w] for w in WHOLE if w in whole)


def checked_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its first ``fault``: blank, duplicate (of an earlier turn) or truncated.

    Null roles and texts count as one space. A conversation lies in one
    partition, in order of its turns (nulls first), then role and text.
    """
    space = F.lit(SPACE)
    own = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    end = F.right(F.rtrim("text", space), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return (
        own.repartition("conv_id")
        .withColumn("copy", seen)
        .withColumn("fault", fault)
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "copy")
    )


def _rows(batches: Iterable[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[batch.column(c).to_pylist() for c in columns])


def _batches(rows: Iterable[tuple], schema: pa.Schema, most: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


REPAIRS = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string())])
REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])


def planned_repairs(checked: DataFrame) -> DataFrame:
    """One row per conversation of ``checked_turns``: its faults, and the cheapest edits with their cost.

    ``gaps`` counts turn numbers that are missing between the first and last;
    ``illegal`` counts neighbouring roles that may not follow each other.
    """

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repairs() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches, ["conv_id", "turn", "role", "fault"]), itemgetter(0)):
                faults = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0, "illegal": 0}
                turns = {"first": None, "last": None, "distinct": 0}

                def noted() -> Iterator[tuple[str, str | None]]:
                    before = None
                    for _, turn, role, fault in rows:
                        faults[fault] += 1
                        faults["illegal"] += before is not None and before + role[:1] not in FOLLOWS
                        before = role[:1]
                        if turn is not None and turn != turns["last"]:
                            turns["first"] = turn if turns["first"] is None else turns["first"]
                            turns["last"] = turn
                            turns["distinct"] += 1
                        yield before, fault

                cost, audit = cheapest_edits(noted())
                gaps = turns["last"] - turns["first"] + 1 - turns["distinct"] if turns["distinct"] else 0
                yield conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], faults["illegal"], cost, audit

        yield from _batches(repairs(), REPAIRS)

    return checked.mapInArrow(planned, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_turns(checked: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of each conversation after its edits: ``conv_id``, ``place`` from 0, ``role``, ``text`` and ``edit``.

    A conversation lies in one partition, in order.
    """
    plan = repairs.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("copy"))
    both = plan.union(checked.select("conv_id", F.lit(1), "turn", "role", "text", "copy"))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", F.asc_nulls_first("turn"), "role", "text", "copy")

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches, ["conv_id", "role", "text"]), itemgetter(0)):
                audit = next(rows)[2]
                place, before = 0, ""
                for edit in audit:
                    role, text = next(rows)[1:] if edit != "I" else ("", "")
                    if edit == "D":
                        continue
                    if edit != "K":
                        role = "assistant" if before == "u" else "user"
                    yield conv_id, place, role, text, edit
                    place, before = place + 1, role[:1]

        yield from _batches(turns(), REPAIRED)

    return ordered.mapInArrow(edited, "conv_id long, place long, role string, text string, edit string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of ``repaired_turns`` as ``role:text`` lines; none for those left empty."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches, ["conv_id", "role", "text"]), itemgetter(0)):
                digest, between = hashlib.sha256(), ""
                for _, role, text in rows:
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
                yield conv_id, digest.hexdigest()

        yield from _batches(digests(), pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]))

    return repaired.mapInArrow(digested, "conv_id long, sha256 string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plan and apply the cheapest repair of every conversation (``conv_id``, ``turn``, ``role``, ``text``).

    Returns the plans (``planned_repairs``) and the repaired turns. Equal rows
    of a conversation are duplicates but for the first; a conversation whose
    turns are all deleted has a plan and no turns; no turns give no rows.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    checked = checked_turns(turns).checkpoint()
    repairs = planned_repairs(checked).checkpoint()
    return repairs, repaired_turns(checked, repairs)

"""Repair of chat conversations with damaged turns, by the cheapest edits.

A repaired conversation may start with a system turn and then alternates user and
assistant, ending with the assistant. Each turn is kept, given the other role or deleted,
and empty turns may be inserted. A depth-first branch-and-bound search finds the cheapest
edits: it drops a prefix when another one led to the same place for less, or when the
least that the remaining turns can cost exceeds the best whole repair so far.

Conversations may be of any length. Turns are sorted and cut into blocks of adjacent
turns. A conversation within one block is repaired there. One that reaches a block's edge
gets the cheapest edits of each of its parts for every role before and after it, and the
parts are then chained.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketframe.operators.skew import checked_join
from docketframe.session import materialize

WHITE = " \t\n\x0b\f\r"
#: Adjacent turns repaired together, as a power of two, and those that one search covers.
BLOCK_BITS, STRETCH = 12, 32

#: What the last turn was: none, system, user or assistant. A repair ends after none or an assistant.
NONE, SYSTEM, USER, ASSISTANT = STATES = range(4)
ENDS = (NONE, ASSISTANT)
KEPT = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
LEGAL = ("su", "ua", "au")
REROLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1
#: Edits as letters: D, K, and I or R for a user turn; J and S are I and R for an assistant turn.
AS_AUDIT = str.maketrans("JS", "IR")

Turn = tuple[str, bool, bool]
Edits = tuple[int, str]


def least_costs(turns: list[Turn]) -> list[int]:
    """The least that the turns from each place on can cost.

    Adds what each turn costs by itself and one edit for every illegal pair of neighbours,
    no turn being in two pairs.
    """
    least, after = [0], ""
    for initial, must_go, cut_short in reversed(turns):
        cost = DELETE if must_go else CUT_SHORT * cut_short
        if not must_go:
            if initial not in ("s", "u", "a"):
                cost, after = cost + REROLE, ""
            elif after and initial + after not in LEGAL:
                cost, after = cost + min(REROLE, INSERT), ""
            else:
                after = initial
        least.append(least[-1] + cost)
    return least[::-1]


def cheapest_edits(turns: list[Turn], state: int, goals: tuple[int, ...]) -> Edits | None:
    """Cost and letters of the cheapest edits that lead from ``state`` to one of ``goals``.

    ``turns`` holds each turn's role initial, whether it must be deleted and whether it is
    cut short. Of equally cheap edits, those first in letter order count.
    """
    least = least_costs(turns)
    best: Edits | None = None
    reached: dict[tuple[int, int], Edits] = {}
    stack = [(0, state, 0, "")]
    while stack:
        at, state, cost, edits = stack.pop()
        if best and (cost + least[at], edits) > (best[0], best[1][: len(edits)]):
            continue
        if (at, state) in reached and reached[at, state] <= (cost, edits):
            continue
        reached[at, state] = cost, edits
        if at == len(turns) and state in goals:
            best = min(best or (cost, edits), (cost, edits))
            continue
        other = ASSISTANT if state == USER else USER
        ways = [(at, other, cost + INSERT, edits + "IJ"[other == ASSISTANT])]
        if at < len(turns):
            initial, must_go, cut_short = turns[at]
            ways.append((at + 1, state, cost + DELETE, edits + "D"))
            if not must_go:
                stays = cost + CUT_SHORT * cut_short
                ways.append((at + 1, other, stays + REROLE, edits + "RS"[other == ASSISTANT]))
                if (state, initial) in KEPT:
                    ways.append((at + 1, KEPT[state, initial], stays, edits + "K"))
        # The most promising way is taken first.
        stack += sorted(ways, key=lambda way: (way[2] + least[way[0]], way[3]), reverse=True)
    return best


def chained(before: dict[int, Edits], turns: list[Turn], goals: tuple[int, ...]) -> dict[int, Edits]:
    """Cheapest edits up to each state, given those up to the states before ``turns``."""
    after: dict[int, Edits] = {}
    for state, (cost, edits) in before.items():
        for goal in goals:
            if found := cheapest_edits(turns, state, (goal,)):
                way = cost + found[0], edits + found[1]
                after[goal] = min(after.get(goal, way), way)
    return after


def part_of_conversation(turns: list[dict], whole: bool) -> dict:
    """Counts over adjacent turns of one conversation, and their cheapest edits for each way in and out."""
    initials = [t["initial"] for t in turns]
    numbers = [t["turn"] for t in turns if t["turn"] is not None]
    plain = [(t["initial"], t["fault"] in ("blank", "duplicate"), t["fault"] == "truncated") for t in turns]
    ways = []
    if whole and len(plain) <= STRETCH:
        cost, edits = cheapest_edits(plain, NONE, ENDS)
        ways.append({"enter": NONE, "leave": NONE, "cost": cost, "edits": edits})
    else:
        for enter in (NONE,) if whole else STATES:
            costs = {enter: (0, "")}
            for at in range(0, len(plain), STRETCH):
                costs = chained(costs, plain[at : at + STRETCH], STATES)
            if whole:
                costs = {NONE: min(costs[end] for end in ENDS)}
            ways += [{"enter": enter, "leave": leave, "cost": c, "edits": e} for leave, (c, e) in costs.items()]
    return {
        "conv_id": turns[0]["conv_id"],
        "whole": whole,
        "first": turns[0]["place"],
        **{fault: sum(t["fault"] == fault for t in turns) for fault in FAULTS},
        "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
        "head": initials[0],
        "tail": initials[-1],
        "turns": len(set(numbers)),
        "lowest": min(numbers, default=None),
        "highest": max(numbers, default=None),
        "ways": ways,
    }


FAULTS = ("blank", "duplicate", "truncated")
WAYS = "array<struct<enter: int, leave: int, cost: long, edits: string>>"
PART = f"""whole boolean, first long, blank long, duplicate long, truncated long, illegal long,
    head string, tail string, turns long, lowest long, highest long, ways {WAYS}"""
REPORT = """gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,
    parts array<struct<first: long, edits: string>>"""
REPORT_TYPES = [(name, pa.int64()) for name in ("gaps", *FAULTS, "illegal", "cost")] + [
    ("audit", pa.string()),
    ("parts", pa.list_(pa.struct([("first", pa.int64()), ("edits", pa.string())]))),
]
#: Conversations whose results are sent back together.
RESULTS = 256


def block_parts(block: pa.Table) -> pa.Table:
    """One row for each conversation in a block of adjacent turns."""
    turns = block.sort_by("place").to_pylist()
    runs = [list(run) for _, run in groupby(turns, lambda t: t["conv_id"])]
    parts = [part_of_conversation(run, whole=0 < i < len(runs) - 1) for i, run in enumerate(runs)]
    return pa.Table.from_pylist(parts, part_type(block.schema))


def part_type(schema: pa.Schema) -> pa.Schema:
    text = ("head", "tail")
    way = pa.struct([("enter", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
    counts = ("first", *FAULTS, "illegal", *text, "turns", "lowest", "highest")
    columns = [(name, pa.string() if name in text else pa.int64()) for name in counts]
    return pa.schema([schema.field("conv_id"), ("whole", pa.bool_()), *columns, ("ways", pa.list_(way))])


def chain_parts(parts: Iterator[dict]) -> dict:
    """The report of a conversation from its parts in order, keeping one repair for each state."""
    report = dict.fromkeys((*FAULTS, "illegal", "turns"), 0)
    lowest = highest = tail = None
    states = {NONE: (0, "", None)}
    for part in parts:
        for name in report:
            report[name] += part[name]
        report["illegal"] += tail is not None and tail + part["head"] not in LEGAL
        report["turns"] -= highest is not None and part["lowest"] == highest
        lowest = part["lowest"] if lowest is None else lowest
        highest = part["highest"] if part["highest"] is not None else highest
        tail = part["tail"]
        after = {}
        for way in part["ways"]:
            if way["enter"] in states:
                cost, edits, steps = states[way["enter"]]
                step = {"first": part["first"], "edits": way["edits"]}
                new = (cost + way["cost"], edits + way["edits"], (steps, step))
                after[way["leave"]] = min(after.get(way["leave"], new), new, key=lambda s: s[:2])
        states = after
    cost, edits, taken = min((states[end] for end in ENDS if end in states), key=lambda s: s[:2])
    steps = []
    while taken:
        taken, step = taken
        steps.append(step)
    gaps = 0 if lowest is None else highest - lowest + 1 - report["turns"]
    return report | {"gaps": gaps, "cost": cost, "audit": edits.translate(AS_AUDIT), "parts": steps}


def for_each_conversation(
    rows: DataFrame, result: str, use: Callable[[Iterator[dict]], dict], types: list[tuple[str, pa.DataType]]
) -> DataFrame:
    """``use`` applied to the rows of each conversation, which follow one another, without holding them all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field("conv_id"), *types])
        found = (row for batch in chain([first], batches) for row in batch.to_pylist())
        results = ({"conv_id": conv_id, **use(of_one)} for conv_id, of_one in groupby(found, lambda row: row["conv_id"]))
        for some in batched(results, RESULTS):
            yield pa.RecordBatch.from_pylist(some, schema)

    return rows.mapInArrow(run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {result}")


def turn_faults(turns: DataFrame) -> DataFrame:
    """Each turn's first fault: ``blank``, ``duplicate`` (role and text seen earlier), ``truncated`` (no
    full stop, exclamation or question mark at the end) or null. ``turns`` is a written table with ``place``."""
    end = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    content = F.md5(F.to_json(F.struct("conv_id", "role", "text")))
    seen = turns.select("conv_id", "turn", "place", F.substring("role", 1, 1).alias("initial"), end.alias("end"), content.alias("content"))
    repeated = seen.groupBy("content").agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = F.when(F.col("end") == "", "blank").when(F.col("place") > F.col("earliest"), "duplicate")
    fault = fault.when(~F.col("end").isin(".", "!", "?"), "truncated")
    judged = checked_join(seen, materialize(repeated, "repeated"), ["content"], "left")
    return judged.select("conv_id", "turn", "place", "initial", fault.alias("fault"))


def repair_conversations(turns: DataFrame, block_bits: int = BLOCK_BITS) -> tuple[DataFrame, DataFrame]:
    """A report for each conversation, and the turns of the repaired conversations.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns count in order of ``turn``, nulls first; those with one number by role, then by a
    hash of the text. Null roles and texts count as empty, rows without ``conv_id`` as one
    conversation, and repeated rows as repeated turns. Blank and repeated turns are always
    deleted. The report has ``gaps`` (turn numbers left out), counts of ``blank``,
    ``duplicate`` and ``truncated`` turns and of ``illegal`` neighbours, and ``cost`` and
    ``audit`` of the edits: Keep, Rerole, Delete, Insert. Repaired turns are in order by
    ``place`` and ``step``. A conversation of which nothing stays has no repaired turns.
    ``block_bits`` sets how many adjacent turns are repaired together; results do not depend on it.
    """
    known = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.xxhash64("text").asc()]
    placed = known.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(placed.withColumn("place", F.monotonically_increasing_id()), "turns")

    conv_id = turns.schema["conv_id"].dataType.simpleString()
    block = F.shiftright("place", block_bits).alias("block")
    parts = turn_faults(placed).groupBy(block).applyInArrow(block_parts, f"conv_id {conv_id}, {PART}")
    parts = materialize(parts, "parts")
    split = parts.where("not whole").repartition("conv_id").sortWithinPartitions("conv_id", "first")
    reports = for_each_conversation(parts.where("whole").union(split), REPORT, chain_parts, REPORT_TYPES)
    reports = materialize(reports, "reports")
    return reports.drop("parts"), repaired_turns(placed, reports.select(F.inline("parts")))


def repaired_turns(placed: DataFrame, parts: DataFrame) -> DataFrame:
    """Apply the edits of each part to its turns, whose places follow one another."""
    # Inserted turns go with the turn after them, or at the end with the last one.
    each = F.regexp_extract_all("edits", F.lit("([IJ]*[DKRS](?:[IJ]+$)?)"), F.lit(1))
    edits = parts.select("first", F.posexplode(each).alias("at", "edit"))
    edits = edits.select((F.col("first") + F.col("at")).alias("place"), "edit").where("edit != 'D'")

    def turn(letter: Column) -> Column:
        role = F.when(letter.isin("I", "R"), "user").when(letter.isin("J", "S"), "assistant").otherwise(F.col("role"))
        text = F.when(letter.isin("I", "J"), "").otherwise(F.col("text"))
        return F.struct(role.alias("role"), text.alias("text"))

    left = F.transform(F.split(F.translate("edit", "D", ""), ""), turn)
    after = placed.join(edits, "place").select("conv_id", "place", F.posexplode(left).alias("step", "new"))
    return after.select("conv_id", "place", "step", "new.*")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, read turn by turn in constant memory."""

    def digest(rows: Iterator[dict]) -> dict:
        sha = hashlib.sha256(next(rows)["line"].encode())
        for row in rows:
            sha.update(b"\n" + row["line"].encode())
        return {"sha256": sha.hexdigest()}

    lines = turns.select("conv_id", "place", "step", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return for_each_conversation(ordered, "sha256 string", digest, [("sha256", pa.string())])

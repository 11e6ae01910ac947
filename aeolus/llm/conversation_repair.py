"""Repairing damaged conversations by the cheapest edits.

A conversation should be nothing, or an optional system turn and then user and
assistant turns in alternation. What a turn contributes to that question is one
letter, so a conversation of any length is a short text, its shape. Iterative-deepening
A* finds the cheapest edits of a shape: it walks through the edits depth first, in the
order of their letters, under a cost bound that grows until a repair fits. States that
failed are remembered with the least cost that they would need. Long shapes are searched
block by block.

Edits are D (delete), I (insert an empty turn), K (keep) and R (give another role).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeolus.session import ship_package

DELETE, INSERT, REROLE, UNFINISHED = 4, 3, 3, 3

#: What may follow each state: nothing yet, a system turn, a user turn, an assistant turn.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

#: The longest shape that is searched whole, and the parts of longer ones, in turns.
WHOLE, PART = 24, 6

WHITE_SPACE = " \t\n\v\f\r"

FAULTS = ("blank", "duplicate", "truncated")


def turn_costs(letter: str) -> tuple[int | None, int | None]:
    """What keeping a turn and what giving it another role costs; None if it must go."""
    if letter == "x":
        return None, None
    extra = UNFINISHED if letter.isupper() else 0
    return extra, REROLE + extra


@lru_cache(100_000)
def search(shape: str, state: str, goals: tuple[str, ...], last: bool) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from ``state`` to one of ``goals``.

    Of equally cheap ones the first by alphabet. Turns may be inserted after the whole
    shape only if it is the ``last`` part of a conversation. None if there is no way.
    """
    rest = [0]
    for letter in reversed(shape):
        keep, rerole = turn_costs(letter)
        least = DELETE if keep is None else min(DELETE, keep if letter.lower() in "sua" else rerole)
        rest.append(rest[-1] + least)
    rest.reverse()
    failed: dict[tuple[int, str], float] = {}

    def descend(at: int, state: str, budget: int) -> tuple[str | None, float]:
        needed = failed.get((at, state), rest[at])
        if needed > budget:
            return None, needed
        if at == len(shape) and state in goals:
            return "", 0
        steps = []
        turn = FOLLOWERS[state][-1]
        if at < len(shape):
            letter = shape[at]
            keep, rerole = turn_costs(letter)
            steps.append(("D", DELETE, at + 1, state))
        if at < len(shape) or last:
            steps.append(("I", INSERT, at, turn))
        if at < len(shape) and keep is not None:
            if letter.lower() in FOLLOWERS[state]:
                steps.append(("K", keep, at + 1, letter.lower()))
            steps.append(("R", rerole, at + 1, turn))
        needed = float("inf")
        for edit, cost, after, reached in steps:
            edits, least = descend(after, reached, budget - cost)
            if edits is not None:
                return edit + edits, 0
            needed = min(needed, cost + least)
        failed[at, state] = needed
        return None, needed

    bound = rest[0]
    # deleting every turn and adding two is always enough, unless no edits lead there
    while bound <= DELETE * len(shape) + 2 * INSERT:
        edits, needed = descend(0, state, bound)
        if edits is not None:
            return bound, edits
        bound = needed
    return None


def cheapest_edits(shape: str, whole: int = WHOLE, part_size: int = PART) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a whole shape, first by alphabet among equals.

    Every part of a long shape is searched from each state to each state, and the parts
    are joined from the end. Each part's edits end with one of its turns, so none begins
    with another's edits, and comparing them decides which whole comes first.
    """
    if len(shape) <= whole:
        return search(shape, "", COMPLETE, True)
    parts = [shape[i:i + part_size] for i in range(0, len(shape), part_size)]
    best = {state: (found[0], found[1], None) for state in FOLLOWERS
            if (found := search(parts[-1], state, COMPLETE, True))}
    for part in reversed(parts[:-1]):
        before = {}
        for state in FOLLOWERS:
            ways = [(found[0] + after[0], found[1], after) for goal, after in best.items()
                    if (found := search(part, state, (goal,), False))]
            if ways:
                before[state] = min(ways, key=lambda way: way[:2])
        best = before
    cost, way, edits = best[""][0], best[""], []
    while way:
        edits.append(way[1])
        way = way[2]
    return cost, "".join(edits)


def repaired_turns(edits: str) -> list[tuple[int | None, str | None]]:
    """For each turn of the repaired conversation: the turn it was, from 0, and its new role, if any."""
    kept = len(edits) - edits.count("D")
    source, turns = 0, []
    for edit in edits:
        # users are followed by assistants up to the end
        role = "user" if (kept - len(turns)) % 2 == 0 else "assistant"
        if edit in "IKR":
            turns.append((None if edit == "I" else source, None if edit == "K" else role))
        source += edit != "I"
    return turns


def examined_turns(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation, its first fault and its letter in the shape.

    Letters are s, u and a for the roles' initials and o for others, in upper case for a
    truncated turn; x is a blank or duplicate turn.
    """
    plain = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    inside = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = plain.select("*", (F.row_number().over(inside) - 1).alias("place"),
                          F.concat(F.lag(F.substring("role", 1, 1)).over(inside),
                                   F.substring("role", 1, 1)).alias("pair"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (F.when(last == "", "blank").when(F.col("again"), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (placed.withColumn("again", again).withColumn("fault", fault)
            .withColumn("letter", F.when(F.col("fault").isin("blank", "duplicate"), "x")
                        .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter))
            .drop("again"))


def repair_plans(examined: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost of its repair, the edits and the turns that they leave."""
    ship_package(examined.sparkSession)

    @F.arrow_udf("struct<cost: long, audit: string, turns: array<struct<source: int, role: string>>>")
    def plan(shapes: pa.Array) -> pa.Array:
        kind = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(pa.struct(
            [("source", pa.int32()), ("role", pa.string())])))])
        plans = []
        for shape in shapes.to_pylist():
            cost, audit = cheapest_edits(shape)
            plans.append({"cost": cost, "audit": audit, "turns": [
                {"source": source, "role": role} for source, role in repaired_turns(audit)]})
        return pa.array(plans, kind)

    number = F.countDistinct("turn")
    shapes = examined.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - number, F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS],
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "letter"))),
                                 lambda turn: turn["letter"]), "").alias("shape"))
    return shapes.withColumn("plan", plan("shape")).select(
        "conv_id", "gaps", *FAULTS, "illegal", "plan.cost", "plan.audit", "plan.turns")


def apply_plans(plans: DataFrame, examined: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place, role and text."""
    wanted = plans.select("conv_id", F.posexplode("turns").alias("to", "turn")).select(
        F.col("conv_id").alias("conv"), "to", "turn.source", F.col("turn.role").alias("new_role"))
    same = F.col("conv").eqNullSafe(F.col("conv_id")) & (F.col("source") == F.col("place"))
    return wanted.join(examined.select("conv_id", "place", "role", "text"), same, "left").select(
        F.col("conv").alias("conv_id"), F.col("to").alias("place"),
        F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines; turns stream by in order."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if digest is None or row["conv_id"] != conv:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = row["conv_id"], hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{row['role']}:{row['text']}".encode())
            yield rows(done)
        if digest:
            yield rows([(conv, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([conv for conv, _ in done], pa.int64()),
                                           pa.array([digest for _, digest in done], pa.string())],
                                          ["conv_id", "repaired_sha256"])

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .select("conv_id", "role", "text").mapInArrow(digests, "conv_id long, repaired_sha256 string"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text of all ``conversations``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    used. Null roles and texts read as empty. Turns follow by number, null first, and with
    equal numbers by role and text; a repeated row is a duplicate turn. ``conversations``
    lists ids in ``conv_id``: those without turns need no repair.
    """
    examined = examined_turns(turns)
    plans = repair_plans(examined).checkpoint()
    digests = conversation_digests(apply_plans(plans, examined))

    def matched(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("conv_id", "conv")
        return left.join(right, F.col("conv_id").eqNullSafe(F.col("conv")), "left").drop("conv")

    found = matched(matched(conversations.select("conv_id").distinct(), plans.drop("turns")), digests)
    nothing = F.lit(hashlib.sha256().hexdigest())

    def or_zero(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    return found.select("conv_id", or_zero("gaps"), *[or_zero(fault) for fault in FAULTS], or_zero("illegal"),
                        or_zero("cost"), F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))

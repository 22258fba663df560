"""Repair the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. The turns of a damaged one span a lattice: its points say how many turns are
read and which role was written last, its edges are edits with a cost. Two searches, one from
each end, meet at the cheapest repair.
"""

from __future__ import annotations

import heapq
from math import inf

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.llm.columns import with_results

KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 2, 3, 2, 1
#: The roles after which a role may be written; "^" is the start.
AFTER = {"s": "^", "u": "^sa", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
BLANK = " \t\n\x0b\x0c\r"
FAULTS = ("blank", "duplicate", "truncated")


class Lattice:
    """Edits of a conversation, given one letter a turn.

    The letter is the role's initial (``o`` for any but s, u and a), in upper case if the text is
    cut short, or ``x`` for a turn that must go.
    """

    def __init__(self, turns: str):
        self.turns = turns
        self.start, self.ends = (0, "^"), ((len(turns), "^"), (len(turns), "a"))

    def write(self, i: int, role: str):
        """Edits that read turn ``i`` and write ``role``: letter and cost."""
        turn = self.turns[i]
        if turn != "x":
            short = CUT_SHORT * turn.isupper()
            if turn.lower() == role:
                yield "K", KEEP + short
            if role in ROLES:
                yield "R", REROLE + short

    def onward(self, point):
        """Edits from a point in the order of their letters: letter, cost and next point."""
        i, last = point
        roles = [r for r in AFTER if last in AFTER[r]]
        if i < len(self.turns):
            yield "D", DELETE, (i + 1, last)
        yield from (("I", INSERT, (i, r)) for r in roles if r in ROLES)
        if i < len(self.turns):
            yield from sorted((letter, cost, (i + 1, r)) for r in roles for letter, cost in self.write(i, r))

    def back(self, point):
        """Edits that lead to a point: letter, cost and point before."""
        i, last = point
        if i:
            yield "D", DELETE, (i - 1, last)
        for before in AFTER.get(last, ""):
            if last in ROLES:
                yield "I", INSERT, (i, before)
            if i:
                yield from ((letter, cost, (i - 1, before)) for letter, cost in self.write(i - 1, last))


def meet(lattice: Lattice) -> tuple[float, list[dict]]:
    """The lowest cost, and the settled distances from the start and to the end.

    The searches go on until no crossing as cheap as the best is left, so every point of every
    cheapest path is settled from one side at least.
    """
    known = [{lattice.start: 0}, {end: 0 for end in lattice.ends}]
    heaps = [[(0, p) for p in side] for side in known]
    settled: list[dict] = [{}, {}]
    best = min((known[0][p] + known[1][p] for p in known[0].keys() & known[1].keys()), default=inf)
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = heaps[0][0][0] > heaps[1][0][0]
        cost, point = heapq.heappop(heaps[side])
        if point in settled[side]:
            continue
        settled[side][point] = cost
        for _, more, other in (lattice.back if side else lattice.onward)(point):
            if cost + more < known[side].get(other, inf):
                known[side][other] = cost + more
                heapq.heappush(heaps[side], (cost + more, other))
                best = min(best, cost + more + known[1 - side].get(other, inf))
    return best, settled


def cheapest_edits(turns: str) -> tuple[int, str, list[tuple]]:
    """Cost, audit and result of the cheapest repair; of equal ones, that with the least audit.

    The audit has one letter an edit: Delete, Insert, Keep or Rerole. The result lists for each
    turn written the number of the turn read (None if inserted) and its new role (None if kept).
    """
    lattice = Lattice(turns)
    best, (reached, left) = meet(lattice)
    left = {end: 0 for end in lattice.ends} | left
    for point in sorted(reached.keys() - left.keys(), key=lambda p: (-reached[p], -p[0])):
        left[point] = min((cost + left.get(p, inf) for _, cost, p in lattice.onward(point)), default=inf)
    point, audit, written = lattice.start, [], []
    while left[point] or point[0] < len(turns):
        letter, _, ahead = next(e for e in lattice.onward(point) if e[1] + left.get(e[2], inf) == left[point])
        audit.append(letter)
        if letter != "D":
            written.append((None if letter == "I" else point[0], None if letter == "K" else ROLES[ahead[1]]))
        point = ahead
    return int(best), "".join(audit), written


def number_turns(turns: DataFrame) -> DataFrame:
    """Turns with their place in the conversation, from 0, and their first fault if they have one."""
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    said = F.rtrim("text", F.lit(BLANK))
    fault = (F.when(said == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated"))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.withColumn("place", F.row_number().over(ordered) - 1).withColumn("fault", fault)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, and is read in the order of
    ``turn`` (null first), then role and text. Null roles and texts are empty; rows without
    ``conv_id`` are left out. A turn is ``blank`` without any visible character, else a
    ``duplicate`` if role and text stood before, else ``truncated`` without closing punctuation.
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours in a wrong order. ``cost``,
    ``audit`` and ``written`` are as in ``cheapest_edits``. No rows give no rows. Of a
    conversation, a task holds a letter a turn and its edits, not its texts.
    """
    ordered = Window.partitionBy("conv_id").orderBy("place")
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    rows = number_turns(turns).select(
        "conv_id", "turn", "place", "fault",
        F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter).alias("letter"),
        (F.col("turn") != F.coalesce(F.lag("turn").over(ordered), F.col("turn") - 1)).alias("new"),
        (~F.concat(F.lag(initial).over(ordered), initial).isin("su", "ua", "au")).alias("illegal"))
    count = [F.count_if(F.col("fault") == name).alias(name) for name in FAULTS]
    letters = F.transform(F.sort_array(F.collect_list(F.struct("place", "letter"))), lambda t: t["letter"])
    found = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new"), F.lit(0)).cast("long").alias("gaps"),
        *count, F.count_if("illegal").alias("illegal"), F.array_join(letters, "").alias("letters"))

    def make():
        def run(letters):
            return [{"cost": cost, "audit": audit, "written": [{"place": p, "role": r} for p, r in written]}
                    for cost, audit, written in map(cheapest_edits, letters)]
        return run

    return with_results(found, [F.col("letters")], "cost long, audit string, written array<struct<place int, role string>>", make).drop("letters")


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations, ``conv_id, turn, role, text``, with turns numbered from 0.

    ``plans`` comes from ``plan_repairs`` on the same ``turns``. Inserted turns have an empty text,
    to be filled in later; conversations whose turns are all deleted have no rows.
    """
    written = plans.select("conv_id", F.posexplode("written").alias("number", "w")).select(
        "conv_id", F.col("number").cast("long").alias("number"), F.col("w.place").alias("place"), F.col("w.role").alias("new_role"))
    read = number_turns(turns).select("conv_id", "place", "role", "text")
    return written.join(read, ["conv_id", "place"], "left").select(
        "conv_id", F.col("number").alias("turn"), F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))

"""Repair of conversations whose turns don't alternate as they should.

A sound conversation is empty, or has turns of user and assistant in pairs, perhaps after one of the
system.  The edits that can make a conversation sound form a lattice: a node is a turn reached
together with the role that came last, an edge keeps, changes, deletes or inserts a turn at a cost.
The cheapest way through it is sought from both ends at once.  Spark finds the faults of the turns and hands
the search one letter for each turn, so a conversation's texts are never held together.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.llm.scratch import saved

CHANGE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
BLOCK, REMEMBERED = 10_000, 64

# The last role of a sound beginning, none at first, and the role that has to follow it.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_FOLLOWS = (USER, USER, ASSISTANT, USER)
_PRECEDES = {NOTHING: (), SYSTEM: (), USER: (NOTHING, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
_ENDS = (NOTHING, ASSISTANT)
_ROLE = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
MUST_GO = "-"


class Repair(NamedTuple):
    """``turns`` are the repaired conversations, ``report`` has a row for each conversation with its faults and edits."""
    turns: DataFrame
    report: DataFrame


def _edits(signs: str, node: int) -> list[tuple[str, int, int]]:
    """The edits that can follow a node, as (initial, cost, next node).

    A node is four times the number of turns read, plus the last role.  A turn's sign is the initial of its
    role, ``o`` for others, in upper case if the turn is truncated, or ``-`` if it must be deleted.
    """
    read, last = divmod(node, 4)
    edits = [("I", INSERT, 4 * read + _FOLLOWS[last])]
    if read < len(signs):
        edits.append(("D", DELETE, node + 4))
        if (sign := signs[read]) != MUST_GO:
            extra, role = TRUNCATED * sign.isupper(), _ROLE.get(sign.lower())
            edits.append(("R", CHANGE + extra, 4 * read + 4 + _FOLLOWS[last]))
            if role == _FOLLOWS[last] or (role, last) == (SYSTEM, NOTHING):
                edits.append(("K", extra, 4 * read + 4 + role))
    return edits


def _edits_before(signs: str, node: int) -> list[tuple[str, int, int]]:
    """The edits that can lead to a node, as (initial, cost, node before)."""
    read, last = divmod(node, 4)
    edits = [("I", INSERT, 4 * read + before) for before in _PRECEDES[last]]
    if read:
        edits.append(("D", DELETE, node - 4))
        if (sign := signs[read - 1]) != MUST_GO:
            extra, role = TRUNCATED * sign.isupper(), _ROLE.get(sign.lower())
            edits += [("R", CHANGE + extra, 4 * read - 4 + before) for before in _PRECEDES[last]]
            if role == last:
                edits += [("K", extra, 4 * read - 4 + before) for before in _PRECEDES[last] or (NOTHING,)]
    return edits


class _Search:
    """Dijkstra's search from one end: costs of settled nodes, -1 for the others."""

    def __init__(self, nodes: int, starts: list[int], edits):
        self.cost, self.heap, self.edits = array("q", [-1]) * nodes, [(0, node) for node in starts], edits

    def nearest(self) -> int | None:
        """Cost of the nearest open node; None if all are settled."""
        while self.heap and self.cost[self.heap[0][1]] >= 0:
            heappop(self.heap)
        return self.heap[0][0] if self.heap else None

    def settle(self, signs: str, other: _Search) -> int | None:
        """Settle the nearest node; the cost of the cheapest way through it that meets the other search."""
        cost, node = heappop(self.heap)
        self.cost[node] = cost
        ways = [cost + other.cost[node]] if other.cost[node] >= 0 else []
        for _, more, to in self.edits(signs, node):
            if self.cost[to] < 0:
                heappush(self.heap, (cost + more, to))
            if other.cost[to] >= 0:
                ways.append(cost + more + other.cost[to])
        return min(ways, default=None)


def cheapest_repair(signs: str) -> tuple[int, str]:
    """Cost and edit initials of the cheapest repair; of equally cheap ones, that whose initials come first in ASCII.

    Both searches go on while a way that neither has settled could still be as cheap as the best one found,
    so each node of each cheapest way is settled from one end at least.
    """
    nodes = 4 * len(signs) + 4
    ahead = _Search(nodes, [NOTHING], _edits)
    back = _Search(nodes, [4 * len(signs) + last for last in _ENDS], _edits_before)
    best = None
    while (near := ahead.nearest()) is not None and (far := back.nearest()) is not None and (best is None or near + far <= best):
        met = ahead.settle(signs, back) if near <= far else back.settle(signs, ahead)
        if met is not None and (best is None or met < best):
            best = met

    # What is left to pay at each node of a cheapest way: known from the end, or found from where the searches met.
    left = back.cost
    known = [node for node in range(nodes) if left[node] >= 0]
    while known:
        node = known.pop()
        for _, cost, before in _edits_before(signs, node):
            if left[before] < 0 <= ahead.cost[before] and ahead.cost[before] + cost + left[node] == best:
                left[before] = cost + left[node]
                known.append(before)

    initials, node = [], NOTHING
    while node // 4 < len(signs) or node % 4 not in _ENDS:
        initial, _, node = min(e for e in _edits(signs, node) if left[e[2]] >= 0 and left[e[2]] + e[1] == left[node])
        initials.append(initial)
    return best, "".join(initials)


_remembered = lru_cache(maxsize=50_000)(cheapest_repair)


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row (conv_id, cost, audit) for each conversation, from its blocks of signs in order."""
    blocks = ((conv_id, signs) for batch in batches for conv_id, signs in zip(batch["conv_id"].tolist(), batch["signs"]))
    found = []
    for conv_id, parts in groupby(blocks, key=lambda block: block[0]):
        signs = "".join(part for _, part in parts)
        found.append((conv_id, *(_remembered if len(signs) <= REMEMBERED else cheapest_repair)(signs)))
        if len(found) == BLOCK:
            yield pd.DataFrame(found, columns=["conv_id", "cost", "audit"])
            found = []
    yield pd.DataFrame(found, columns=["conv_id", "cost", "audit"])


def _spell_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each turn of a repaired conversation: its place, the edit, the place read (0 if inserted) and its role."""
    columns = ["conv_id", "place", "edit", "at", "new_role"]
    rows = []
    for batch in batches:
        for conv_id, audit in zip(batch["conv_id"].tolist(), batch["audit"]):
            # Users and assistants come in pairs, so an odd number of turns begins with the system's.
            place, at, paired = 0, 0, (len(audit) - audit.count("D")) % 2
            for edit in audit:
                at += edit != "I"
                if edit != "D":
                    place += 1
                    rows.append((conv_id, place, edit, at if edit != "I" else 0, "assistant" if (place - paired) % 2 == 0 else "user"))
                if len(rows) == BLOCK:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
    yield pd.DataFrame(rows, columns=columns)


def repair_turns(turns: DataFrame) -> Repair:
    """Make every conversation sound by the cheapest edits: keep a turn (K, free), change its role to user or
    assistant (R, 2), delete it (D, 3) or insert an empty one of either (I, 2); a truncated turn that stays costs 1 more.

    ``turns`` has ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``; other columns are ignored.  A
    conversation's turns are taken in order of ``turn``, missing numbers first, then of role and text.  A missing role
    or text is empty; turns without a conversation are left out.  A turn's ``fault`` is the first that holds:

    * blank: the text has only white space; such turns are deleted
    * duplicate: an earlier turn has the same role and text, as with repeated rows; deleted too
    * truncated: the text doesn't end in a full stop, an exclamation or a question mark

    The repaired ``turns`` have ``conv_id``, ``place`` (from 1), ``edit``, ``turn`` (missing if inserted), ``role`` and
    ``text``.  The ``report`` has, for each conversation, ``gaps`` (numbers missing between its turns), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours that can't follow each other), ``cost`` and ``audit`` (the edits'
    initials in order; of equally cheap repairs, the first in ASCII).  A conversation that loses all turns stays in the report.
    """
    own = (turns.where("conv_id is not null")
           .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                   *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    initial = F.substring("role", 1, 1)
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    follows = F.concat(F.lag(initial).over(order), initial)
    marked = saved(own.select("*", F.row_number().over(order).alias("at"), (~follows.isin("su", "ua", "au")).alias("illegal"),
                              (~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_number"))
                   .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("at")))
                   .withColumn("fault", fault).drop("copy"), "marked-turns")

    sign = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    sign = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
            .when(F.col("fault") == "truncated", F.upper(sign)).otherwise(sign))
    # A very long conversation reaches the search in blocks of signs, not turn by turn.
    blocks = (marked.groupBy("conv_id", F.floor(F.col("at") / BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("at", sign.alias("sign")))).alias("signs"))
              .select("conv_id", "block", F.array_join("signs.sign", "").alias("signs")))
    repairs = saved(blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").select("conv_id", "signs")
                    .mapInPandas(_repair, "conv_id long, cost long, audit string"), "repairs")

    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    faults = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("new_number") & F.col("turn").isNotNull()), F.lit(0)).alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"), F.count_if("illegal").alias("illegal"))
    edits = repairs.select("conv_id", "audit").mapInPandas(_spell_out, "conv_id long, place long, edit string, at int, new_role string")
    repaired = (edits.join(marked, ["conv_id", "at"], "left")
                .select("conv_id", "place", "edit", "turn", F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")))
    return Repair(repaired, faults.join(repairs, "conv_id"))

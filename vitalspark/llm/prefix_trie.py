"""The trie of openings that conversations share, from vertical bitmaps.

Conversations are dealt into shards by ranges of their ids.  A shard keeps, for each turn at each
place, the set of its conversations that have that turn there, as a bitmap.  The conversations below
a node are a bitmap too, and its children are that bitmap's intersections with those of the next
place, so a walk in depth finds all nodes with their members.  Spark then adds up the nodes that
several shards have in common.

Sums over a subtree need no walk over the whole trie.  Each node counts for its smallest member, which
then is the smallest in all further nodes of its path that it has in common with others or alone.  So
one depth for each conversation, from which on it counts itself, says what it adds to the nodes above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.mixing import word_count
from vitalspark.llm.scratch import saved

SHARD_CONVERSATIONS, SHARD_TURNS = 1024, 50_000
_ORDER = ("conv_id", "is_turn", "turn", "digest")
_NODES = "node binary, parent binary, depth long, before long, words long, conv_id long, n_convs long, ended array<long>"


class Trie(NamedTuple):
    """``nodes`` has one row per node; ``ends`` lists the conversations that end at a node, in pieces.

    A node's pieces hold ids in ascending order and don't overlap, so sorted by their first id
    they are one ascending list, however many conversations end there.
    """
    nodes: DataFrame
    ends: DataFrame


class Start(NamedTuple):
    """The node at which the turns held begin; the root but for the rest of a very long conversation."""
    node: bytes = bytes(16)
    depth: int = 0
    before: int = 0


@dataclass
class Conversation:
    facts: tuple
    turns: list[bytes] = field(default_factory=list)
    words: list[int] = field(default_factory=list)
    complete: bool = True


class Node(NamedTuple):
    node: bytes
    parent: bytes | None
    depth: int
    before: int
    words: int
    members: int
    ended: list[int]


def _next(node: bytes, turn: bytes) -> bytes:
    return hashlib.blake2b(node + turn, digest_size=16).digest()


def _shards(rows: Iterator[tuple]) -> Iterator[tuple[Start, list[Conversation]]]:
    """Conversations held together, from rows (digest, words, conv_id, *facts) in order of conversation and turn.

    A conversation that alone exceeds a shard comes in several parts, each from where the last one ended.
    """
    start, held, size = Start(), [], 0
    for digest, words, *facts in rows:
        if not held or held[-1].facts[0] != facts[0]:
            if start.depth or len(held) >= SHARD_CONVERSATIONS:
                yield start, held
                start, held, size = Start(), [], 0
            held.append(Conversation(tuple(facts)))
        if digest is None:
            continue
        last = held[-1]
        if size >= SHARD_TURNS and len(held) > 1:
            yield start, held[:-1]
            held, size = [last], len(last.turns)
        if size >= SHARD_TURNS:
            last.complete = False
            yield start, held
            start = Start(reduce(_next, last.turns, start.node), start.depth + size, start.before + sum(last.words))
            last = Conversation(last.facts)
            held, size = [last], 0
        last.turns.append(digest)
        last.words.append(words)
        size += 1
    if held:
        yield start, held


def _walk(start: Start, held: list[Conversation]) -> Iterator[Node]:
    """All nodes of a shard; ``members`` and ``ended`` number its conversations."""
    postings: dict[tuple[int, bytes], int] = {}
    for i, conversation in enumerate(held):
        for at in enumerate(conversation.turns, start.depth):
            postings[at] = postings.get(at, 0) | 1 << i
    stack = [(start.node, None, start.depth, start.before, 0, (1 << len(held)) - 1)]
    while stack:
        node, parent, depth, before, words, members = stack.pop()
        rest, ended = members, []
        while rest:
            first = (rest & -rest).bit_length() - 1
            conversation, place = held[first], depth - start.depth
            if place == len(conversation.turns):
                rest &= rest - 1
                if conversation.complete:
                    ended.append(first)
                continue
            turn = conversation.turns[place]
            child = members & postings[depth, turn]
            rest &= ~child
            stack.append((_next(node, turn), node, depth + 1, before + words, conversation.words[place], child))
        yield Node(node, parent, depth, before, words, members, ended)


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c].tolist() for c in batch.columns))


def _grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for start, held in _shards(_rows(batches)):
        ids = [c.facts[0] for c in held]
        rows = []
        for n in _walk(start, held):
            if n.depth == 0 or n.parent:
                rows.append((n.node, n.parent, n.depth, n.before, n.words, ids[(n.members & -n.members).bit_length() - 1],
                             n.members.bit_count(), [ids[i] for i in n.ended]))
            elif n.ended:  # The node was returned with the part before, but for who ends there.
                rows.append((n.node, None, None, None, None, None, None, [ids[i] for i in n.ended]))
        yield pd.DataFrame(rows, columns=["node", "parent", "depth", "before", "words", "conv_id", "n_convs", "ended"], dtype=object)


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What a shard's conversations add to the nodes that several conversations share."""
    def shared(rows):
        conversation, depth = None, 0
        for digest, words, conv_id, until, leaf, alone in rows:
            if digest is None:
                conversation, depth = (conv_id, until, leaf, alone), 0
                yield None, 0, *conversation
            elif (depth := depth + 1) < conversation[3]:
                yield digest, words, *conversation

    for start, held in _shards(shared(_rows(batches))):
        rows = []
        for n in _walk(start, held):
            if n.depth and not n.parent:
                continue
            leaves = saves = 0
            rest = n.members
            while rest:
                _, until, leaf, _ = held[(rest & -rest).bit_length() - 1].facts
                rest &= rest - 1
                leaves += leaf
                saves += max(0, until - n.before)
            rows.append((n.node, leaves, saves))
        yield pd.DataFrame(rows, columns=["node", "n_leaves", "saved_tokens"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all openings of conversations, with what sharing each of them saves.

    ``turns`` has ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are taken in order of ``turn``, missing numbers first; turns of one number stand in an order that
    depends only on their role and text, and repeated rows are repeated turns.  A missing role or text is
    empty; turns without a conversation are left out.  ``conversations`` may list further ``conv_id`` that
    have no turns; they end at the root.  Without conversations there are no nodes.

    ``nodes`` has ``node`` and ``parent`` (digests of the turns so far; the root has no parent), ``depth``,
    ``conv_id`` (smallest member), ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes of its subtree) and ``saved_tokens`` (words of the subtree's nodes, each counted once
    for every member but one).  ``ends`` has ``node`` and ``ended``, ascending ids.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # The role's length keeps role and text apart.
    digest = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    known = turns.where("conv_id is not null")
    index = saved(known.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("is_turn"), F.col("turn").cast("long").alias("turn"),
                               digest.alias("digest"), word_count(text).cast("long").alias("words")), "turns")
    listed = index.select("conv_id")
    if conversations is not None:
        listed = listed.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    marks = listed.distinct().withColumn("is_turn", F.lit(0))

    parts = saved(index.unionByName(marks, allowMissingColumns=True)
                  .repartitionByRange("conv_id").sortWithinPartitions(*_ORDER)
                  .select("digest", F.coalesce("words", F.lit(0)).alias("words"), "conv_id").mapInPandas(_grow, _NODES), "shard-nodes")
    ends = parts.where("size(ended) > 0").select("node", "ended")
    ended = ends.groupBy("node").agg(F.sum(F.size("ended")).alias("n_ended"))
    nodes = saved(parts.where("n_convs > 0").groupBy("node", "parent", "depth", "before", "words")
                  .agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
                  .join(ended, "node", "left"), "nodes")

    # Of each conversation: words before it is the smallest member, whether a leaf is its own, and the depth from which it is alone.
    own = nodes.select("conv_id", "before", F.col("n_ended").eqNullSafe(F.col("n_convs")).cast("int").alias("leaf"),
                       F.when(F.col("n_convs") == 1, F.col("depth")).alias("alone"))
    facts = (own.unionByName(index.select("conv_id", "words"), allowMissingColumns=True)
             .unionByName(marks.select("conv_id"), allowMissingColumns=True).groupBy("conv_id")
             .agg(F.coalesce(F.min("before"), F.sum("words"), F.lit(0)).alias("until"), F.coalesce(F.max("leaf"), F.lit(0)).alias("leaf"),
                  F.coalesce(F.min("alone"), F.lit(2 ** 62)).alias("alone"))
             .withColumn("is_turn", F.lit(0)))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    sums = (index.unionByName(facts, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*_ORDER)
            .select("digest", number("words"), "conv_id", number("until"), number("leaf"), number("alone"))
            .mapInPandas(_add_up, "node binary, n_leaves long, saved_tokens long"))
    children = nodes.where("depth > 0").select(F.col("parent").alias("node"), F.lit(1).alias("n_children"))
    below = (sums.unionByName(children, allowMissingColumns=True).groupBy("node")
             .agg(*(F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens", "n_children"))))
    # Written first: Spark can split a parent with very many children only where two plain shuffles meet.
    whole = saved(nodes.join(below, "node", "left")
                  .select("node", "parent", "depth", "conv_id", "n_convs", number("n_children"),
                          F.when(F.col("n_convs") == 1, 1).otherwise(F.col("n_leaves")).cast("long").alias("n_leaves"),
                          F.when(F.col("n_convs") == 1, 0).otherwise(F.col("saved_tokens")).cast("long").alias("saved_tokens")), "trie")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return Trie(whole.join(parents, "parent", "left"), ends)

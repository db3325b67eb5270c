"""Openings and repair of conversations against brute force; all turns are made up for the tests."""

import collections
import hashlib
import heapq
import itertools
import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from vitalspark.llm import prefix_trie as tries
from vitalspark.llm.digests import joined_digests
from vitalspark.llm.turn_repair import cheapest_repair, repair_turns

COLUMNS = "conv_id long, turn long, role string, text string, node string, place string"


def in_order(rows):
    """The turns of each conversation as (turn, role, text)."""
    by_id = collections.defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            by_id[conv_id].append((turn, role or "", text or ""))
    return {i: sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:])) for i, turns in by_id.items()}


def expected_trie(turns):
    """Every node by its path, as the operator returns it."""
    paths = {i: [(role, text) for _, role, text in t] for i, t in turns.items()}
    members = collections.defaultdict(list)
    for i in sorted(paths):
        for d in range(len(paths[i]) + 1):
            members[tuple(paths[i][:d])].append(i)
    nodes = set()
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        saves = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ended = ",".join(str(i) for i in ids if len(paths[i]) == len(path))
        nodes.add((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), len(children), len(leaves), saves, ended))
    return nodes


def found_trie(trie):
    ended = {bytes(r.node): r.ended for r in trie.ends.groupBy("node").agg(
        F.array_join(F.array_sort(F.flatten(F.collect_list("ended"))), ",").alias("ended")).collect()}
    rows = trie.nodes.collect()
    assert len({bytes(r.node) for r in rows}) == len(rows)
    return [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, ended.get(bytes(r.node), ""))
            for r in rows]


def sample_turns(conversations, seed=2):
    rng = random.Random(seed)
    rows = []
    for i in rng.sample(range(10 ** 6), conversations):
        n = rng.choice((1, 2, 3, 5, 9))
        rows += [(i, t, rng.choice(("user", "assistant")), rng.choice(("", "a", "a b", "a b  c\n")), "n", "p") for t in range(n)]
    copied = [(10 ** 7 + i, *r[1:]) for i in range(20) for r in rows if r[0] == rows[0][0]]
    odd = [(5, None, None, None, "n", "p"), (5, 1, "user", None, "n", "p"), (5, 1, "user", None, "n", "p"), (None, 1, "user", "a", "n", "p")]
    return rows + copied + odd


def test_trie_matches_brute_force(spark):
    rows = sample_turns(300)
    turnless = spark.createDataFrame([(7,), (5,), (10 ** 8,)], "conv_id long")
    found = found_trie(tries.prefix_trie(spark.createDataFrame(rows, COLUMNS), turnless))
    expected = expected_trie(in_order(rows) | {7: [], 10 ** 8: []})
    assert len(found) == len(expected) and set(found) == expected


def test_no_conversations(spark):
    assert found_trie(tries.prefix_trie(spark.createDataFrame([], COLUMNS))) == []


def test_a_conversation_in_several_parts(monkeypatch):
    turns = {i: [bytes([t % 7, i % 2 if t > 25 else 0]) for t in range(n)] for i, n in ((1, 60), (2, 3), (3, 60), (4, 20), (5, 0))}
    frame = pd.DataFrame([(d, 1, i) for i, t in turns.items() for d in (None, *t)], columns=["digest", "words", "conv_id"])

    def grown():
        nodes, ends = collections.Counter(), collections.Counter()
        for row in pd.concat(tries._grow(iter([frame]))).itertuples():
            if row.n_convs:
                nodes[row.node, row.parent, row.depth, row.before, row.words] += row.n_convs
            ends.update((row.node, i) for i in row.ended)
        return nodes, ends

    whole = grown()
    monkeypatch.setattr(tries, "SHARD_TURNS", 11)
    assert grown() == whole


def cheapest_by_labels(signs):
    """The same by one search that carries whole audits along."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        state = roles[-1:]
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(signs) and state in ("", "a"):
            return cost, audit
        follows = "a" if state == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", at, follows))
        if at < len(signs):
            sign = signs[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state))
            if sign != "-":
                more = int(sign.isupper())
                heapq.heappush(heap, (cost + 2 + more, audit + "R", at + 1, follows))
                if sign.lower() == follows or (sign.lower() == "s" and not state):
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, sign.lower()))


def test_cheapest_repairs_match_a_plain_search():
    signs = "suaoSUAO-"
    for n in range(5):
        for chosen in itertools.product(signs, repeat=n):
            assert cheapest_repair("".join(chosen)) == cheapest_by_labels("".join(chosen)), chosen
    rng = random.Random(4)
    for _ in range(2000):
        chosen = "".join(rng.choices(signs, k=rng.randint(5, 40)))
        assert cheapest_repair(chosen) == cheapest_by_labels(chosen), chosen


def test_a_very_long_conversation_is_repaired(spark):
    rows = [(1, t, "user" if t % 2 else "assistant", f"{t}.") for t in range(1, 25_001) if t != 12_000]
    repair = repair_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    report = repair.report.first()
    assert (report.gaps, report.illegal, report.cost) == (1, 1, 2)
    assert report.audit == "K" * 11_999 + "I" + "K" * 13_000
    assert repair.turns.where("edit = 'I'").first().asDict() == {
        "conv_id": 1, "place": 12_000, "edit": "I", "turn": None, "role": "assistant", "text": ""}


@pytest.mark.parametrize("seed", [1, 2])
def test_repaired_conversations(spark, seed):
    rng = random.Random(seed)
    text = lambda: rng.choice(("Yes.", "No!\n", "why", "why?", "", " \t", None, "so...  ", " ", "ok. "))
    rows = [(i, rng.choice((None, 1, 2, 3, 9)), rng.choice(("user", "assistant", "system", "tool", "", None)), text(), "n", "p")
            for i in range(60) for _ in range(rng.randint(1, 7))]
    repair = repair_turns(spark.createDataFrame(rows, COLUMNS))
    texts = {r.conv_id: r.sha256 for r in joined_digests(repair.turns, "conv_id", F.col("place"), F.concat("role", F.lit(":"), "text"), "\n").collect()}
    report = {r.conv_id: r for r in repair.report.collect()}
    turns = in_order(rows)
    assert report.keys() == turns.keys()
    for i, own in turns.items():
        seen, signs, faults = set(), "", collections.Counter()
        for _, role, body in own:
            stripped = body.strip(" \t\n\v\f\r")
            fault = "blank" if not stripped else "duplicate" if (role, body) in seen else "truncated" if stripped[-1] not in ".!?" else ""
            seen.add((role, body))
            faults[fault] += 1
            sign = role[:1] if role[:1] in ("s", "u", "a") else "o"
            signs += "-" if fault in ("blank", "duplicate") else sign.upper() if fault else sign
        cost, audit = cheapest_by_labels(signs)
        numbers = {t for t, *_ in own if t is not None}
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        r = report[i]
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit), (i, signs)
        left, repaired = iter(own), []
        for edit in audit:
            role, body = ("", "") if edit == "I" else next(left)[1:]
            if edit != "D":
                if edit != "K":
                    role = "assistant" if repaired and repaired[-1].startswith("user") else "user"
                repaired.append(f"{role}:{body}")
        assert texts.get(i, hashlib.sha256(b"").hexdigest()) == hashlib.sha256("\n".join(repaired).encode()).hexdigest()


def test_nothing_to_repair(spark):
    repair = repair_turns(spark.createDataFrame([], COLUMNS))
    assert repair.turns.count() == repair.report.count() == 0

"""Deduplication of texts, lines and vectors against brute force on small made-up rows."""

import itertools
import random

import numpy as np
import pytest

from vitalspark.llm import exact_dedup, line_dedup, near_dedup, vector_dedup
from vitalspark.llm.components import components
from vitalspark.llm.scratch import scratch_path

DOCS = "doc_id long, text string, row string, kept string"


def groups(nodes, linked):
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    nodes = {n for pair in links for n in pair}
    assert found == groups(nodes, links)


def test_exact_copies_and_a_second_batch(spark):
    index = exact_dedup.DigestIndex(spark, scratch_path(spark, "test-index"), buckets=4)
    rows = [(1, "a", None, "x"), (5, "a", "r", None), (3, "A", None, None), (4, None, None, None), (6, "", None, None)]
    first = {r.doc_id: r for r in exact_dedup.deduplicate(spark.createDataFrame(rows, DOCS), index).collect()}
    assert {i: r.keep_id for i, r in first.items()} == {1: 5, 5: 5, 3: 3, 4: 6, 6: 6}
    assert [i for i, r in sorted(first.items()) if r.kept] == [3, 5, 6]
    assert first[1].group_size == 2
    again = exact_dedup.deduplicate(spark.createDataFrame([(9, "a", None, None), (8, "new", None, None)], DOCS), index)
    assert {r.doc_id: (r.keep_id, r.kept) for r in again.collect()} == {9: (5, False), 8: (8, True)}


def test_lookup_never_shuffles_the_index(spark):
    index = exact_dedup.DigestIndex(spark, scratch_path(spark, "test-index"), buckets=4)
    rows = spark.createDataFrame([(i, f"text {i % 50}", None, None) for i in range(200)], DOCS)
    assert exact_dedup.deduplicate(rows, index).where("kept").count() == 50
    # Two batches that load one digest at the same time leave it twice.
    spark.sql(f"INSERT INTO {index.table} SELECT * FROM {index.table} WHERE keep_id = 199")
    assert exact_dedup.deduplicate(rows, index).count() == 200
    batch = spark.createDataFrame([("a",), ("b",)], "digest string")
    tree = index.held(batch)._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(tree) if "FileScan" in line)
    join = max(i for i in range(scan) if "SortMergeJoin" in tree[i])
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    assert not any("Exchange" in line for i, line in enumerate(tree[join:scan], join)
                   if all(depth(tree[k]) > depth(line) for k in range(i + 1, scan + 1)))


def _near_copies():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdef", k=6))
    texts = ["", None, "one two", "One  two", "three"]
    for n in (12, 40, 90):
        base = [word() for _ in range(n)]
        for edits in (0, 0, 1, 1, 2, 3, 4):
            copy = base.copy()
            for at in rng.sample(range(n), edits):
                copy[at] = word()
            texts.append(" ".join(copy))
    return texts


def test_near_duplicates_match_brute_force(spark):
    texts = _near_copies()
    rows = [(i, t, "r", "k") for i, t in enumerate(texts)] + [(5, texts[5], "r", "k")]
    sets = {}
    for i, text in enumerate(texts):
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    linked = [(a, b) for a, b in itertools.combinations(sets, 2)
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = groups(sets, linked)
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    assert all(r.component_id == expected[r.doc_id] and r.n_shingles == len(sets[r.doc_id]) for r in found)
    assert sum(r.chosen for r in found) == len(set(expected.values()))


def test_near_duplicates_of_nothing(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_one_edit_and_shared_variants():
    words = "a b c d e f g h i".split()
    rng = random.Random(5)
    for _ in range(300):
        one = rng.choices(words, k=rng.randint(8, 12))
        two = one.copy()
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(two))
            two[at:at + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 1))
        one, two = ([w.encode() for w in x] for x in (one, two))
        apart = line_dedup.one_edit_apart(one, two)
        assert apart == (one == two or any(one[:i] + one[i + p:] == two[:i] + two[i + q:]
                                           for i in range(max(len(one), len(two))) for p, q in ((1, 1), (1, 0), (0, 1))))
        if apart:
            a, b = line_dedup.word_hashes(one), line_dedup.word_hashes(two)
            assert set(line_dedup.variants(a)) & set(line_dedup.variants(b))
            assert set(line_dedup.ends(a)) & set(line_dedup.ends(b))


def test_repeated_lines_keep_the_earliest(spark):
    line = "the quick brown fox jumps over the lazy dog today"
    rows = [(2, f"short line\n{line}\n{line.upper()}", "r", "k"), (1, f"own words stand here and nobody else has any\n{line}", "r", "k"),
            (3, f"{line.replace('fox', 'cat')}\nshort line", "r", "k"), (4, line.replace("quick brown", "slow red"), "r", "k"),
            (5, None, None, None), (6, "", None, None), (7, f"{line} again", None, None)]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: rows[1][1], 2: "short line", 3: "", 4: rows[3][1], 5: None, 6: "", 7: ""}


def test_short_lines_go_only_when_equal(spark):
    rows = [(1, "Amen.\n\nall is well here", None, None), (2, "amen.\n\nall is  well here\nall was well here", None, None),
            (3, "}\n \n}", None, None), (4, "all is well", None, None)]
    found = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("\nall was well here", 2), 3: ("}\n ", 1), 4: ("all is well", 0)}


@pytest.mark.parametrize("odd", [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8])
def test_vectors_match_brute_force(spark, odd):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 8))
    vectors = np.concatenate([base[:4].repeat(30, axis=0) + rng.normal(size=(120, 8)) * 0.08, base])
    labels = [i % 2 for i in range(len(vectors))]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))] + [(900, odd, 1), (901, vectors[0].tolist(), None)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.equal.outer(labels, labels))
    np.fill_diagonal(near, False)
    expected = groups(range(len(vectors)), list(zip(*np.nonzero(near)))) | {900: 900, 901: 901}
    found = vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.component_id for r in found} == expected
    assert all(r.n_links == (near[r.vec_id].sum() if r.vec_id < 900 else 0) for r in found)


def test_many_copies_of_vectors_over_several_windows(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(6, 16))
    different = np.concatenate([base.repeat(250, axis=0) + rng.normal(size=(1500, 16)) * 0.07, rng.normal(size=(700, 16))])
    pick = np.concatenate([np.arange(len(different)), np.full(3000, 4), np.full(40, 2000)])
    rows = spark.createDataFrame([(int(i), int(p)) for i, p in enumerate(pick)], "vec_id long, pick int")
    vectors = spark.createDataFrame([(i, v.tolist(), 1, "own") for i, v in enumerate(different)],
                                    "pick int, embedding array<double>, label int, `row` string")
    unit = different / np.linalg.norm(different, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    links = near @ np.bincount(pick, minlength=len(different)) - 1
    group = vector_dedup._first_linked(near)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_vectors(rows.join(vectors, "pick")).collect()}
    assert found == {i: (links[p], group[p]) for i, p in enumerate(pick)}


def test_vectors_of_an_empty_table(spark):
    assert vector_dedup.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0

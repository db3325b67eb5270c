"""Sharding, mixing, secrets, languages, tokens and toxicity on small made-up rows."""

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from vitalspark.llm import bpe, language, mixing, secret_scan, sharding, toxicity

DOCS = "doc_id long, text string, source string, shard string, size string"


def made_up(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, source, "x", "y") for i, t in enumerate(texts)], DOCS)


def test_shards_are_even_and_whole_with_a_hot_text(spark):
    rng = random.Random(1)
    texts = ["same text " * 20] * 300 + ["w" * rng.randint(0, 400) for _ in range(600)] + [None, "", ""]
    rows = sharding.shard_by_bytes(made_up(spark, texts), shards=5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes, slots = [0] * 5, [[] for _ in range(5)]
    for r in rows:
        assert r.text == texts[r.doc_id] and r.size == "y"
        sizes[r.shard] += len(r.text or "") + 1
        slots[r.shard].append(r.slot)
    assert max(sizes) - min(sizes) <= 401
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert sharding.shard_by_bytes(made_up(spark, ["a"]).limit(0)).count() == 0


def test_sharding_keeps_columns_named_like_its_own(spark):
    names = ["_key", "_id", "_range", "_part", "_row", "_first", "_own", "key"]
    docs = made_up(spark, ["a", "b b", None]).withColumns({n: F.lit(n) for n in names})
    rows = sharding.shard_by_bytes(docs, shards=2).collect()
    assert len(rows) == 3 and all(r[n] == n for r in rows for n in names)


def test_splitters_are_few_however_large_the_corpus(spark):
    keyed = spark.range(200_000).select(F.xxhash64("id").alias("key"), "id", (F.col("id") % 50 + 1).alias("size"))
    splitters = sharding._splitters(keyed, 20, keyed.agg(F.sum("size")).first()[0])
    assert 15 <= len(splitters) <= 25
    counts = np.histogram(keyed.select("key").toPandas()["key"], bins=[-2.0**63, *splitters, 2.0**63])[0]
    assert counts.max() < 3 * 200_000 / 20


def test_settling_keeps_the_total_and_the_chances():
    rng = np.random.default_rng(4)
    size, part = rng.integers(1, 500, 60).astype(float), rng.random(60)
    runs = [mixing.settle(size, part, np.random.default_rng(i)) for i in range(2000)]
    assert all(((r > 0) & (r < 1)).sum() <= 1 for r in runs)
    assert np.allclose([r @ size for r in runs], part @ size)
    assert np.abs(np.mean(runs, axis=0) - part).max() < 0.06


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 60), source, None, None)
            for i, source in enumerate(["a"] * 400 + ["b"] * 150 + ["c"] * 20 + [None] * 90)] + [(700, None, "z", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix(docs).collect()
    assert len(mixed) == len(rows) and {(r.doc_id, r.copies) for r in mixed} == {(r.doc_id, r.copies) for r in mixing.mix(docs).collect()}
    size = {s: sum(r.size for r in mixed if r.source == s) for s in ("a", "b", "c", None, "z")}
    weights, target, total = {"a": 1, "b": 2, "c": 3, None: 2, "z": 1}, {}, sum(size.values())
    while any(s not in target and (total - sum(target.values())) * weights[s] / sum(w for k, w in weights.items() if k not in target)
              > 3 * size[s] for s in size):
        share = (total - sum(target.values())) / sum(w for k, w in weights.items() if k not in target)
        target |= {s: 3 * size[s] for s in size if s not in target and share * weights[s] > 3 * size[s]}
    share = (total - sum(target.values())) / sum(w for k, w in weights.items() if k not in target)
    for s in size:
        own = [r for r in mixed if r.source == s]
        assert abs(own[0].target - target.get(s, share * weights[s])) < 1e-6 and own[0].source_size == size[s]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 60
        assert all(0 <= r.copies <= 3 for r in own)


def test_secrets_shared_by_owners_are_not_live(spark):
    # Credentials made up for the test.
    example, live = "AKIA" + "EXAMPLE1" * 2, "q7Zk29xWm4Rt81Lp"
    texts = [f"é api_key = '{live}' end", f"key {example}", f"key {example} TOKEN: abc", None, "", "deadbeef" * 3]
    docs = made_up(spark, texts).withColumn("source", F.when(F.col("doc_id") == 1, "other").otherwise("s"))
    found = {r.doc_id: [(s.kind, s.start, s.end, s.owners) for s in r.spans]
             for r in secret_scan.scan(docs, F.col("source"), F.col("source")).collect()}
    assert found[0] == [("assign", 2, 29, 1), ("live", 13, 29, 1)]
    assert found[1] == [("access", 4, 24, 2)] == found[2]
    assert found[3] == found[4] == [] and found[5] == [("hex", 0, 24, 1)]


def test_copies_of_a_text_are_not_further_owners_of_its_secret(spark):
    # A credential made up for the test.
    secret = "token = q7Zk29xWm4Rt81Lp"
    copies = made_up(spark, [secret] * 4).withColumn("source", F.col("doc_id").cast("string"))
    kinds = lambda docs, **bounds: {tuple((s.kind, s.owners) for s in r.spans)
                                    for r in secret_scan.scan(docs, F.col("doc_id").cast("string"), F.col("source"), **bounds).collect()}
    assert kinds(copies) == {(("assign", 1), ("live", 1))}
    used = copies.withColumn("text", F.concat("text", F.lit(" "), "source"))
    assert kinds(used) == {(("assign", 4),)}
    assert kinds(used.withColumn("source", F.lit("s")), live_repositories=3) == {(("assign", 1),)}


def test_languages_of_held_out_texts(spark):
    letters = {"xx": "aeioulmn", "yy": "krtzgpua"}
    rng = random.Random(7)
    text = lambda lang: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30))
    rows = [(i, text(lang), lang) for i in range(40) for lang in letters]
    learnt = language.learn(spark.createDataFrame(rows + [(90, None, "xx"), (91, "12", None)], "id int, text string, lang string"))
    tests = [(text(lang), lang) for _ in range(20) for lang in letters] + [(None, "und"), ("", "und"), ("12 !", "und")]
    found = language.identify(spark.createDataFrame(tests, "text string, lang string"), learnt).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.lang_score <= 1 for r in found)
    assert {r.lang_pred for r in language.identify(spark.createDataFrame(tests, "text string, lang string"), {}).collect()} == {"und"}


def test_tokens_match_the_reference_tokenizer(spark):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(file)
    texts = ["Hello world's  end\n\n  x", "aaaaaaaaa aaaa", "naïve Ünï 日本 🙂 \u0000", "a<|endoftext|> b", "", None, " ", "²½ 12", "ab" * 5000]
    coded = bpe.decode(bpe.encode(made_up(spark, texts), file), file).collect()
    for r in coded:
        assert r.token_ids == known.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.decoded == (texts[r.doc_id] or "")


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(9)
    plain, bad = [f"w{i}" for i in range(300)], ["grumbly", "snotface", "dunderhead"]  # made-up insults
    texts = [" ".join(rng.choices(plain, k=rng.randint(5, 80)) + ([rng.choice(bad)] if i % 3 == 0 else [])) for i in range(900)]
    toxic = np.array([i % 3 == 0 for i in range(900)], int)
    model = toxicity.train(texts[:600], toxic[:600])
    found = toxicity.score(made_up(spark, texts[600:] + [None, "", "w1 " * 100_000]), model).orderBy("doc_id").collect()
    right = [r.toxic == y for r, y in zip(found, toxic[600:])]
    assert np.mean(right) > 0.97 and all(0 <= r.toxicity <= 1 for r in found) and not any(r.toxic for r in found[300:])
    assert toxicity.train([], np.array([])).scores([None, "w1"]).max() < toxicity.THRESHOLD

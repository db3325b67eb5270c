"""Corpus queries on a small made-up corpus with odd rows, against plain Python."""

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from vitalspark.llm import language, line_dedup, mixing, near_dedup, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = {"en": "the and of to is that with was for it house water green morning people under little".split(),
         "de": "der die das und nicht ist von mit den ein haus wasser morgen leute unter wenig".split()}
INSULTS = ("grumbly", "snotface", "dunderhead")  # made up for the test
SECRETS = ("api_key = 'q7Zk29xWm4Rt81Lp'", 'Passwd:"hunter-2/x"', "token=abc", "AKIA" + "Q1W2E3R4T5Y6U7I8", "0f" * 12)  # made up for the test
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
crc = lambda number: zlib.crc32(str(number).encode())


def corpus():
    """Rows (doc_id, text, lang, source, toxic); copies, near copies, missing and empty values among them."""
    rng, rows = random.Random(11), []
    for i in range(600):
        lang, toxic = rng.choice(("en", "de")), int(i % 4 == 0)
        said = rng.choices(WORDS[lang], k=rng.randint(8, 60)) + [f"w{rng.randrange(10**6)}" for _ in range(8)]
        said += [rng.choice(INSULTS)] * toxic + [rng.choice(SECRETS)] * (i % 7 == 0)
        rng.shuffle(said)
        rows.append((i, " ".join(said), lang, f"s{min(3, rng.randrange(8))}", toxic))
    for i in range(40):
        near = rows[i][1].split(" ")
        near[0] = "changed"
        rows.append((600 + i, " ".join(near) if i % 2 else rows[i][1], *rows[i][2:]))
    odd = [None, "", " \n\t", "é 🙂 Ünï", "One two", "one  TWO", "a" * 300_000, "the water " * 20_000]
    return rows + [(700 + i, text, None, None if i % 2 else "s1", 0) for i, text in enumerate(odd)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(corpus(), "doc_id long, text string, lang string, source string, toxic int")
    docs.drop("toxic").withColumn("n_chars", F.length("text").cast("long")).write.parquet(f"{path}/documents.parquet")
    docs.select("doc_id", "toxic").write.parquet(f"{path}/labels.parquet")
    return path


def by_id(table):
    rows = {r["doc_id"]: r for r in table.collect()}
    assert set(rows) == {r[0] for r in corpus()}
    return rows


def test_shards(spark, folder):
    found = by_id(queries.size_balanced_shards(spark, folder))
    slots, filled = collections.defaultdict(list), collections.Counter()
    for i, text, *_ in corpus():
        data, r = (text or "").encode(), found[i]
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        slots[r.shard].append(r.slot)
        filled[r.shard] += r.size * (r.size < 1000)
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    small = sorted(filled[s] for s in range(16))[2:]  # the two very long texts fill two shards
    assert small[-1] - small[0] < 1000


def test_exact_duplicates(spark, folder):
    same = collections.defaultdict(list)
    for i, text, *_ in corpus():
        same[text or ""].append(i)
    found = by_id(queries.exact_duplicates(spark, folder))
    for text, ids in same.items():
        for i in ids:
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (max(ids), len(ids), i == max(ids), sha(text))


def test_near_duplicates(spark, folder):
    sets, least = {}, {}
    for i, text, *_ in corpus():
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i], least[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set(), i
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] & sets[b]
              and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in range(5):
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
    assert len(linked) > 30
    found = by_id(queries.near_duplicate_documents(spark, folder))
    assert all((r.n_shingles, r.component_id, r.kept) == (len(sets[i]), least[i], i == least[i]) for i, r in found.items())


def test_secrets(spark, folder):
    patterns = {"assign": (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|"""
                           r"""[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
                "access": ("(AKIA[A-Z0-9]+)", 20), "hex": ("([0-9a-f]+)", 24)}
    found = by_id(queries.secrets_by_ownership(spark, folder))
    for i, text, *_ in corpus():
        spans = sorted((m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (pattern, size)) in enumerate(patterns.items())
                       for m in re.finditer(pattern, text or "") if len(m[1]) >= size)
        kinds = collections.Counter(s.split(":")[0] for *_, s in spans)
        r = found[i]
        assert (r.n_assign, r.n_access, r.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert r.base_sha256 == sha(",".join(s for *_, s in spans))
        assert [s for s in r.spans.split(",") if s and not s.startswith("live")] == [s for *_, s in spans]


def test_mix(spark, folder):
    sizes = {i: len(WORD.findall(text or "")) for i, text, *_ in corpus()}
    source = {i: s for i, _, _, s, _ in corpus()}
    totals = collections.Counter()
    for i, size in sizes.items():
        totals[source[i]] += size
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    weight, left, target, open_ = {s: k % 3 + 1 for k, s in enumerate(names)}, sum(totals.values()), {}, list(names)
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if share * weight[s] > 3 * totals[s]]
        for s in full or open_:
            target[s] = 3 * totals[s] if full else share * weight[s]
        left -= sum(target[s] for s in full)
        open_ = [s for s in open_ if s not in full] if full else []
    found, taken = by_id(queries.source_mix(spark, folder)), collections.Counter()
    for i, r in found.items():
        assert (r["size"], r.source_size) == (sizes[i], totals[source[i]]) and abs(r.target - target[source[i]]) < 1e-3
        assert r.taken <= 3 * sizes[i] and (not sizes[i] or r.taken % sizes[i] == 0)
        taken[source[i]] += r.taken
    assert all(abs(taken[s] - target[s]) <= max(sizes[i] for i in sizes if source[i] == s) for s in names)
    assert {i: r.taken for i, r in by_id(queries.source_mix(spark, folder)).items()} == {i: r.taken for i, r in found.items()}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
def test_tokens(spark, folder):
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = by_id(queries.byte_pair_round_trip(spark, folder))
    for i, text, *_ in corpus():
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert tuple(found[i])[1:] == (len(ids), sha(",".join(map(str, ids))), sha(known.decode(ids, skip_special_tokens=False)))


def test_languages_and_toxicity_of_held_out_documents(spark, folder):
    languages, toxicity = by_id(queries.document_languages(spark, folder)), by_id(queries.document_toxicity(spark, folder))
    right = collections.Counter()
    for i, text, lang, _, toxic in corpus():
        a, b = languages[i], toxicity[i]
        assert (a.held_out, b.held_out) == (crc(i) % 4 == 2, crc(i) % 3 == 1)
        assert 0 <= a.score <= 1 and 0 <= b.score <= 1 and b.predicted == (b.score >= 0.7)
        assert (a.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        if i < 640:
            right["lang", a.held_out, a.lang_pred == lang] += 1
            right["toxic", b.held_out, b.predicted == toxic] += 1
    assert right["lang", True, False] <= 0.02 * right["lang", True, True]
    assert right["toxic", True, False] <= 0.05 * right["toxic", True, True]


def test_columns_named_like_helpers_keep_their_values(spark):
    extra = ["_row", "_doc", "_lines", "_judged", "_id", "_source", "_print", "_copy", "row", "id", "print", "set", "line", "group", "part", "n"]
    docs = (spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(["one two three", "one two three", "four", None])],
                                  "doc_id long, text string, lang string, source string")
            .withColumns({name: F.concat(F.lit(f"{name}-"), F.col("doc_id").cast("string")) for name in extra}))
    for table in (near_dedup.near_duplicates(docs), line_dedup.remove_repeated_lines(docs), mixing.mix(docs),
                  mixing.repeat(mixing.mix(docs)), language.identify(docs, language.learn(docs))):
        rows = table.select("doc_id", *extra).collect()
        assert rows and all(r[name] == f"{name}-{r.doc_id}" for r in rows for name in extra)

"""Stages of the corpus pipeline on small made-up rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "s", len(t)) for i, t in enumerate(texts)], DOCS)


def test_short_lines_of_its_own_keep_a_document(spark):
    notice = "anyone may copy and share this text without asking"
    texts = [f"{notice}\nred moon", f"{notice}\nblue sea\nold oak", f"{notice}\n\nred moon", "", "!"]
    found = corpus_pipeline.remove_repeated_lines(spark, made_up(spark, texts), "").collect()
    assert {r.doc_id: (r.text, r.n_chars) for r in found} == {0: (texts[0], len(texts[0])), 1: ("blue sea\nold oak", 16), 3: ("", 0), 4: ("!", 1)}


def test_short_clean_texts_have_a_language(spark):
    rng = random.Random(5)
    common = "the and of to is that with was for it house water green morning people under little".split()
    clean = [" ".join(rng.choices(common, k=60)) for _ in range(40)]
    short = ["Why?", "Yummy!", "Okay, Joyce.", "Bye bye! " * 30]
    junk = " ".join("".join(rng.choices("bcdfgjkpqvxz", k=7)) for _ in range(40))  # made-up corrupted text
    docs = made_up(spark, clean + short + [junk, "12 !", ""])
    found = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert {r.doc_id for r in found} == set(range(44)) and {r.lang for r in found} == {"xx"}


def test_documents_without_languages_stay(spark):
    docs = made_up(spark, ["one two three", "vier fünf", ""]).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identify_languages(spark, docs, "").count() == 3


def test_partitions_without_documents(spark):
    docs = made_up(spark, ["one two three", "four five six"]).coalesce(1)
    few = docs.union(docs.where("doc_id < 0").repartition(4))
    assert {r.lang for r in corpus_pipeline.identify_languages(spark, few, "").collect()} == {"xx"}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
@pytest.mark.parametrize("rows", [0, 60])
def test_all_stages(spark, tmp_path, rows):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    texts = [" ".join(word() for _ in range(40)) for _ in range(rows)]
    texts += [f"{t} more" for t in texts[:10]]  # near copies
    made_up(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == set(range(rows))
    assert all(r.decoded == texts[r.doc_id] for r in found)

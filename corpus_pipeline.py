"""Prepare a document table for language-model training.

The stages identify languages, remove repeated lines, keep one of each group of near
duplicates, mix the sources to target weights and encode the texts as tokens.  Each stage
is a function of (spark, docs, tables_dir) that works on all that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm import bpe, language, line_dedup, mixing, near_dedup
from vitalspark.llm.queries import read
from vitalspark.llm.scratch import saved

# Cosine with every language below which a text resembles none; random letters reach about 0.1.
LEAST_RESEMBLANCE = 0.15
# Different three-letter sequences from which on the cosine tells: clean text then reaches over 0.2,
# while a few words, or the same ones over and over, can be as low as random letters.
TELLING_SEQUENCES = 60


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str, least_resemblance: float = LEAST_RESEMBLANCE,
                       telling_sequences: int = TELLING_SEQUENCES) -> DataFrame:
    """Set ``lang`` to the language found; texts without letters go, and those long enough to tell that are like no language.

    Documents none of which has a language teach none, so all of them stay as they are.
    """
    profiles = language.learn(docs)
    if not profiles:
        return docs
    found = language.identify(docs, profiles)
    fits = (F.col("lang_score") >= least_resemblance) | (F.col("lang_sequences") < telling_sequences)
    return (found.where((F.col("lang_pred") != language.UNKNOWN) & fits)
            .withColumn("lang", F.col("lang_pred")).select(*docs.columns))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove repeated lines; a document goes if that leaves it no line with words."""
    left = line_dedup.remove_repeated_lines(docs)
    return (left.where((F.col("lines_removed") == 0) | (mixing.word_count("text") > 0))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_dedup.near_duplicates(docs).where("chosen").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mix takes it."""
    return mixing.repeat(mixing.mix(docs)).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, with the text that they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Written in between, so that a task needs one Python process with a vocabulary at a time, not two.
    encoded = saved(bpe.encode(docs.select("doc_id", "lang", "source", "text"), vocabulary).drop("text"), "encoded")
    return bpe.decode(encoded, vocabulary)


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to shared storage and read again."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

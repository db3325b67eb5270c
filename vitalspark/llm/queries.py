"""Corpus queries: each reads a folder of tables and returns a DataFrame."""

from __future__ import annotations

import os
import pathlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm import (bpe, exact_dedup, language, line_dedup, mixing, near_dedup, secret_scan,
                            sharding, toxicity, vector_dedup)
from vitalspark.llm.repeated_passages import remove_repeated_passages
from vitalspark.llm.scratch import saved, scratch_path

EXACT_DUPLICATES_SQL = pathlib.Path(__file__).with_name("exact_dedup.sql").read_text()


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{table}.parquet"))


def size_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 16 shards of near-equal bytes, each with its slot in the shard."""
    placed = sharding.shard_by_bytes(read(spark, tables_dir, "documents"), shards=16)
    text = F.coalesce(F.col("text"), F.lit(""))
    return placed.select("doc_id", sharding.text_bytes("text").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays among equal texts, from a new digest index."""
    index = exact_dedup.DigestIndex(spark, scratch_path(spark, "digest-index"))
    return (exact_dedup.deduplicate(read(spark, tables_dir, "documents"), index)
            .withColumnRenamed("digest", "text_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3, ... takes of every document."""
    return (mixing.mix(read(spark, tables_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def secrets_by_ownership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, with those marked that only their owner has.

    A document's source stands for the owner, and source and language for the repository.
    """
    docs = read(spark, tables_dir, "documents")
    repository = F.concat_ws("/", F.coalesce("source", F.lit("")), F.coalesce("lang", F.lit("")))
    spans = secret_scan.scan(docs, repository, F.col("source"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return spans.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "live")), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def share(parts: int) -> F.Column:
    """A fixed part of the documents, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.coalesce(share(4) == 2, F.lit(False))
    profiles = language.learn(docs.where(~held_out))
    return (language.identify(docs, profiles)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = bpe.decode(bpe.encode(read(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary), vocabulary)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return (near_dedup.near_duplicates(read(spark, tables_dir, "documents"))
            .select("doc_id", "n_shingles", "component_id", "kept"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.98 or more within a label."""
    return vector_dedup.near_vectors(read(spark, tables_dir, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier line of the corpus, up to one word."""
    return (line_dedup.remove_repeated_lines(read(spark, tables_dir, "documents"))
            .select("doc_id", "lines_removed", "text"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from learning."""
    docs, labels = (read(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = F.coalesce(share(3) == 1, F.lit(False))
    known = toxicity.sample(docs, labels.where(~held_out))
    model = toxicity.train(known["text"].tolist(), known["toxic"].to_numpy(), known["weight"].to_numpy())
    # Whole texts are judged once and stay where they are; labels meet only the figures.
    judged = saved(toxicity.judge(docs.select("doc_id", "text"), model).drop("text"), "judged")
    toxicity.calibrate(model, judged, labels.where(~held_out), known["doc_id"][toxicity.teaches(len(known))])
    return (toxicity.scored(judged, model)
            .select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), F.col("toxic").alias("predicted")))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte passages that stand elsewhere too."""
    length = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (remove_repeated_passages(read(spark, tables_dir, "documents"))
            .select("doc_id", length.alias("n_bytes"), (length - F.length("kept")).alias("n_removed"),
                    F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))

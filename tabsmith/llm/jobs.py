"""The corpus jobs: each applies one operator to a whole table of ``source_dir``."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.llm import (
    byte_bpe,
    decontamination,
    exact_copies,
    filter_audit,
    fingerprints,
    html_text,
    line_dedup,
    near_duplicates,
    quality,
    secrets,
    token_files,
    toxicity,
)
from tabsmith.workspace import Workspace


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning: one part in ``parts``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def _labels(spark: SparkSession, source_dir: str, label: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", F.col(label).alias("label"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    docs, held_out = _documents(spark, source_dir).select("doc_id", "text"), _held_out(3, 1)
    model = quality.train_quality(docs, _labels(spark, source_dir, "quality").where(~held_out))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs, held_out = _documents(spark, source_dir).select("doc_id", "text"), _held_out(4, 2)
    model = toxicity.train_toxicity(docs, _labels(spark, source_dir, "toxic").where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def lines_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines each document has, how many it loses as shared ones, and a digest of what stays."""
    kept = line_dedup.drop_shared_lines(_documents(spark, source_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_text.extract_main_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words of every document that stand in a passage of a benchmark item, and the items."""
    docs = _documents(spark, source_dir).select("doc_id", "text", F.size(decontamination.words(F.col("text"))).cast("long").alias("n_words"))
    marked = decontamination.mark_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "near_ids",
    )


def _only(kind: str) -> Callable[[Column], Column]:
    return lambda other: F.when(other == kind, other)


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets in every document, alone and with the weaker parts that they make telling."""
    found = secrets.find_secrets(_documents(spark, source_dir))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_compact(F.transform(kinds, _only(kind)))).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    alone = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", *counts, F.sha2(secrets.span_list(alone), 256).alias("base_sha256"), secrets.span_list(F.col("spans")).alias("spans"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """A fingerprint of every document, set against an edited copy's and the next document's."""
    compared = fingerprints.compare_with_edits(_documents(spark, source_dir))
    return compared.withColumn("edited", F.sha2("edited", 256)).withColumnRenamed("edited", "edited_sha256")


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it is the one to keep."""
    groups = near_duplicates.near_duplicate_groups(_documents(spark, source_dir))
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def byte_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded with the 50k byte-level vocabulary and decoded again, as digests."""
    ranks = byte_bpe.read_ranks()
    decoded = byte_bpe.decode(byte_bpe.encode(_documents(spark, source_dir), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, read them back, and say where each document lies."""
    path = f"{Workspace(spark, source_dir).table_path('document_tokens')}-{uuid.uuid4().hex}"
    token_files.write_tokens(_documents(spark, source_dir), path, token_files.read_definition(), end_id=2)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five quality filters remove from each source, at every step of every order they may run in."""
    return filter_audit.audit_filters(_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet"))


def exact_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document which of the texts equal to its own stays, white space aside."""
    found = exact_copies.exact_copies(_documents(spark, source_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))

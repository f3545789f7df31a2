"""From raw documents to token ids, in stages that are each stored before the next begins.

Null and empty texts pass through every stage that has no reason to drop them,
and so do rows without a ``doc_id``. Only the columns of documents are kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.llm import byte_bpe, decontamination, line_dedup, near_duplicates, quality
from tabsmith.workspace import Workspace

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Texts that share four fifths of their shingles are copies; two of them miss each other with a chance of about 1 in 300,000.
COPIES = near_duplicates.MinHashParams(percent=80, bands=32, rows=5, slack=0.17)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from all labels, scores at 0.5 or more."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = quality.train_quality(docs, labels)
    return quality.score_quality(docs, model).where("score >= 0.5").select(COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that at least three of them share."""
    kept = line_dedup.drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id.

    Of a row delivered several times one stays; rows that share an id but not
    their content all stay.
    """
    groups = near_duplicates.near_duplicate_groups(docs, COPIES).where("doc_id is not null").groupBy("doc_id")
    # Ids that need more than a look at one row: copies of other documents, and repeated rows.
    marked = groups.agg(F.min("component_id").alias("component_id"), F.count("*").alias("n")).where("doc_id <> component_id or n > 1").checkpoint()
    repeated = docs.join(marked.where("doc_id = component_id"), "doc_id", "left_semi").select(COLUMNS).distinct()
    return docs.join(marked, "doc_id", "left_anti").select(COLUMNS).unionByName(repeated)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    marked = decontamination.mark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.where("n_hit = 0").select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of every document."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks())


STAGES = [
    ("quality", keep_good_quality),
    ("shared lines", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is stored as Parquet and read again."""
    folder = f"{Workspace(spark, sf_dir).table_path('corpus')}-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs

"""Exact duplicates against a plain grouping of the same rows, whichever way Spark merges them."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tabsmith.llm import exact_copies, jobs

SCHEMA = "doc_id long, text string, digest string, n int, kept boolean"
TEXTS = ["a b c", "abc", "a\tb\nc", "a b c ", "A b c", "", None, " \n", "a bc", "x" * 5000, "x " * 5000, "é", "é", *["many copies"] * 9, "many  copies"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 23 - 5, text, "clash", 1, False) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(re.sub(r"[ \t-\r]", "", row["text"] or ""), []).append(row)
    out = []
    for content, group in groups.items():
        stays = min(group, key=lambda r: (-len(r["text"] or ""), r["doc_id"] is None, r["doc_id"]))["doc_id"]
        digest = hashlib.sha256(content.encode()).hexdigest()
        out += [(r["doc_id"], stays, len(group), r["doc_id"] == stays, digest) for r in group]
    return sorted(out, key=repr)


def found(copies):
    rows = copies.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest"))).collect()
    return sorted(map(tuple, rows), key=repr)


def test_plain_merge(docs):
    assert found(exact_copies.exact_copies(docs)) == expected(docs.collect())


def test_salted_merge_of_texts_with_many_copies(docs):
    assert found(exact_copies.exact_copies(docs, hot_copies=2, salts=2)) == expected(docs.collect())


@pytest.mark.parametrize("hot_copies", [2, 100])
def test_equal_digests_of_different_texts_are_told_apart(docs, hot_copies):
    first_letter = exact_copies.exact_copies(docs, hot_copies, digest=lambda content: F.substring(content, 1, 1).cast("binary"))
    assert [r[:4] for r in found(first_letter)] == [r[:4] for r in expected(docs.collect())]


def test_rows_without_an_id_and_repeated_rows(spark):
    rows = [(None, "one text"), (None, "onetext"), (4, "one text"), (4, "one text"), (None, "only without id"), (None, "only without id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_copies.exact_copies(docs).collect()}
    assert marks == {(None, 4, 4, False), (4, 4, 4, True), (None, None, 2, True)}
    assert sorted(map(tuple, exact_copies.drop_copies(docs).collect()), key=repr) == [(4, "one text"), (None, "only without id")]


def test_other_columns_stay_and_an_empty_table_gives_none(docs, spark):
    left = exact_copies.drop_copies(docs.withColumn("row", F.lit(1)))
    assert left.columns == [*docs.columns, "row"]
    assert left.count() == len({e[4] for e in expected(docs.collect())})
    assert exact_copies.exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_job_over_a_folder(docs, spark, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    job = jobs.exact_copy_groups(spark, str(tmp_path))
    assert job.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, job.collect()), key=repr) == expected(docs.collect())

"""The filter audit against a run of every order over the same documents."""

import re
from itertools import permutations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tabsmith.llm import filter_audit, jobs

SCHEMA = "doc_id long, text string, source string, part int, facts string, digest string"
LONG = " ".join(f"word{i}" for i in range(60))
TEXTS = [LONG, LONG, LONG.upper(), "few words", "", None, "same " * 80, "same " * 80 + "#", LONG + " $", LONG + "é", "É" * 60, "A" + "é" * 19, LONG, "\n".join(["x"] * 50)]


def failures(rows):
    """Source and failed filters of each document id."""
    seen, out = set(), {}
    for row in sorted(rows, key=lambda r: r[0]):
        text = row[1] or ""
        words = re.findall(r"[^ \t-\r]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)}
        fails |= {"D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        out[row[0]] = row[2] or "", {name for name, failed in fails.items() if failed}
    return out


def run_every_order(rows, good, toxic):
    docs, out = failures(rows), {}
    for part in {source for source, _ in docs.values()}:
        own = {i: fails for i, (source, fails) in docs.items() if source == part}
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = dict(own)
            for step, name in enumerate(order, 1):
                here = {i for i, fails in left.items() if name in fails}
                redundant = sum(name in fails for i, fails in own.items() if i not in left)
                left = {i: fails for i, fails in left.items() if i not in here}
                shapley[name] += len(here)
                unique = sum(fails == {name} for fails in own.values())
                out[part, "".join(order), step] = [len(left), len(here), redundant, unique, len(here & good), len(here & toxic), name]
        for counts in out.values():
            counts[-1] = shapley.get(counts[-1], counts[-1])
    return {(*key, *counts) for key, counts in out.items()}


def test_every_order_of_every_part(spark, tmp_path):
    rows = [(i * 5 - 9, text, [None, "", "web", "news"][i % 4], i, "clash", "clash") for i, text in enumerate(TEXTS * 2)]
    labels = [(-9, 1, 0), (-4, 1, 1), (1, 0, 1), (6, None, 1), (6, None, 1), (None, 1, 1), (11, 1, None), (10**12, 1, 1)]
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = jobs.filter_interactions(spark, str(tmp_path)).collect()
    assert len(found) == 3 * 120 * 5
    assert set(map(tuple, found)) == run_every_order(rows, good, toxic)


def test_shared_and_missing_ids_and_an_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = [(1, LONG, "web"), (1, LONG, "web"), (1, "few", "web"), (None, LONG, "web"), (2, LONG, "web")]
    audit = filter_audit.audit_filters(spark.createDataFrame(rows, "doc_id long, text string, source string"), labels)
    alone = {r["filter_order"][0]: r["removed"] for r in audit.where("step = 1").collect()}
    assert alone == {"A": 1, "B": 0, "C": 0, "D": 0, "E": 1}
    assert filter_audit.audit_filters(spark.createDataFrame([], "doc_id long, text string, source string"), labels).count() == 0


def test_an_id_range_may_span_several_batches(monkeypatch):
    monkeypatch.setattr(filter_audit, "_RANGE_ROWS", 4)
    import pyarrow as pa

    batches = [pa.record_batch({"doc_id": ids}) for ids in ([1, 2, 2], [2, 2], [2, 3, 4, 4, 5], [6])]
    assert [p.column("doc_id").to_pylist() for p in filter_audit._id_ranges(iter(batches))] == [[1], [2, 2, 2, 2, 2, 3, 4, 4], [5, 6]]


@given(st.sets(st.integers(-50, 50)), st.sets(st.integers(-50, 50)))
def test_list_operations_match_sets(a, b):
    x, y = (np.array(sorted(s), np.int64) for s in (a, b))
    assert filter_audit.union(x, y).tolist() == sorted(a | b)
    assert filter_audit.without(x, y).tolist() == sorted(a - b)

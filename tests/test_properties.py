"""Property tests: CSV quoting round trips and strict casts agree with Python's parsing."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabsmith.functions.casting import DECIMAL_LITERAL, INTEGER_LITERAL, strict_bigint, strict_double
from tabsmith.sources.archives import csv_fields, csv_quoting_ok

field = st.text(alphabet=st.characters(blacklist_characters="\n\r", blacklist_categories=("Cs",)), max_size=12)


def _encode(values: list[str], quote_all: bool) -> str:
    out = []
    for v in values:
        if quote_all or "," in v or '"' in v:
            out.append('"' + v.replace('"', '""') + '"')
        else:
            out.append(v)
    return ",".join(out)


def _split(spark, lines: list[str]) -> list[tuple]:
    df = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    rows = df.select("i", csv_fields(F.col("line")), csv_quoting_ok(F.col("line"))).collect()
    return [(r[1], r[2]) for r in sorted(rows)]


csv_rows = st.lists(st.tuples(st.lists(field, min_size=1, max_size=8), st.booleans()), min_size=20, max_size=40)


@given(csv_rows)
@settings(max_examples=15, deadline=None)
def test_quoted_lines_round_trip(spark, rows):
    assert _split(spark, [_encode(*row) for row in rows]) == [(values, True) for values, _ in rows]


@given(csv_rows)
@settings(max_examples=10, deadline=None)
def test_unclosed_quote_is_malformed(spark, rows):
    lines = [_encode(values, True)[:-1] for values, _ in rows]  # without the last closing quote
    assert not any(ok for _, ok in _split(spark, lines))


numeric_text = st.one_of(
    st.from_regex(r"\A[ ]{0,2}[+-]?[0-9]{1,12}([.][0-9]{0,6})?[ ]{0,2}\Z"),
    st.from_regex(r"\A[ ]{0,2}[+-]?[.][0-9]{1,6}[ ]{0,2}\Z"),
    st.sampled_from(["", " ", "n/a", "F", "NaN", "inf", "1e5", "1d", "0x10", "--1", "1.2.3", "\t7"]),
)


def _py_double(s: str):
    t = s.strip(" ")
    return float(t) if re.fullmatch(DECIMAL_LITERAL.strip("^$"), t) else None


def _py_bigint(s: str):
    t = s.strip(" ")
    if re.fullmatch(INTEGER_LITERAL.strip("^$"), t):
        v = int(t)
        return v if -(2**63) <= v < 2**63 else None
    return None


@given(st.lists(numeric_text, min_size=1, max_size=40))
@settings(max_examples=25, deadline=None)
def test_strict_casts_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(strict_double("s").alias("d"), strict_bigint("s").alias("b")).collect()
    for v, r in zip(values, got):
        assert r["d"] == _py_double(v), v
        assert r["b"] == _py_bigint(v), v

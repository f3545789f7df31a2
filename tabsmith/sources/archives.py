"""Zipped CSV deliveries, opened on the executors.

Archives arrive as binary values (a landed-files table, or Spark's
``binaryFile`` source).  One Python step per archive does only what Spark
cannot: open the ZIP and return the lines of each ``*.csv`` member.
Splitting a line into fields, deciding whether it is good, typing its fields
and counting are ordinary Spark column expressions and aggregates.

An archive is one in-memory value, so the work scales with the number of
archives; lines are returned in bounded chunks, so a large archive never
builds one huge frame.

Line rules: UTF-8 with an optional byte-order mark, LF or CRLF ends; line 1
is the header; blank lines and repeats of the header are skipped; fields
split on commas, a double-quoted field may hold commas and doubled quotes.
Quoting is malformed when a quote does not close, or text follows a closing
quote before the next comma.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsmith.functions.casting import DECIMAL_LITERAL, INTEGER_LITERAL
from tabsmith.operators.prepare import spread

# One row per line of a CSV member ("data"), per CSV member ("member"), or per
# archive that does not open ("unreadable").
LINE_SCHEMA = (
    "source_path string, modification_time timestamp, member string, readable boolean, "
    "kind string, line_number int, line string"
)
# A quoted field with its quotes. Possessive repeats keep long lines free of backtracking.
QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_CHUNK = 20000

# The parser runs in Python workers: ship this module's functions by value so
# executors need only pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
_BOM = "\ufeff"


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line.

    Quoted fields are unquoted (doubled quotes become one); unquoted fields
    are kept exactly, white space included.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({QUOTED_FIELD}|[^,]*+)"), F.lit(1))
    return F.transform(
        raw,
        lambda f: F.when(f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
    )


def csv_quoting_ok(line: Column) -> Column:
    """Whether every field that opens with a quote closes it right before the next comma or the end."""
    return F.concat(F.lit(","), line).rlike(rf'\A(?:,(?:{QUOTED_FIELD}|(?!")[^,]*+))*+\z')


def _open_archive(content: bytes) -> tuple[zipfile.ZipFile, list[zipfile.ZipInfo]] | None:
    """The archive and its ``*.csv`` members, or None when it does not open.

    ``testzip`` decompresses every member once to check its CRC without
    keeping it, so a truncated or corrupt upload is rejected before any of
    its lines is emitted.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        if zf.testzip() is not None:
            return None
        members = [i for i in zf.infolist() if not i.is_dir() and i.filename.lower().endswith(".csv")]
        return zf, members
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, NotImplementedError, RuntimeError):
        return None


def _member_lines(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[str]:
    """Physical lines of one member, decompressed as a stream (split on LF only)."""
    with zf.open(info) as raw:
        for chunk in raw:
            yield chunk.decode("utf-8", errors="replace").removesuffix("\n").removesuffix("\r")


def _archive_rows(path: str, mtime, content: bytes) -> Iterator[tuple]:
    opened = _open_archive(content) if content is not None else None
    if opened is None:
        yield (path, mtime, None, False, "unreadable", None, None)
        return
    zf, members = opened
    for info in members:
        name = info.filename
        yield (path, mtime, name, True, "member", None, None)
        header = None
        for number, text in enumerate(_member_lines(zf, info), start=1):
            line = text.removeprefix(_BOM)
            if number == 1:
                header = line
                continue
            if not line.strip() or line == header:
                continue
            yield (path, mtime, name, True, "data", number, line)


def _explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["source_path", "modification_time", "member", "readable", "kind", "line_number", "line"]
    for pdf in batches:
        buf: list[tuple] = []
        for path, mtime, content in zip(pdf["source_path"], pdf["modification_time"], pdf["content"]):
            for row in _archive_rows(path, mtime, content):
                buf.append(row)
                if len(buf) >= _CHUNK:
                    yield pd.DataFrame.from_records(buf, columns=cols)
                    buf = []
        if buf:
            yield pd.DataFrame.from_records(buf, columns=cols)


def archive_lines(archives: DataFrame, path_col: str = "path", time_col: str = "modification_time") -> DataFrame:
    """Explode landed archives into one row per member line (see :data:`LINE_SCHEMA`)."""
    src = spread(archives, path_col).select(
        F.col(path_col).alias("source_path"), F.col(time_col).alias("modification_time"), F.col("content")
    )
    return src.mapInPandas(_explode, LINE_SCHEMA)


# --------------------------------------------------------------- classification
def _empty_or_na(c: Column) -> Column:
    return c.isNull() | (c == F.lit("")) | (c == F.lit("NA"))


def classify(lines: DataFrame, columns: list[str], integer_cols: list[str], decimal_cols: list[str]) -> DataFrame:
    """Add ``fields``, ``quote_ok``, ``good`` and ``reason`` to data lines.

    A line is good when its quoting is well formed, it has exactly
    ``len(columns)`` fields, and the integer and decimal columns hold literals
    of their kind (or are empty or NA).  The reason for a bad line is
    ``bad_quote``, else ``field_count``, else ``bad_number``.
    """
    # Made by a generator, so that later filters read the fields instead of splitting the line again.
    split = F.struct(csv_fields(F.col("line")).alias("fields"), csv_quoting_ok(F.col("line")).alias("quote_ok"))
    lines = lines.select("*", F.inline(F.array(split)))
    n = len(columns)
    pos = {c: i for i, c in enumerate(columns)}
    numbers_ok = F.lit(True)
    for c in integer_cols:
        f = F.col("fields")[pos[c]]
        numbers_ok = numbers_ok & (_empty_or_na(f) | f.rlike(INTEGER_LITERAL))
    for c in decimal_cols:
        f = F.col("fields")[pos[c]]
        numbers_ok = numbers_ok & (_empty_or_na(f) | f.rlike(DECIMAL_LITERAL))
    count_ok = F.coalesce(F.size("fields") == F.lit(n), F.lit(False))
    reason = (
        F.when(~F.col("quote_ok"), F.lit("bad_quote"))
        .when(~count_ok, F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    return lines.withColumn("reason", F.when(F.col("kind") == "data", reason)).withColumn(
        "good", (F.col("kind") == "data") & F.col("reason").isNull()
    )


def typed_fields(columns: list[str], types: dict[str, str]) -> list[Column]:
    """The fields of a good line as named columns; empty or NA is NULL; typed where asked."""
    out = []
    for i, c in enumerate(columns):
        f = F.col("fields")[i]
        v = F.when(~_empty_or_na(f), f)
        t = types.get(c)
        out.append((v.try_cast(t) if t else v).alias(c))
    return out


def manifest(classified: DataFrame) -> DataFrame:
    """Per archive and CSV member: readable, data_lines, good_rows, bad_rows.

    An archive that does not open has one row with member NULL and zero counts.
    """
    data = F.col("kind") == "data"
    return classified.groupBy(F.col("source_path").alias("path"), "member").agg(
        F.bool_and("readable").alias("readable"),
        F.count_if(data).cast("bigint").alias("data_lines"),
        F.count_if(data & F.col("good")).cast("bigint").alias("good_rows"),
        F.count_if(data & ~F.col("good")).cast("bigint").alias("bad_rows"),
    )


def read_zipped_csv(
    spark,
    path: str,
    columns: list[str],
    types: dict[str, str] | None = None,
    integer_cols: list[str] | None = None,
    decimal_cols: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(good rows, rejected lines) of the ``*.zip`` archives under ``path``.

    Archives are listed and read with the ``binaryFile`` source, so each one
    is opened by one executor task.  Good rows carry source_path, member and
    line_number before the named columns.
    """
    archives = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true").load(path)
    )
    lines = classify(
        archive_lines(archives, "path", "modificationTime"), columns, integer_cols or [], decimal_cols or []
    )
    key = ["source_path", "member", "line_number"]
    good = lines.filter(F.col("good")).select(*key, *typed_fields(columns, types or {}))
    bad = lines.filter((F.col("kind") == "data") & ~F.col("good")).select(*key, "reason", "line")
    return good, bad

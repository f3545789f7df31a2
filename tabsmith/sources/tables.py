"""Tables in and out: scans, CSV files, previews, namespaces, views and stored tables.

These are thin, named uses of Spark's own readers, writers and catalog, kept
here so that jobs and users call one vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.workspace import Workspace


def scan_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """A catalog table or view by name, or a Parquet folder/file by path."""
    if "/" in name_or_path or name_or_path.endswith(".parquet"):
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """CSV files with a header line.

    With a schema, values are parsed to it (unparsable values become NULL).
    Without one, types are inferred from the data and 32-bit integer columns
    are widened to bigint, so later files with larger values keep the type.
    Quoted fields may hold commas and doubled quotes.
    """
    reader = spark.read.option("header", "true").option("escape", '"').option("mode", "PERMISSIVE")
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", "true").csv(path)
    return df.select(
        *[
            F.col(f.name).cast("bigint").alias(f.name) if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType)) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def shape_preview(df: DataFrame, order_by: str, n: int = 5) -> tuple[int, int, DataFrame]:
    """(row count, column count, the ``n`` rows smallest by ``order_by``)."""
    return df.count(), len(df.columns), df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)


def create_schema(spark: SparkSession, name: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")


def create_view(ws: Workspace, query: str, name: str) -> DataFrame:
    """Define or replace a lasting view of a SQL query in the workspace's database."""
    return ws.create_view(query, name)


def create_table_as(ws: Workspace, df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` as table ``name``, replacing it; returns the stored table."""
    return ws.save_table(df, name)


def load_table(ws: Workspace, df: DataFrame, name: str) -> DataFrame:
    """Upload a frame as a named table, replacing any earlier contents."""
    return ws.save_table(df, name)


def column_types(df: DataFrame) -> DataFrame:
    """column_name, data_type (simple type name) and 1-based ordinal_position of each column.

    Only the schema is read; no data row is scanned.
    """
    rows = [(f.name, f.dataType.simpleString(), i) for i, f in enumerate(df.schema.fields, start=1)]
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string, ordinal_position int")

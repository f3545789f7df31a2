"""Credit-limit preparation jobs over the raw card-holder table.

The raw table keeps codes and payment statuses as text.  The working view
renames the label and adds six-month totals without touching values; the
typed table applies strict null-on-failure casts; the split table adds a
keyed 70/30 train flag.  All three are projections of one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsmith.functions.casting import to_type
from tabsmith.operators import profiling as prof
from tabsmith.operators.prepare import add_row_totals, latest_per_key, retype_columns, split_flag
from tabsmith.plans.sqlbits import split_flag as sql_split, to_bigint, to_double
from tabsmith.sources import tables
from tabsmith.sources.current_rows import CurrentRows
from tabsmith.workspace import Workspace

HOLDERS = "card_holders"
KEY, RAW_LABEL, LABEL = "holder_id", "limit_balance", "credit_limit"

PAY_STATUS = ["pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6"]
BILLS = [f"bill_amt_{i}" for i in range(1, 7)]
PAYMENTS = [f"pay_amt_{i}" for i in range(1, 7)]
CODES = ["sex", "education_level", "marital_status"]
DEFAULT_FLAG = "default_payment_next_month"
TOTALS = {"total_paid_6m": PAYMENTS, "total_billed_6m": BILLS}

# Target type of every text column of the raw table, in table order.
CREDIT_TYPES = {**{c: "bigint" for c in CODES}, **{c: "double" for c in PAY_STATUS}, DEFAULT_FLAG: "bigint"}

# The 25 model features of the typed table: everything but key, label and split flag.
CREDIT_FEATURES = [*CODES, "age", *PAY_STATUS, *BILLS, *PAYMENTS, DEFAULT_FLAG, "total_paid_6m", "total_billed_6m"]

VIEW_NAME = "credit_data"
PREPARED_TABLE = "credit_data_prepared"
SPLIT_TABLE = "credit_data_split"


def raw_holders(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workspace(spark, source_dir).read_source(HOLDERS)


def feature_view_frame(raw: DataFrame) -> DataFrame:
    """Label renamed, rows without a label dropped, six-month totals added; values untouched."""
    return add_row_totals(
        raw.filter(F.col(RAW_LABEL).isNotNull()).withColumnRenamed(RAW_LABEL, LABEL), TOTALS
    )


def typed_frame(raw: DataFrame) -> DataFrame:
    """Every text column cast null-on-failure; label renamed; totals of the typed parts."""
    return add_row_totals(retype_columns(raw, CREDIT_TYPES, {RAW_LABEL: LABEL}), TOTALS)


def split_frame(raw: DataFrame, fraction: float = 0.7, seed: str | int = 42) -> DataFrame:
    """The typed frame plus is_train from a keyed hash of holder_id."""
    return typed_frame(raw).withColumn("is_train", split_flag(KEY, fraction, seed))


# ------------------------------------------------------------------- jobs
def feature_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Define (or replace) the working view ``credit_data`` in the source's database and return it.

    The view outlives the session, stores no rows and reads the raw table anew each time.
    """
    ws = Workspace(spark, source_dir)
    return ws.create_view(feature_view_sql(f"parquet.`{ws.source_path(HOLDERS)}`"), VIEW_NAME)


TOTALS_SQL = (
    "(pay_amt_1 + pay_amt_2 + pay_amt_3 + pay_amt_4 + pay_amt_5 + pay_amt_6) AS total_paid_6m, "
    "(bill_amt_1 + bill_amt_2 + bill_amt_3 + bill_amt_4 + bill_amt_5 + bill_amt_6) AS total_billed_6m"
)
_RAW_MIDDLE = ", ".join(["sex", "education_level", "marital_status", "age", *PAY_STATUS, *BILLS, *PAYMENTS, DEFAULT_FLAG])


def feature_view_sql(holders: str) -> str:
    """The working view over the relation ``holders``, as SQL."""
    return f"SELECT holder_id, limit_balance AS credit_limit, {_RAW_MIDDLE}, {TOTALS_SQL} FROM {holders} WHERE limit_balance IS NOT NULL"


FEATURE_VIEW_SQL = feature_view_sql(HOLDERS)


def null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and NULL label, age and sex counts of the working view."""
    view = feature_view_frame(raw_holders(spark, source_dir))
    return prof.null_profile(view, {LABEL: "null_limit", "age": "null_age", "sex": "null_sex"})


NULL_AUDIT_SQL = f"""
SELECT count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE credit_limit IS NULL)::BIGINT AS null_limit,
       count(*) FILTER (WHERE age IS NULL)::BIGINT AS null_age,
       count(*) FILTER (WHERE sex IS NULL)::BIGINT AS null_sex
FROM ({FEATURE_VIEW_SQL})"""


def holders_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every raw column, in one pass."""
    return prof.null_profile(raw_holders(spark, source_dir))


def _null_profile_sql(table: str, cols: list[str]) -> str:
    parts = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_{c}" for c in cols)
    return f"SELECT count(*)::BIGINT AS total_rows, {parts} FROM {table}"


HOLDER_COLUMNS = [KEY, RAW_LABEL, *CODES, "age", *PAY_STATUS, *BILLS, *PAYMENTS, DEFAULT_FLAG]
HOLDERS_NULL_PROFILE_SQL = _null_profile_sql(HOLDERS, HOLDER_COLUMNS)


def column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the working view with their simple type names, in column order.

    Reads only the schema: the plan is analysed, no data row is scanned.
    """
    return tables.column_types(feature_view_frame(raw_holders(spark, source_dir)))


COLUMN_TYPES_SQL = f"""
SELECT column_name,
       CASE upper(column_type) WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
            WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS data_type,
       CAST(row_number() OVER () AS INTEGER) AS ordinal_position
FROM (DESCRIBE {FEATURE_VIEW_SQL})"""


def prepare_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace table ``credit_data_prepared`` with the typed copy; no row lost."""
    ws = Workspace(spark, source_dir)
    return ws.save_table(typed_frame(ws.read_source(HOLDERS)), PREPARED_TABLE)


TYPED_SQL = ", ".join(
    [f"{to_bigint(c)} AS {c}" for c in CODES]
    + ["age"]
    + [f"{to_double(c)} AS {c}" for c in PAY_STATUS]
    + BILLS
    + PAYMENTS
    + [f"{to_bigint(DEFAULT_FLAG)} AS {DEFAULT_FLAG}"]
)
PREPARE_TABLE_SQL = f"""
SELECT holder_id, credit_limit, {", ".join(["sex", "education_level", "marital_status", "age", *PAY_STATUS, *BILLS, *PAYMENTS, DEFAULT_FLAG])}, {TOTALS_SQL}
FROM (SELECT holder_id, limit_balance AS credit_limit, {TYPED_SQL} FROM card_holders)"""


def split_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace table ``credit_data_split``: the typed copy plus a keyed 70/30 is_train."""
    ws = Workspace(spark, source_dir)
    return ws.save_table(split_frame(ws.read_source(HOLDERS)), SPLIT_TABLE)


SPLIT_TABLE_SQL = f"SELECT *, {sql_split('holder_id')} AS is_train FROM ({PREPARE_TABLE_SQL})"


def workspace_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the working view and both tables in one database, and report them as a new session finds them."""
    ws = Workspace(spark, source_dir)
    feature_view(spark, source_dir)
    prepare_table(spark, source_dir)
    split_table(spark, source_dir)
    later = spark.newSession()
    rows = []
    for name in (VIEW_NAME, PREPARED_TABLE, SPLIT_TABLE):
        kind = "view" if later.catalog.getTable(ws.table_name(name)).tableType == "VIEW" else "table"
        found = later.table(ws.table_name(name))
        rows.append((name, kind, found.count(), len(found.columns)))
    return spark.createDataFrame(rows, "object_name string, object_type string, n_rows bigint, n_columns int")


WORKSPACE_PUBLISH_SQL = f"""
SELECT '{VIEW_NAME}' AS object_name, 'view' AS object_type, count(*)::BIGINT AS n_rows, 27::INTEGER AS n_columns FROM ({FEATURE_VIEW_SQL})
UNION ALL SELECT '{PREPARED_TABLE}', 'table', count(*)::BIGINT, 27 FROM card_holders
UNION ALL SELECT '{SPLIT_TABLE}', 'table', count(*)::BIGINT, 28 FROM card_holders"""


def cast_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cast text column: raw NULLs and values lost to failed casts, in table order."""
    raw = raw_holders(spark, source_dir)
    cols = list(CREDIT_TYPES)
    both = raw.select(
        *[F.col(c).alias(f"r_{c}") for c in cols],
        *[to_type(F.col(c), t).alias(f"t_{c}") for c, t in CREDIT_TYPES.items()],
    )
    counts = both.agg(
        *[F.count_if(F.col(f"r_{c}").isNull()).cast("bigint").alias(f"n_{c}") for c in cols],
        *[F.count_if(F.col(f"r_{c}").isNotNull() & F.col(f"t_{c}").isNull()).cast("bigint").alias(f"f_{c}") for c in cols],
    )
    per_column = F.array(
        *[
            F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("raw_nulls"), F.col(f"f_{c}").alias("failed_casts"))
            for i, c in enumerate(cols)
        ]
    )
    return (
        counts.select(F.explode(per_column).alias("x"))
        .select("x.pos", "x.column_name", "x.raw_nulls", "x.failed_casts")
        .orderBy("pos")
        .drop("pos")
    )


CAST_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS raw_nulls,
       count(*) FILTER (WHERE {c} IS NOT NULL AND ({to_bigint(c) if t == "bigint" else to_double(c)}) IS NULL)::BIGINT AS failed_casts
FROM card_holders"""
    for c, t in CREDIT_TYPES.items()
)


def holders_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop exact repeated rows (NULL equals NULL), keep conflicting versions; store the result."""
    ws = Workspace(spark, source_dir)
    return ws.save_table(ws.read_source(HOLDERS).dropDuplicates(), "card_holders_distinct")


HOLDERS_DISTINCT_SQL = "SELECT DISTINCT * FROM card_holders"


def holders_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holders delivered more than once: row count and number of distinct versions.

    Two hash aggregates, each combining map-side: first per (holder, full row),
    then per holder.  A holder with a third of all rows stays cheap because
    identical copies collapse before the shuffle.
    """
    raw = raw_holders(spark, source_dir)
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(KEY)
        .agg(F.sum("_copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("rows") > 1)
    )


HOLDERS_CONFLICTS_SQL = f"""
SELECT holder_id, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM (SELECT {", ".join(HOLDER_COLUMNS)}, count(*) AS copies FROM card_holders GROUP BY ALL)
GROUP BY holder_id HAVING sum(copies) > 1"""


DELIVERIES, CURRENT_HOLDERS = "card_holder_deliveries", "card_holders_current"


def merge_deliveries(ws: Workspace, records: DataFrame) -> DataFrame:
    """Merge delivered records into the stored table ``card_holders_current``, and return it.

    The latest delivery wins, ties go to the greater record id, and the record
    is kept whole: a NULL is never filled from an earlier one. Batches may come in
    any order, several at a time or again.
    """
    first = [KEY, "record_id", "delivered_at"]
    records = records.select(*first, *[c for c in records.columns if c not in first])
    return CurrentRows(ws, CURRENT_HOLDERS, KEY, ["delivered_at", "record_id"]).merge(records)


def holders_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current record per holder from all deliveries, upserted into ``card_holders_current``."""
    ws = Workspace(spark, source_dir)
    return merge_deliveries(ws, ws.read_source(DELIVERIES))


HOLDERS_CURRENT_SQL = f"""
SELECT holder_id, record_id, delivered_at, {", ".join(c for c in HOLDER_COLUMNS if c != KEY)}
FROM (SELECT DISTINCT * FROM card_holder_deliveries)
QUALIFY row_number() OVER (PARTITION BY holder_id ORDER BY delivered_at DESC, record_id DESC) = 1"""


def delivery_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all deliveries into ``card_holders_current`` and account for what each batch changed.

    A batch is all records of one delivery time. Of its holders, new ones have no
    record in an earlier batch; the rest count as changed if their record now in
    force differs from the one before in any column but its id and time.
    """
    ws = Workspace(spark, source_dir)
    records = ws.read_source(DELIVERIES)
    merge_deliveries(ws, records)
    batch, counted = "delivered_at", F.count(F.lit(1))
    # A holder's latest record of a batch is in force until the holder's next batch.
    # As one text a record's columns stay out of the plan, which would take minutes to optimise with all of them.
    states = records.select(KEY, batch, "record_id", F.to_json(F.struct(*[c for c in HOLDER_COLUMNS if c != KEY])).alias("state"))
    in_force = latest_per_key(states, [KEY, batch], ["record_id"])
    earlier = F.lag("state").over(Window.partitionBy(KEY).orderBy(batch))
    holders = in_force.select(batch, earlier.isNull().alias("new"), (earlier != F.col("state")).alias("differs")).groupBy(batch).agg(
        counted.alias("holders"), F.count_if("new").alias("new_holders"), F.count_if(F.col("differs") & ~F.col("new")).alias("changed_holders")
    )
    sizes = records.groupBy(batch).agg(counted.alias("rows"), F.count_distinct("record_id").alias("records"))
    return sizes.join(holders, batch).select(
        batch, "rows", "records", "holders", "new_holders", "changed_holders",
        (F.col("holders") - F.col("new_holders") - F.col("changed_holders")).alias("unchanged_holders"),
        F.sum("new_holders").over(Window.orderBy(batch)).alias("total_holders"),
    ).orderBy(batch)


DELIVERY_LEDGER_SQL = f"""
WITH records AS (SELECT DISTINCT * FROM card_holder_deliveries),
     in_force AS (SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY holder_id, delivered_at ORDER BY record_id DESC) = 1),
     compared AS (SELECT delivered_at, row_number() OVER w = 1 AS is_new,
                         {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in HOLDER_COLUMNS if c != KEY)} AS differs
                  FROM in_force WINDOW w AS (PARTITION BY holder_id ORDER BY delivered_at)),
     holders AS (SELECT delivered_at, count(*) AS n, count(*) FILTER (WHERE is_new) AS new, count(*) FILTER (WHERE differs AND NOT is_new) AS changed
                 FROM compared GROUP BY delivered_at),
     sizes AS (SELECT delivered_at, count(*) AS rows, count(DISTINCT record_id) AS records FROM card_holder_deliveries GROUP BY delivered_at)
SELECT delivered_at, rows, records, n AS holders, new AS new_holders, changed AS changed_holders, n - new - changed AS unchanged_holders,
       sum(new) OVER (ORDER BY delivered_at)::BIGINT AS total_holders
FROM sizes JOIN holders USING (delivered_at) ORDER BY delivered_at"""

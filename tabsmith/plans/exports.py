"""Monthly subscriber exports delivered as ZIP archives.

``churn_archives`` holds landed files (path, modification_time, length,
content).  Loading unzips and parses them on the executors, keeps good lines
as typed subscriber rows, and sets malformed lines aside with a reason.
Merging keeps one current row per subscriber, the latest export winning.
"""

from __future__ import annotations

import logging

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.functions.numeric import round_half_away, safe_ratio
from tabsmith.operators.explain import contribution_columns
from tabsmith.operators.features import encoded
from tabsmith.operators.models import PROBABILITY
from tabsmith.operators.prepare import binary_label, latest_per_key
from tabsmith.plans.churn_model import classifier, score_subscribers
from tabsmith.plans.churn_profile import SUBSCRIBER_COLUMNS, with_model_columns
from tabsmith.sources.archives import archive_lines, classify, manifest, typed_fields
from tabsmith.sources.current_rows import CurrentRows
from tabsmith.workspace import Workspace

log = logging.getLogger(__name__)

ARCHIVES = "churn_archives"
INTEGER_FIELDS = ["SeniorCitizen", "tenure"]
DECIMAL_FIELDS = ["MonthlyCharges"]
FIELD_TYPES = {"SeniorCitizen": "bigint", "tenure": "bigint", "MonthlyCharges": "double"}
LINE_KEY = ["source_path", "member", "line_number"]
LOADED_TABLE, QUARANTINE_TABLE, CURRENT_TABLE = "telco_churn", "telco_churn_quarantine", "subscribers_current"
UNREADABLE_TABLE = "telco_churn_unreadable"
# Ordering keys kept in the current-subscriber table so later merges can compare.
MERGE_ORDER = ["export_month", "modification_time", "source_path", "member", "line_number"]


def classified_lines(archives: DataFrame) -> DataFrame:
    """Every line of every archive, with good/reason decided."""
    return classify(archive_lines(archives), SUBSCRIBER_COLUMNS, INTEGER_FIELDS, DECIMAL_FIELDS)


def good_rows(classified: DataFrame, with_time: bool = False) -> DataFrame:
    """Typed subscriber rows of the good lines, keyed by source_path, member, line_number."""
    extra = [F.col("modification_time")] if with_time else []
    return classified.filter(F.col("good")).select(
        *LINE_KEY, *extra, *typed_fields(SUBSCRIBER_COLUMNS, FIELD_TYPES)
    )


def bad_rows(classified: DataFrame) -> DataFrame:
    """Malformed data lines: source_path, member, line_number, reason, line."""
    return classified.filter((F.col("kind") == "data") & ~F.col("good")).select(*LINE_KEY, "reason", "line")


def export_month(path_col: str = "source_path") -> F.Column:
    """The YYYY-MM directory of a landing path."""
    return F.regexp_extract(F.col(path_col), r"(^|/)([0-9]{4}-[0-9]{2})/", 2)


def _archives(ws: Workspace) -> DataFrame:
    return ws.read_source(ARCHIVES)


def set_rejects_aside(ws: Workspace, lines: DataFrame) -> tuple[int, int, int]:
    """Store malformed lines and unreadable archives in their tables; count good lines, bad lines and such archives."""
    ws.save_table(bad_rows(lines), QUARANTINE_TABLE)
    ws.save_table(lines.filter(F.col("kind") == "unreadable").select("source_path", "modification_time"), UNREADABLE_TABLE)
    good, bad, unreadable = lines.agg(
        F.count_if("good"), F.count_if(F.col("reason").isNotNull()), F.count_if(F.col("kind") == "unreadable")
    ).first()
    if unreadable:
        log.warning("%d archives do not open; they are listed in table %s", unreadable, UNREADABLE_TABLE)
    return good, bad, unreadable


# -------------------------------------------------------------------- jobs
def archive_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unzip and parse the exports; replace ``telco_churn`` with good rows, quarantine the rest.

    Archives are parsed once (checkpointed); both tables and the report come
    from that one pass.  Archives that do not open go to a table of their own.
    """
    ws = Workspace(spark, source_dir)
    lines = ws.checkpoint(classified_lines(_archives(ws)))
    good, bad, _ = set_rejects_aside(ws, lines)
    loaded = ws.save_table(good_rows(lines), LOADED_TABLE)
    log.info("loaded %d rows x %d columns into %s; %d lines quarantined", good, len(loaded.columns), LOADED_TABLE, bad)
    return loaded


def archive_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every malformed data line of the exports with the reason it was rejected."""
    ws = Workspace(spark, source_dir)
    return bad_rows(classified_lines(_archives(ws)))


def archive_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per archive and CSV member: readable, data lines, good and bad rows."""
    ws = Workspace(spark, source_dir)
    return manifest(classified_lines(_archives(ws)))


def rate_by_export_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate per export month over all good export rows (repeats counted)."""
    ws = Workspace(spark, source_dir)
    rows = good_rows(classified_lines(_archives(ws))).withColumn("export_month", export_month())
    return (
        rows.groupBy("export_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("customerID").alias("subscribers"),
            F.sum(binary_label("Churn", "Yes")).cast("bigint").alias("churned"),
        )
        .withColumn("churn_rate_pct", round_half_away(safe_ratio(F.lit(100.0) * F.col("churned"), F.col("rows")), 2))
        .orderBy("export_month")
    )


def current_candidates(classified: DataFrame) -> DataFrame:
    """Good rows with a customerID, their export month and ordering keys."""
    rows = good_rows(classified, with_time=True).filter(F.col("customerID").isNotNull())
    return rows.withColumn("export_month", export_month())


def merge_current(candidates: DataFrame) -> DataFrame:
    """One row per customerID: greatest export month, archive time, path, member, line."""
    cols = ["customerID", *MERGE_ORDER, *[c for c in SUBSCRIBER_COLUMNS if c != "customerID"]]
    return latest_per_key(candidates.select(*cols), "customerID", MERGE_ORDER)


CURRENT_COLUMNS = ["customerID", "export_month", *[c for c in SUBSCRIBER_COLUMNS if c != "customerID"]]


def current_subscribers(ws: Workspace) -> CurrentRows:
    """The stored table ``subscribers_current``; it keeps the ordering columns, so later merges can compare."""
    return CurrentRows(ws, CURRENT_TABLE, "customerID", MERGE_ORDER)


def merge_into_current(ws: Workspace, archives: DataFrame) -> DataFrame:
    """Upsert the latest export row of each subscriber in ``archives`` into ``subscribers_current``.

    Only rows that are later than the stored ones (by export month, then archive
    time, path, member and line) are written, so merging the same archives again
    changes nothing, and merges at the same time lose nothing.
    """
    rows = current_candidates(classified_lines(archives))
    return current_subscribers(ws).merge(rows.select("customerID", *MERGE_ORDER, *[c for c in SUBSCRIBER_COLUMNS if c != "customerID"]))


def export_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per subscriber from all delivered exports, upserted into ``subscribers_current``."""
    ws = Workspace(spark, source_dir)
    return merge_into_current(ws, _archives(ws)).select(*CURRENT_COLUMNS)


def score_current_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the merged current subscribers with the stored churn model; store the scores."""
    ws = Workspace(spark, source_dir)
    model, card = classifier(ws)
    current = merge_current(current_candidates(classified_lines(_archives(ws))))
    return ws.save_table(score_subscribers(model, card, current), "subscribers_current_scores")


def retention_list(spark: SparkSession, source_dir: str, reasons: int = 3) -> DataFrame:
    """Every current subscriber who has not left: chance of leaving, expected loss and main reasons; stores the campaign table.

    The model weighs both classes alike, which makes leaving look likelier than it
    is; the class counts of its training rows turn its probability back into a
    chance. Reasons are the features that raise the log-odds most, the largest first.
    """
    ws = Workspace(spark, source_dir)
    model, card = classifier(ws)
    current = merge_current(current_candidates(classified_lines(_archives(ws))))
    staying = with_model_columns(current.where("NOT Churn <=> 'Yes'"))
    shown = ["customerID", "export_month", "Contract", "MonthlyCharges"]
    scored = encoded(staying, model, card.spec, [*shown, PROBABILITY])
    p, left, stayed = vector_to_array(F.col(PROBABILITY))[1], card.extra["counts"].get("1", 0), card.extra["counts"].get("0", 0)
    chance = p * left / (p * left + (1 - p) * stayed)
    # The sign puts large contributions first and equal ones in order of their names.
    raising = F.array(*[F.struct((-worth).alias("worth"), F.lit(name).alias("feature")) for name, worth in contribution_columns(card).items()])
    main = F.slice(F.filter(F.array_sort(raising), lambda r: r["worth"] < 0), 1, reasons)
    rows = scored.select(*shown, chance.alias("churn_chance"), (chance * F.col("MonthlyCharges")).alias("expected_loss"), main["feature"].alias("reasons"))
    return ws.save_table(rows, "churn_retention_list")

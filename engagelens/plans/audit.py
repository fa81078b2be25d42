"""Raw audit: checks on the uncleaned raw tables, before any staging.

Blank means NULL, empty or only U+0020 spaces.  Keys are compared exactly
as stored, untrimmed and case sensitive, so a padded key is a different
key here although staging would trim it.  Each table is scanned once per
kind of check: all of a table's counts come from one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.functions import in_period, is_blank
from engagelens.operators import union_all
from engagelens.schemas import PERIOD_END, PERIOD_START, RAW_TABLES, SENTIMENT_LABELS

CRITICAL = "critical"
WARNING = "warning"

BLANK_KEY_CHECKS = (
    ("instagram_media", "id"),
    ("instagram_media_insights", "id"),
    ("instagram_comments", "comment_id"),
    ("instagram_comments", "post_id"),
    ("tiktok_posts", "item_id"),
    ("tiktok_comments", "comment_id"),
    ("tiktok_comments", "post_id"),
)
DUPLICATE_KEY_CHECKS = (
    ("instagram_media", "id"),
    ("instagram_media_insights", "id"),
    ("instagram_comments", "comment_id"),
    ("tiktok_posts", "item_id"),
    ("tiktok_comments", "comment_id"),
)
SENTIMENT_CHECKS = ("instagram_comments", "tiktok_comments")
ORPHAN_CHECKS = (
    ("instagram_media_insights", "id", "instagram_media", "id"),
    ("instagram_comments", "post_id", "instagram_media", "id"),
    ("tiktok_comments", "post_id", "tiktok_posts", "item_id"),
)
DATE_CHECKS = (
    ("instagram_media", "timestamp", "text"),
    ("instagram_comments", "comment_timestamp", "text"),
    ("tiktok_posts", "create_time", "epoch"),
    ("tiktok_comments", "comment_timestamp", "text"),
)

# Date shapes: text starts 'YYYY-MM-DD ' (ASCII digits); epoch is digits with an optional fraction.
TEXT_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} "
EPOCH_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"




def table_exists(spark: SparkSession, raw_dir: str, name: str) -> bool:
    """Whether the raw table can be read (an empty table still exists)."""
    from engagelens.sources.raw import current_paths, path_exists, raw_path

    path = raw_path(raw_dir, name)
    if not path_exists(spark, path):
        return False
    try:
        spark.read.parquet(*current_paths(spark, path)).schema
    except Exception:
        return False
    return True


def audit_table_exists(spark: SparkSession, raw_dir: str) -> DataFrame:
    rows = [(n, table_exists(spark, raw_dir, n)) for n in RAW_TABLES]
    df = spark.createDataFrame(rows, "table_name string, table_exists boolean")
    return df.select(
        "table_name", "table_exists", F.lit(CRITICAL).alias("severity"),
        F.when(F.col("table_exists"), 0).otherwise(1).cast("long").alias("failures"))


def audit_blank_keys(raw: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table in dict.fromkeys(t for t, _ in BLANK_KEY_CHECKS):
        if table not in raw:
            continue
        columns = [c for t, c in BLANK_KEY_CHECKS if t == table]
        counts = raw[table].agg(*[F.count_if(is_blank(c)).alias(c) for c in columns])
        parts.append(counts.unpivot([], columns, "column_name", "blank_rows").select(
            F.lit(table).alias("table_name"), "column_name",
            F.col("blank_rows").cast("long"), F.lit(CRITICAL).alias("severity")))
    return union_all(parts)


def audit_duplicate_keys(raw: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table, column in DUPLICATE_KEY_CHECKS:
        if table not in raw:
            continue
        c = F.col(column)
        repeated = (raw[table].where(~is_blank(c)).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") >= 2))
        parts.append(repeated.agg(F.count(F.lit(1)).alias("duplicate_keys")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            "duplicate_keys", F.lit(WARNING).alias("severity")))
    return union_all(parts)


def invalid_sentiment(c: Column) -> Column:
    return is_blank(c) | ~F.lower(F.trim(c)).isin(*SENTIMENT_LABELS)


def audit_invalid_sentiment(raw: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table in SENTIMENT_CHECKS:
        if table not in raw:
            continue
        parts.append(raw[table].agg(
            F.count_if(invalid_sentiment(F.col("predicted_sentiment"))).alias("invalid_rows")
        ).select(F.lit(table).alias("table_name"), "invalid_rows", F.lit(CRITICAL).alias("severity")))
    return union_all(parts)


def audit_orphans(raw: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for child, child_col, parent, parent_col in ORPHAN_CHECKS:
        if child not in raw or parent not in raw:
            continue
        keys = raw[parent].select(F.col(parent_col).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
        candidates = raw[child].where(~is_blank(child_col)).groupBy(F.col(child_col).alias("__pk")).count()
        missing = candidates.join(keys, "__pk", "left_anti")
        parts.append(missing.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("orphan_rows")).select(
            F.lit(child).alias("child_table"), F.lit(child_col).alias("child_column"),
            F.lit(parent).alias("parent_table"), F.lit(parent_col).alias("parent_column"),
            "orphan_rows", F.lit(WARNING).alias("severity")))
    return union_all(parts)


# Seconds of the years 1 to 9999, which timestamps can hold.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def instant_if_valid(c: Column, kind: str) -> Column:
    """The instant a well-shaped raw date names, else NULL (never raises)."""
    if kind == "epoch":
        seconds = c.try_cast("decimal(38,6)")
        return F.when(c.rlike(EPOCH_PATTERN) & seconds.between(*EPOCH_RANGE), F.timestamp_seconds(seconds))
    return F.when(c.rlike(TEXT_DATE_PREFIX),
                  F.replace(c, F.lit(" UTC"), F.lit("+00")).try_cast("timestamp"))


def date_is_valid(c: Column, kind: str) -> Column:
    """Whether a raw date has the shape it should have; an epoch may name any second."""
    return F.coalesce(c.rlike(EPOCH_PATTERN), F.lit(False)) if kind == "epoch" else instant_if_valid(c, kind).isNotNull()


def _date_counts(raw: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table, column, kind in DATE_CHECKS:
        if table not in raw:
            continue
        c = F.col(column)
        instant = instant_if_valid(c, kind)
        present, valid = ~is_blank(c), date_is_valid(c, kind)
        counts = raw[table].agg(
            F.count_if(present & ~valid).alias("invalid_rows"),
            F.count_if(present & valid & ~F.coalesce(in_period(instant, PERIOD_START, PERIOD_END), F.lit(False)))
            .alias("outside_rows"),
        )
        parts.append(counts.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(kind).alias("kind"), "invalid_rows", "outside_rows"))
    return union_all(parts)


def audit_date_format(raw: dict[str, DataFrame]) -> DataFrame:
    return _date_counts(raw).select("table_name", "column_name", "kind", "invalid_rows",
                                    F.lit(WARNING).alias("severity"))


def audit_date_period(raw: dict[str, DataFrame]) -> DataFrame:
    return _date_counts(raw).select("table_name", "column_name", "kind", "outside_rows",
                                    F.lit(WARNING).alias("severity"))


def audit_row_count(spark: SparkSession, csv_counts: dict[str, int],
                    raw: dict[str, DataFrame]) -> DataFrame:
    """Compare records in each export file with rows of its raw table."""
    rows = []
    for name in RAW_TABLES:
        if name in raw and name in csv_counts:
            rows.append((name, int(csv_counts[name]), int(raw[name].count())))
    df = spark.createDataFrame(rows, "table_name string, csv_rows long, table_rows long")
    return df.select("table_name", "csv_rows", "table_rows", F.lit(CRITICAL).alias("severity"),
                     F.abs(F.col("csv_rows") - F.col("table_rows")).alias("failures"))


def audit_raw_report(spark: SparkSession, raw_dir: str, csv_counts: dict[str, int]) -> DataFrame:
    """All 35 checks as (check, table_name, column_name, severity, failures).

    A missing raw table fails ``table_exists`` and skips its other checks.
    """
    from engagelens.sources.raw import read_raw

    present = {n: read_raw(spark, raw_dir, n) for n in RAW_TABLES if table_exists(spark, raw_dir, n)}
    none = F.lit(None).cast("string")
    exists = audit_table_exists(spark, raw_dir).select(
        F.lit("table_exists").alias("check"), "table_name", none.alias("column_name"), "severity", "failures")
    parts = [exists]
    if present:
        parts += [
            audit_row_count(spark, csv_counts, present).select(
                F.lit("row_count").alias("check"), "table_name", none.alias("column_name"),
                "severity", "failures"),
            audit_blank_keys(present).select(
                F.lit("blank_keys").alias("check"), "table_name", "column_name", "severity",
                F.col("blank_rows").alias("failures")),
            audit_duplicate_keys(present).select(
                F.lit("duplicate_keys").alias("check"), "table_name", "column_name", "severity",
                F.col("duplicate_keys").alias("failures")),
        ]
        if any(t in present for t in SENTIMENT_CHECKS):
            parts.append(audit_invalid_sentiment(present).select(
                F.lit("invalid_sentiment").alias("check"), "table_name",
                F.lit("predicted_sentiment").alias("column_name"), "severity",
                F.col("invalid_rows").alias("failures")))
        if any(c in present and p in present for c, _, p, _ in ORPHAN_CHECKS):
            parts.append(audit_orphans(present).select(
                F.lit("orphans").alias("check"), F.col("child_table").alias("table_name"),
                F.col("child_column").alias("column_name"), "severity",
                F.col("orphan_rows").alias("failures")))
        if any(t in present for t, _, _ in DATE_CHECKS):
            dates = _date_counts(present)
            parts.append(dates.select(F.lit("date_format").alias("check"), "table_name", "column_name",
                                      F.lit(WARNING).alias("severity"), F.col("invalid_rows").alias("failures")))
            parts.append(dates.select(F.lit("date_period").alias("check"), "table_name", "column_name",
                                      F.lit(WARNING).alias("severity"), F.col("outside_rows").alias("failures")))
    return union_all(parts)


class CriticalAuditFinding(RuntimeError):
    """Raised when a critical raw-audit check has failures."""


def audit_verdict(results: list) -> str:
    """'pass' when no critical check failed (warnings alone pass); else raise."""
    critical = [r for r in results if r["severity"] == CRITICAL and r["failures"] > 0]
    if critical:
        names = ", ".join(f"{r['check']}:{r['table_name']}.{r['column_name']}={r['failures']}" for r in critical)
        raise CriticalAuditFinding(f"critical raw-audit findings: {names}")
    return "pass"


def _raw(spark, raw_dir: str) -> dict[str, DataFrame]:
    from engagelens.session import configure
    from engagelens.sources.raw import read_raw

    configure(spark)
    return {n: read_raw(spark, raw_dir, n) for n in RAW_TABLES if table_exists(spark, raw_dir, n)}


def audit_table_exists_job(spark, raw_dir: str) -> DataFrame:
    from engagelens.session import configure

    configure(spark)
    return audit_table_exists(spark, raw_dir)


def audit_blank_keys_job(spark, raw_dir: str) -> DataFrame:
    return audit_blank_keys(_raw(spark, raw_dir))


def audit_duplicate_keys_job(spark, raw_dir: str) -> DataFrame:
    return audit_duplicate_keys(_raw(spark, raw_dir))


def audit_invalid_sentiment_job(spark, raw_dir: str) -> DataFrame:
    return audit_invalid_sentiment(_raw(spark, raw_dir))


def audit_orphans_job(spark, raw_dir: str) -> DataFrame:
    return audit_orphans(_raw(spark, raw_dir))


def audit_date_format_job(spark, raw_dir: str) -> DataFrame:
    return audit_date_format(_raw(spark, raw_dir))


def audit_date_period_job(spark, raw_dir: str) -> DataFrame:
    return audit_date_period(_raw(spark, raw_dir))

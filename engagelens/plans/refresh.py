"""The refresh jobs: ingest exports, build models, test them, report.

``full_refresh`` runs load, build, test and the five reports in order; a
failed step blocks every later step.  Marts are written before the tests
run and stay when tests fail.  Every write replaces a whole table, so a
refresh that stopped midway is repaired by simply running it again: no
rows of the stopped attempt survive and nothing is appended twice.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from time import sleep

from pyspark.sql import DataFrame, SparkSession

from engagelens.plans import quality
from engagelens.plans.models import MART_MODELS, MODEL_LAYERS, Models
from engagelens.plans.reports import REPORTS, run_report
from engagelens.schemas import RAW_TABLES
from engagelens.sources.contract import SourceContractError, assert_sources, check_sources
from engagelens.sources.csv import csv_path, read_csv_text
from engagelens.sources.load import add_lineage, latest_load_id, new_load_id, reconcile, replace_table
from engagelens.sources.raw import read_all_raw
from engagelens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

COMMENT_MART = "mart_comment_sentiment"
SENTIMENT_MART = "mart_content_with_sentiment"
Progress = Callable[[str, str], None]


def _notify(progress: Progress | None, layer: str, name: str) -> None:
    if progress is not None:
        progress(layer, name)


def ingest_raw_exports(spark: SparkSession, csv_dir: str, warehouse: Warehouse,
                       multiline: bool = True, progress: Progress | None = None) -> DataFrame:
    """Check all five exports, then load each as an all-text raw table.

    Returns (table_name, row_count) in source order.  All contracts are
    checked before the first write; each table is replaced and recounted.
    """
    assert_sources(check_sources(spark, csv_dir, count_rows=False))
    previous = [latest_load_id(spark, warehouse, n) for n in RAW_TABLES]
    load_id = new_load_id(max((p for p in previous if p), default=None))
    loaded = []
    for name in RAW_TABLES:
        text = read_csv_text(spark, csv_path(csv_dir, name), multiline=multiline)
        written = replace_table(warehouse, add_lineage(text, load_id), "raw", name)
        reconcile(warehouse, "raw", name, written)
        loaded.append((name, written))
        _notify(progress, "raw", name)
    return spark.createDataFrame(loaded, "table_name string, row_count long")


def load_reconcile_rows(spark: SparkSession, csv_dir: str, warehouse: Warehouse) -> DataFrame:
    """(table_name, expected_rows, stored_rows, ok): file records against stored rows."""
    rows = []
    for name in RAW_TABLES:
        expected = read_csv_text(spark, csv_path(csv_dir, name)).count()
        stored = warehouse.read_table("raw", name).count()
        rows.append((name, expected, stored, expected == stored))
    return spark.createDataFrame(
        rows, "table_name string, expected_rows long, stored_rows long, ok boolean")


def store_marts(models: Models, warehouse: Warehouse, progress: Progress | None = None,
                only: list[str] | None = None) -> dict[str, DataFrame]:
    """Write the three marts (replacing earlier versions); return the stored copies.

    Content is sorted by publish time within each output file so that row
    group statistics let the reports' period filter skip whole row groups.
    A mart built from other marts reads those already stored.
    """
    stored = {}
    for name in only or MART_MODELS:
        df = Models(models.raw, stored_marts=stored, staged=models.staged).get(name)
        if "published_at" in df.columns:
            df = df.sortWithinPartitions("published_at")
        stored[name] = warehouse.write_table(df, "marts", name)
        _notify(progress, "marts", name)
    return stored


def build_models(spark: SparkSession, raw: dict[str, DataFrame], warehouse: Warehouse,
                 progress: Progress | None = None) -> tuple[DataFrame, Models]:
    """Build all 12 models from raw tables, store the marts, count every model.

    The staged models are stored first, which parses every raw value once; a
    malformed one fails the build.
    """
    models = Models(raw).with_stored_staging()
    stored = store_marts(models, warehouse, progress)
    counted = Models(raw, stored_marts=stored, staged=models.staged)
    rows = [(layer, name, counted.get(name).count()) for layer, name in MODEL_LAYERS]
    return spark.createDataFrame(rows, "layer string, model string, row_count long"), counted


def stored_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The stored marts for ``Models``.

    When comments were merged on their own after the last build or load, the sentiment mart is
    left out, so that it is counted anew from the other two.
    """
    found = {n: warehouse.read_table("marts", n) for n in MART_MODELS}
    merged = warehouse.last_version("marts", COMMENT_MART)
    if merged > warehouse.last_version("marts", SENTIMENT_MART) and not warehouse.has_label(
            "marts", SENTIMENT_MART, merged.rsplit("-", 2)[1]):
        del found[SENTIMENT_MART]
    return found


def report_preview(spark: SparkSession, models: Models, names=tuple(REPORTS), preview_rows: int = 5) -> DataFrame:
    """(report, row_count, columns) per report; the first rows are logged in report order."""
    rows = []
    for name in names:
        df = run_report(name, models)
        for row in df.take(preview_rows):
            log.info("%s: %s", name, row.asDict())
        rows.append((name, df.count(), ", ".join(df.columns)))
    return spark.createDataFrame(rows, "report string, row_count long, columns string")


def _attempt(step: Callable[[], object], retries: int, wait_seconds: float) -> object:
    """Run a step again after a failure, each time after twice the wait; a broken source contract fails at once."""
    for attempt in range(retries + 1):
        try:
            return step()
        except SourceContractError:
            raise
        except Exception:
            if attempt == retries:
                raise
            wait = wait_seconds * 2**attempt
            log.warning("step failed, retrying in %s s (%d of %d)", wait, attempt + 1, retries, exc_info=True)
            sleep(wait)
    return None


def full_refresh(spark: SparkSession, csv_dir: str, warehouse: Warehouse, retries: int = 2,
                 multiline: bool = True, progress: Progress | None = None, wait_seconds: float = 120) -> DataFrame:
    """Load, build, test, then the five reports; returns (step, status) for 8 steps.

    A failed step other than the tests is tried again after ``wait_seconds``, then after twice as long.
    """
    statuses: list[tuple[str, str]] = []
    blocked = False
    state: dict[str, object] = {}

    def load():
        ingest_raw_exports(spark, csv_dir, warehouse, multiline=multiline, progress=progress).collect()

    def build():
        raw = {n: warehouse.read_table("raw", n) for n in RAW_TABLES}
        models = Models(raw).with_stored_staging()
        stored = store_marts(models, warehouse, progress)
        state["models"] = Models(raw, stored_marts=stored, staged=models.staged)

    def test():
        results = quality.check_model_suite(state["models"].with_checkpointed_staging()).collect()
        quality.assert_suite_passes(results)

    steps: list[tuple[str, Callable[[], object]]] = [("load", load), ("build", build), ("test", test)]
    for name in REPORTS:
        steps.append((name, lambda n=name: report_preview(spark, state["models"], [n]).collect()))
    for name, step in steps:
        if blocked:
            statuses.append((name, "skipped"))
            continue
        try:
            _attempt(step, 0 if name == "test" else retries, wait_seconds)
            statuses.append((name, "ok"))
        except Exception:
            log.exception("refresh step %s failed", name)
            statuses.append((name, "failed"))
            blocked = True
    return spark.createDataFrame(statuses, "step string, status string")


def stored_objects(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """(layer, name, row_count) of every stored raw table and mart."""
    rows = [("raw", n, warehouse.read_table("raw", n).count()) for n in RAW_TABLES]
    rows += [("marts", n, warehouse.read_table("marts", n).count()) for n in MART_MODELS]
    return spark.createDataFrame(rows, "layer string, name string, row_count long")


def export_record_counts(spark: SparkSession, csv_dir: str) -> dict[str, int]:
    """Records per export file, parsed with the same rules as the load."""
    return {n: read_csv_text(spark, csv_path(csv_dir, n)).count() for n in RAW_TABLES}


def _warehouse(spark: SparkSession) -> Warehouse:
    from engagelens.session import configure, warehouse_dir

    configure(spark)
    return Warehouse(spark, warehouse_dir(spark))


def build_models_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build all models from the raw tables in ``raw_dir``; marts go to the session warehouse."""
    wh = _warehouse(spark)
    return build_models(spark, read_all_raw(spark, raw_dir), wh)[0]


def report_preview_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the marts built from ``raw_dir``, then summarise each report over them."""
    wh = _warehouse(spark)
    raw = read_all_raw(spark, raw_dir)
    marts = store_marts(Models(raw), wh)
    return report_preview(spark, Models(raw, stored_marts=marts))


def load_lineage_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """TikTok comments as read, with a fresh load id and content-derived row ids."""
    from engagelens.session import configure
    from engagelens.sources.raw import read_raw

    configure(spark)
    return add_lineage(read_raw(spark, raw_dir, "tiktok_comments"), new_load_id())

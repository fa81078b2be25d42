"""Physical plans stay JVM-side and partitioned; lineage ids are stable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from engagelens.plans import analytics, models, quality, reports

JOBS = [models.int_content_unified_job, models.int_comments_unified_job,
        reports.top_content_job, reports.top_content_per_account_job, reports.most_negative_platform_job,
        reports.best_weekday_per_account_job, quality.check_unique_job, analytics.comment_volume_by_post_age_job]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_single_partition_window(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only a global aggregate may gather, and only its partial results.
            assert "HashAggregate(keys=[]" in lines[i + 1] and "partial_" in lines[i + 1], lines[i + 1]


def test_top_per_account_limits_before_the_shuffle(spark, sf_dir):
    plan = _plan(reports.top_content_per_account_job(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_dedup_combines_before_the_shuffle(spark, sf_dir):
    plan = _plan(models.stg_tiktok_comments_job(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_publish_filter_reaches_the_stored_mart_scan(spark, sf_dir):
    from engagelens.functions import in_period

    stored = models.mart_content_performance_job(spark, sf_dir)
    plan = _plan(stored.where(in_period(F.col("published_at"))).select("content_id"))
    assert "PushedFilters: [IsNotNull(published_at), GreaterThanOrEqual(published_at" in plan
    assert "ReadSchema: struct<content_id:string,published_at:timestamp>" in plan

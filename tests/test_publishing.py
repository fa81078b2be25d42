"""Stored tables under rebuilds, interrupted merges and malformed values.

All rows are made up for the test.
"""

from __future__ import annotations

import pytest

from engagelens.plans import audit, refresh
from engagelens.schemas import RAW_TABLES
from engagelens.sources.csv import read_csv_text
from engagelens.sources.raw import read_all_raw
from engagelens.sources.warehouse import Warehouse


def test_reader_keeps_its_version_while_the_table_is_rebuilt(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    first = wh.write_table(spark.range(3), "marts", "numbers")
    wh.write_table(spark.range(5), "marts", "numbers")
    assert first.count() == 3
    assert wh.read_table("marts", "numbers").count() == 5
    assert len(wh.superseded("marts", "numbers")) == 1


@pytest.mark.parametrize(("table", "column", "value"), [
    ("instagram_media", "like_count", "12x"), ("tiktok_posts", "website_clicks", "12x"),
    ("instagram_media", "timestamp", "10:00:00")])
def test_malformed_value_fails_the_build(spark, tmp_path, odd_dir, table, column, value):
    from pyspark.sql import functions as F

    raw = {name: df.limit(50) for name, df in read_all_raw(spark, odd_dir).items()}
    raw[table] = raw[table].withColumn(column, F.lit(value))
    assert set(raw) == set(RAW_TABLES)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        refresh.build_models(spark, raw, Warehouse(spark, str(tmp_path)))


@pytest.mark.parametrize(("table", "key", "column"), [
    ("instagram_media", "id", "like_count"), ("instagram_comments", "comment_id", "confidence_sentiment")])
def test_malformed_number_in_a_replaced_row_fails_the_build(spark, tmp_path, odd_dir, table, key, column):
    from pyspark.sql import functions as F

    raw = {name: df.limit(50) for name, df in read_all_raw(spark, odd_dir).items()}
    names = raw[table].columns
    kept = raw[table].where(F.trim(key) != "").limit(1)
    # Nulls rank lowest, so this row loses to the kept one.
    replaced = kept.select(*[F.col(c) if c == key else F.lit("12x" if c == column else None).cast("string").alias(c)
                             for c in names])
    raw[table] = kept.unionByName(replaced)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        refresh.build_models(spark, raw, Warehouse(spark, str(tmp_path)))


def test_epoch_beyond_any_date_is_valid_and_outside_the_period(spark, odd_dir):
    from pyspark.sql import functions as F

    posts = read_all_raw(spark, odd_dir)["tiktok_posts"].limit(4).withColumn("create_time", F.lit("1741255200123456"))
    assert [r["invalid_rows"] for r in audit.audit_date_format({"tiktok_posts": posts}).collect()] == [0]
    assert [r["outside_rows"] for r in audit.audit_date_period({"tiktok_posts": posts}).collect()] == [4]

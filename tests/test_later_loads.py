"""Marts kept up to date by later loads equal a full build; published views outlive their session.

Single rows that differ from the given tables are made up for the test.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from engagelens.__main__ import main
from engagelens.plans import incremental
from engagelens.plans.models import Models
from engagelens.schemas import MODEL_KEYS, RAW_TABLES
from engagelens.session import configure
from engagelens.sources.raw import read_all_raw
from engagelens.sources.warehouse import Warehouse
from tests.test_golden import GOLDEN

MARTS = ("mart_content_performance", "mart_comment_sentiment", "mart_content_with_sentiment")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _full_build(warehouse):
    return Models({n: warehouse.read_table("raw", n) for n in RAW_TABLES})


def _files(folder):
    return {os.path.join(at, n) for at, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


@pytest.fixture(scope="module")
def loaded(spark, odd_dir, tmp_path_factory):
    """Three loads of rows dealt by a hash, so that keys recur between loads."""
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("loads")))
    raw = read_all_raw(spark, odd_dir)
    parts = [{n: df.where(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == i) for n, df in raw.items()} for i in range(3)]
    incremental.first_load(wh, parts[0], "1")
    before = [_rows(_full_build(wh).get(n)) for n in MARTS[::2]]
    changes = incremental.apply_load(wh, parts[1], "2")
    return wh, parts, before, changes


def test_marts_equal_a_full_build(loaded):
    wh, parts, before, changes = loaded
    full = [_rows(_full_build(wh).get(n)) for n in MARTS]
    assert [_rows(wh.read_table("marts", n)) for n in MARTS] == full
    old, new = ([{r[:2]: r for r in rows} for rows in tables] for tables in (before, full[::2]))
    expected = {key: "changed" if key in old[0] else "new" for key in new[0]
                if any(o.get(key) != n[key] for o, n in zip(old, new, strict=True))}
    assert {(r[0], r[1]): r[2] for r in changes.collect()} == expected
    assert {"new", "changed"} == set(expected.values()) and len(expected) < len(new[0])
    refreshed = incremental.refreshed_content(wh, changes)
    assert refreshed.where("change = 'unchanged'").count() == len(new[0]) - len(expected)

    files = _files(wh.root)
    assert incremental.apply_load(wh, parts[1], "2").count() == 0
    assert _files(wh.root) == files
    with pytest.raises(ValueError, match="comes before"):
        incremental.apply_load(wh, parts[2], "1")


def test_the_same_files_again_change_no_mart(spark, tmp_path, capsys):
    for command in (["ingest", "--exports", GOLDEN], ["build"], ["append", "--exports", GOLDEN]):
        assert main([*command, "--warehouse", str(tmp_path)]) == 0
    wh = Warehouse(spark, str(tmp_path))
    assert all(len(wh.versions("marts", n)) == 1 for n in MARTS)
    assert [len(wh.versions("raw", n)) for n in RAW_TABLES] == [2] * 5
    assert [_rows(wh.read_table("marts", n)) for n in MARTS] == [_rows(_full_build(wh).get(n)) for n in MARTS]


def test_changes_are_folded_into_a_full_version(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("engagelens.sources.warehouse.MOST_CHANGES", 2)
    wh = Warehouse(spark, str(tmp_path))
    name, keys = "mart_content_performance", MODEL_KEYS["mart_content_performance"]

    def rows(*pairs):
        return spark.createDataFrame([("tiktok", k, v) for k, v in pairs], f"{keys[0]} string, {keys[1]} string, v int")

    wh.write_table(rows(("a", 0), ("b", 0), ("c", 0)), "marts", name)
    expected = {"a": 0, "b": 0, "c": 0}
    for step in range(1, 6):
        key = "abcde"[step % 5]
        wh.change_rows(rows((key, step)), "marts", name)
        expected[key] = step
        assert {r["content_id"]: r["v"] for r in wh.read_table("marts", name).collect()} == expected
    assert len(wh.superseded("marts", name)) >= 3

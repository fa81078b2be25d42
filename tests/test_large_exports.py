"""A large export is read by many tasks, with line breaks, quotes and blank lines where they were.

The rows are made up for the test.
"""

from __future__ import annotations

import random

import pytest

from engagelens.sources import csv


def _quoted(value: str) -> str:
    return '"' + value.replace('"', '""') + '"' if any(c in value for c in ',"\n\r') else value


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_blocks_that_begin_inside_a_field(spark, tmp_path, monkeypatch, newline):
    draw = random.Random(3)
    parts = ["a", "NA", " ", '"', ",", "\n", "\r\n", '""', "é", "\n\n", "text,\n"]
    rows = [(str(i), "".join(draw.choices(parts, k=draw.randrange(12))), draw.choice(["x", "null", ""])) for i in range(3000)]
    rows[1500] = ("1500", "long\n" * 9000, "over several blocks")
    text = newline.join(["id,caption,last", *[",".join(_quoted(v) for v in row) for row in rows], "", ""])
    path = tmp_path / "export.csv"
    path.write_bytes(text.encode())
    whole = csv.read_csv_text(spark, str(path)).collect()

    monkeypatch.setattr(csv, "WHOLE_FILE_BYTES", 0)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = csv.read_csv_text(spark, str(path))
        assert found.count() == len(rows)
        assert found.rdd.getNumPartitions() > 10
        got = found.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(got, key=str) == sorted(whole, key=str)
    assert sorted((i, c or "", e or "") for i, c, e in got) == sorted((i, c.replace(newline, "\n"), e) for i, c, e in rows)

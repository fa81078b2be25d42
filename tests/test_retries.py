"""A failed step of a refresh is tried again after growing waits."""

from __future__ import annotations

import pytest

from engagelens.plans import refresh
from engagelens.sources.warehouse import Warehouse


def _refresh_with(spark, tmp_path, monkeypatch, error, failures):
    """Statuses, waits and load attempts of a refresh whose load fails ``failures`` times and whose tests find a fault."""
    waits, loads = [], []

    class Loaded:
        def collect(self):
            loads.append(1)
            if len(loads) <= failures:
                raise error

    def stop(*_):
        raise refresh.SourceContractError("made up for the test")

    monkeypatch.setattr(refresh, "sleep", waits.append)
    monkeypatch.setattr(refresh, "ingest_raw_exports", lambda *_, **__: Loaded())
    monkeypatch.setattr(refresh, "Models", stop)
    monkeypatch.setattr(Warehouse, "read_table", lambda *_: None)
    statuses = refresh.full_refresh(spark, str(tmp_path), Warehouse(spark, str(tmp_path))).collect()
    return [r.status for r in statuses][:3], waits, len(loads)


@pytest.mark.parametrize("error, failures, expected", [
    (OSError("storage"), 2, (["ok", "failed", "skipped"], [120, 240], 3)),
    (OSError("storage"), 3, (["failed", "skipped", "skipped"], [120, 240], 3)),
    (refresh.SourceContractError("no file"), 1, (["failed", "skipped", "skipped"], [], 1)),
])
def test_waits_grow_and_contract_faults_fail_at_once(spark, tmp_path, monkeypatch, error, failures, expected):
    assert _refresh_with(spark, tmp_path, monkeypatch, error, failures) == expected

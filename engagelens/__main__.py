"""Command line: ``python -m engagelens <command> ...`` (or through spark-submit).

Commands:
  refresh  --exports DIR --warehouse DIR   load CSV exports, build models, test, report
  ingest   --exports DIR --warehouse DIR   check and load the five exports into the raw layer
  append   --exports DIR --warehouse DIR   add a later load of the exports and update the marts with it
  build    --warehouse DIR                 build the models from the raw layer, store the marts
  test     --warehouse DIR                 run the 87 model tests; exit 1 on any failure
  audit    --exports DIR --warehouse DIR   run the 35 raw-audit checks; exit 1 on a critical one
  report   --warehouse DIR --name NAME     print a report over the stored marts
"""

from __future__ import annotations

import argparse
import sys

from engagelens.plans import audit, incremental, quality, refresh
from engagelens.plans.models import Models
from engagelens.plans.reports import REPORTS, run_report
from engagelens.schemas import RAW_TABLES
from engagelens.session import build_session
from engagelens.sources.warehouse import Warehouse


def _raw(wh: Warehouse) -> dict:
    return {n: wh.read_table("raw", n) for n in RAW_TABLES}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="engagelens")
    parser.add_argument("command", choices=["refresh", "ingest", "append", "build", "test", "audit", "report"])
    parser.add_argument("--exports", help="folder holding <table>.csv export files")
    parser.add_argument("--warehouse", required=True, help="folder for the raw and mart layers")
    parser.add_argument("--name", choices=sorted(REPORTS), help="report to print")
    parser.add_argument("--single-line-csv", action="store_true",
                        help="exports hold no line breaks inside fields, so files can be split")
    parser.add_argument("--load-id", help="name of an appended load; repeat it to finish a load that stopped midway")
    args = parser.parse_args(argv)
    spark = build_session()
    wh = Warehouse(spark, args.warehouse)
    multiline = not args.single_line_csv
    if args.command in ("refresh", "ingest", "append", "audit") and not args.exports:
        parser.error(f"{args.command} needs --exports")
    if args.command == "refresh":
        statuses = refresh.full_refresh(spark, args.exports, wh, multiline=multiline).collect()
        for row in statuses:
            print(f"{row['step']}: {row['status']}")
        return 0 if all(r["status"] == "ok" for r in statuses) else 1
    if args.command == "ingest":
        refresh.ingest_raw_exports(spark, args.exports, wh, multiline=multiline).show(truncate=False)
        return 0
    if args.command == "append":
        incremental.append_exports(wh, args.exports, args.load_id, multiline).groupBy("change").count().show()
        return 0
    if args.command == "build":
        refresh.build_models(spark, _raw(wh), wh)[0].show(truncate=False)
        return 0
    if args.command == "test":
        models = Models(_raw(wh), stored_marts=refresh.stored_marts(wh)).with_checkpointed_staging()
        results = quality.check_model_suite(models).collect()
        for r in results:
            if r["failures"]:
                print(f"FAIL {r['test']} {r['model']}.{r['column_name']}: {r['failures']}")
        return 1 if any(r["failures"] for r in results) else 0
    if args.command == "audit":
        results = audit.audit_raw_report(spark, wh.layer_dir("raw"),
                                         refresh.export_record_counts(spark, args.exports)).collect()
        for r in results:
            if r["failures"]:
                print(f"{r['severity'].upper()} {r['check']} {r['table_name']}.{r['column_name']}: {r['failures']}")
        try:
            audit.audit_verdict(results)
        except audit.CriticalAuditFinding:
            return 1
        return 0
    if not args.name:
        parser.error("report needs --name")
    run_report(args.name, Models(_raw(wh), stored_marts=refresh.stored_marts(wh))).show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

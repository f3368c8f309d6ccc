"""Command-line interface for loading, publishing and querying a warehouse."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from itertools import chain

from pyspark.sql import DataFrame

from martspark.jobs.bronze import reload_bronze
from martspark.jobs.catalog import publish_tables
from martspark.jobs.dashboards import DASHBOARDS, publish_dashboard
from martspark.jobs.revaluation import revalue
from martspark.jobs.warehouse import TABLE_LAYOUTS, StoredModel, Warehouse
from martspark.jobs.workflow import STAGES, run_workflow
from martspark.reports.catalog import REPORTS
from martspark.runtime import build_session
from martspark.settings import Settings
from martspark.sources.datasets import RATE_CORRECTION
from martspark.sources.landing import read_files
from martspark.streaming.drop_folder import ingest_drop_folder
from martspark.streaming.ingest import ingest_all


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a load fails reconciliation."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martspark").setLevel(logging.INFO)
    if args.settings:
        settings = Settings.from_toml(args.settings, args.as_of)
    else:
        settings = Settings(args.as_of)
    spark = build_session()
    warehouse = Warehouse(
        spark, args.warehouse, read_only=args.command in ("report", "sql")
    )

    match args.command:
        case "load":
            report = run_workflow(spark, args.landing, args.warehouse, settings)
            return int(report.audit.reconciliation != "RECONCILED")
        case "ingest":
            (reload_bronze if args.reload else ingest_all)(warehouse, args.landing)
        case "ingest-drops":
            ingest_drop_folder(spark, args.landing, args.warehouse)
        case "stage":
            for name in args.names:
                STAGES[name](warehouse, settings)
        case "revalue":
            corrections_df = read_files(spark, args.corrections, RATE_CORRECTION).rows
            _write_or_show(
                revalue(warehouse, corrections_df, settings).orderBy("year_month"), args
            )
        case "publish":
            for name in args.names:
                if name == "tables":
                    publish_tables(warehouse)
                else:
                    publish_dashboard(warehouse, settings, name)
        case "report":
            _write_or_show(
                _get_sorted_report(args.name, StoredModel(warehouse, settings)), args
            )
        case "sql":
            warehouse.create_views()
            _write_or_show(spark.sql(args.statement), args)
        case "invalidate":
            for name in args.tables:
                warehouse[name].set_marks({})
    return 0


def _get_sorted_report(name: str, model: StoredModel) -> DataFrame:
    """Return a report in its dashboard panel's order, or sorted by all columns if it has none."""
    report_df = REPORTS[name](model)
    panels = {panel.name: panel for panel in chain(*DASHBOARDS.values())}
    return report_df.orderBy(
        *(panels[name].order() if name in panels else report_df.columns)
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.to:
        df.write.parquet(args.to)
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martspark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--warehouse", required=True, help="folder of the stored tables"
        )
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=datetime.now(UTC).date(),
            help="the day that the run stands for (default: today in UTC)",
        )
        subparser.add_argument("--settings", help="TOML file with business constants")
        return subparser

    load_cmd = add_command(
        "load", "take what is new in the landing zone through to the marts"
    )
    ingest_cmd = add_command(
        "ingest", "take what is new in the landing zone into bronze only"
    )
    ingest_cmd.add_argument(
        "--reload", action="store_true", help="replace bronze, without streaming"
    )
    drops_cmd = add_command(
        "ingest-drops", "take files without declared schemas into typed bronze tables"
    )
    for cmd in (load_cmd, ingest_cmd, drops_cmd):
        cmd.add_argument(
            "--landing", required=True, help="folder that the exports land in"
        )

    stage_cmd = add_command("stage", "run single stages from the stored tables")
    stage_cmd.add_argument("names", nargs="+", choices=STAGES)

    publish_cmd = add_command(
        "publish", "name the tables in Spark's catalog, or write a dashboard"
    )
    publish_cmd.add_argument("names", nargs="+", choices=["tables", *DASHBOARDS])

    revalue_cmd = add_command(
        "revalue", "apply corrected exchange rates and show the change per month"
    )
    revalue_cmd.add_argument(
        "--corrections", required=True, help="folder of currency exports in CSV"
    )
    report_cmd = add_command("report", "run a report or check on the stored tables")
    report_cmd.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    sql_cmd = add_command(
        "sql", "run a SQL query in which every stored table is a view"
    )
    sql_cmd.add_argument("statement")
    for cmd in (revalue_cmd, report_cmd, sql_cmd):
        cmd.add_argument("--rows", type=int, default=50, help="how many rows to print")
        cmd.add_argument(
            "--to", help="write all rows as Parquet to this new folder instead"
        )

    invalidate_cmd = add_command(
        "invalidate", "have the next load build tables afresh from their inputs"
    )
    invalidate_cmd.add_argument(
        "tables", nargs="+", choices=TABLE_LAYOUTS, metavar="table"
    )
    return parser

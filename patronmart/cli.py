"""Refresh the customer marts, or run any other job, from the command line."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from patronmart.clock import today
from patronmart.jobs import discover_jobs
from patronmart.marts.refresh import refresh
from patronmart.session import build_session
from patronmart.sinks.snapshot import SnapshotTable
from patronmart.sources.tables import ShopTables


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--source", required=True, help="folder or database of the source tables"
    )
    common.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc", "csv", "json", "catalog"],
    )
    common.add_argument(
        "--cast", action="store_true", help="cast mistyped columns, do not stop"
    )
    common.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=today(),
        help="YYYY-MM-DD (default: today)",
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )

    parser = argparse.ArgumentParser(prog="patronmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(action=_list_jobs)

    refresh_cmd = subparsers.add_parser(
        "refresh", parents=[common], help="rebuild both marts"
    )
    refresh_cmd.add_argument(
        "--target", required=True, help="folder of the stored marts"
    )
    refresh_cmd.add_argument(
        "--database", help="also expose the marts as views in this database"
    )
    refresh_cmd.add_argument(
        "--grace", type=int, default=0, help="earlier builds to keep for readers"
    )
    refresh_cmd.set_defaults(action=_run_refresh)

    run_cmd = subparsers.add_parser("run", parents=[common], help="run one job")
    run_cmd.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_cmd.add_argument(
        "--target", help="folder for the tables that the job itself maintains"
    )
    run_cmd.add_argument(
        "--output", help="store the result here instead of showing its first rows"
    )
    run_cmd.set_defaults(action=_run_job)
    return parser


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(
        settings=dict(setting.split("=", 1) for setting in options.conf)
    )


def _load_tables(spark: SparkSession, options: argparse.Namespace) -> ShopTables:
    if options.format == "catalog":
        tables = ShopTables.from_catalog(spark, options.source)
    else:
        tables = ShopTables.from_folder(spark, options.source, options.format)
    return tables.casting() if options.cast else tables


def _list_jobs(options: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in discover_jobs().items()
    }
    print("\n".join(f"{name}: {summary}" for name, summary in summaries.items()))


def _run_refresh(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    tables = _load_tables(spark, options)
    totals = refresh(
        spark, tables, options.target, options.as_of, options.database, options.grace
    )
    totals.show(truncate=False)


def _run_job(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    job = discover_jobs()[options.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: vars(options)[name] for name in ("as_of", "target") if name in job_params
    }
    result = job(spark, _load_tables(spark, options), **job_kwargs)
    if options.output:
        SnapshotTable(spark, options.output).publish(result, options.as_of.isoformat())
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.action(options)

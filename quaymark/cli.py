"""The command line, for a scheduler or spark-submit to call.

The exit status is 0 on success, 2 for a mistake in the arguments or settings, and 1 for any other
error or, with --strict, a failed check.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame

from quaymark.functions.frames import union_all
from quaymark.operators import repairs
from quaymark.operators.checks import QualityError, raise_on_failure
from quaymark.plans.ingest import IngestRun, source_database, target_database
from quaymark.plans.models import Models
from quaymark.plans.settings import (
    SettingsError,
    read_runs,
    read_section,
    validate_allowed,
)
from quaymark.plans.sources import Sources
from quaymark.rental.registry import discover_jobs
from quaymark.session import build_session
from quaymark.sources.base import Store
from quaymark.sources.database import DEFAULT_BATCH_SIZE, DEFAULT_CONNECTIONS, Database
from quaymark.sources.parquet import ParquetFolder
from quaymark.sources.scratch import materialize
from quaymark.sources.warehouse import Warehouse

DATABASE = "database"


def main(argv: Sequence[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quaymark").setLevel(logging.INFO)
    try:
        args.command(args)
    except SettingsError as mistake:
        parser.error(str(mistake))
    except QualityError as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0


def ingest(args: argparse.Namespace) -> None:
    """Load the tables of a settings file, then monitor and check them."""
    results = []
    for run in _iter_ingest_runs(args):
        if args.violations:
            results.append(run.suite().violations(*args.violations))
        elif args.copy_only:
            run.copy()
            results.append(run.task_log())
        else:
            results.append(run.copy_and_check())
    _output_result(union_all(results), args)


def check(args: argparse.Namespace) -> None:
    """Run the checks declared for a source, or list the rows behind one of them."""
    suite = _sources(args).suite(args.name, args.in_spark)
    _output_result(
        suite.violations(*args.violations) if args.violations else suite.report(), args
    )


def build_models(args: argparse.Namespace) -> None:
    """Build models, each after the models it reads."""
    _models(args).build(*args.select)


def test_models(args: argparse.Namespace) -> None:
    """Run the column tests of built models."""
    _output_result(_models(args).test(*args.select), args)


def compact(args: argparse.Namespace) -> None:
    """Rewrite a table's many small loads as a few files in key order."""
    warehouse = Warehouse(build_session(), args.warehouse, args.namespace)
    repairs.compact(warehouse.table(args.table), args.key, args.rows_per_file)


def job(args: argparse.Namespace) -> None:
    """Run one of the rental jobs on a folder of tables."""
    function = discover_jobs()[args.name]
    spark = build_session()
    options = {}
    if args.warehouse:
        if "warehouse" not in inspect.signature(function).parameters:
            raise SettingsError(f"{args.name} does not use a warehouse")
        options["warehouse"] = Warehouse(spark, args.warehouse, args.namespace)
    _output_result(function(spark, args.data, **options), args)


def jobs(_: argparse.Namespace) -> None:
    """List the rental jobs."""
    for name, function in discover_jobs().items():
        print(f"{name:28}{inspect.getdoc(function).splitlines()[0]}")


def _iter_ingest_runs(args: argparse.Namespace) -> Iterator[IngestRun]:
    runs = read_runs(args.settings)
    validate_allowed(args.run, runs, args.settings)
    spark = build_session()
    for settings in (runs[name] for name in args.run or runs):
        if args.source == DATABASE:
            source = source_database(spark, settings)
        else:
            source = ParquetFolder(spark, args.source)
        warehouse = Warehouse(spark, args.warehouse, settings.target_schema)
        landing = (
            target_database(spark, settings) if args.land_in == DATABASE else warehouse
        )
        yield IngestRun(settings, source, warehouse, landing, args.run_id)


def _sources(args: argparse.Namespace) -> Sources:
    spark = build_session()
    schemas = {
        entry["name"]: entry.get("schema")
        for entry in read_section(args.sources, "sources")
    }
    source_schema = args.source_schema or schemas.get("source_db")
    target_schema = args.target_schema or schemas.get("target_db") or "landing"
    stores: dict[str, Store] = {}
    transfers = {"connections": args.connections, "batch_size": args.batch_size}
    connect = partial(Database.from_environment, spark, **transfers)
    if args.source == DATABASE:
        stores["source_db"] = connect("SOURCE", schema=source_schema)
    else:
        stores["source_db"] = ParquetFolder(spark, args.source)
    if args.land_in == DATABASE:
        stores["target_db"] = connect("TARGET", schema=target_schema)
    elif args.warehouse:
        stores["target_db"] = Warehouse(spark, args.warehouse, target_schema)
    return Sources.from_file(args.sources, **stores)


def _models(args: argparse.Namespace) -> Models:
    warehouse = Warehouse(build_session(), args.warehouse, args.namespace)
    return Models.from_file(args.models, _sources(args), warehouse)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    """Write or show a result, and with --strict raise if it reports a failed check."""
    gated = args.strict and "status" in result.columns
    if gated:
        result = materialize(result)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    if gated:
        raise_on_failure(result)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quaymark", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(function: Callable[[argparse.Namespace], None]) -> argparse.ArgumentParser:
        name = function.__name__.replace("_", "-")
        summary = function.__doc__
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(command=function)
        return command

    command = add(ingest)
    command.add_argument("settings", help="YAML file of runs")
    command.add_argument(
        "--run", nargs="+", default=[], help="these runs instead of all"
    )
    command.add_argument(
        "--run-id", help="names the run in the history; by default its time"
    )
    command.add_argument("--copy-only", action="store_true", help="skip the checks")
    _add_violations_option(command)
    _add_store_options(command)
    _add_result_options(command)

    command = add(check)
    command.add_argument(
        "--name", default="source_db", help="the declared source to check"
    )
    command.add_argument(
        "--in-spark", action="store_true", help="not inside the source database"
    )
    _add_violations_option(command)
    _add_source_options(command, needs_warehouse=False)
    _add_result_options(command)

    _add_model_options(add(build_models))

    command = add(test_models)
    _add_model_options(command)
    _add_result_options(command)

    command = add(compact)
    command.add_argument("table")
    command.add_argument(
        "--key", required=True, help="the column to order the files by"
    )
    command.add_argument("--rows-per-file", type=int, default=repairs.ROWS_PER_FILE)
    command.add_argument("--warehouse", required=True, help="its root folder")
    command.add_argument("--namespace", default="landing")

    command = add(job)
    command.add_argument("name", choices=discover_jobs(), metavar="name")
    command.add_argument("--data", required=True, help="folder of the rental tables")
    command.add_argument(
        "--warehouse", help="its root folder; by default a scratch one"
    )
    command.add_argument("--namespace", default="landing")
    _add_result_options(command)

    add(jobs)
    return parser


def _add_store_options(
    command: argparse.ArgumentParser, needs_warehouse: bool = True
) -> None:
    command.add_argument(
        "--source", required=True, help=f"a folder of tables, or '{DATABASE}'"
    )
    command.add_argument(
        "--warehouse", required=needs_warehouse, help="its root folder"
    )
    command.add_argument(
        "--land-in", choices=["warehouse", DATABASE], default="warehouse"
    )


def _add_source_options(
    command: argparse.ArgumentParser, needs_warehouse: bool = True
) -> None:
    command.add_argument(
        "sources", help="YAML file that declares source_db and target_db"
    )
    command.add_argument(
        "--source-schema", help="overrides the declared schema of source_db"
    )
    command.add_argument(
        "--target-schema", help="overrides the declared schema of target_db"
    )
    command.add_argument("--connections", type=int, default=DEFAULT_CONNECTIONS)
    command.add_argument(
        "--batch-size", type=int, default=DEFAULT_BATCH_SIZE, metavar="ROWS"
    )
    _add_store_options(command, needs_warehouse)


def _add_model_options(command: argparse.ArgumentParser) -> None:
    _add_source_options(command)
    command.add_argument("models", help="YAML file of models")
    command.add_argument(
        "--namespace", default="models", help="for models that name none"
    )
    command.add_argument("--select", nargs="+", default=[], metavar="MODEL")


def _add_violations_option(command: argparse.ArgumentParser) -> None:
    purpose = "only list the offending rows behind this line of the report"
    command.add_argument(
        "--violations", nargs=2, metavar=("TABLE", "CHECK"), help=purpose
    )


def _add_result_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    command.add_argument(
        "--show", type=int, default=100, help="otherwise print this many rows"
    )
    command.add_argument(
        "--strict", action="store_true", help="exit with 1 if a check fails"
    )

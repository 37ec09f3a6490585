"""Run a job from the command line, or under ``spark-submit`` through ``__main__.py``."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from codeledger.functions.names import DEFAULT_FILE_MARKER
from codeledger.plans.extract import extract_release
from codeledger.plans.ingest import ingest_release
from codeledger.plans.inspection import check_release_folder
from codeledger.plans.load import load_release
from codeledger.plans.outcomes import Outcome, ReleaseRejected
from codeledger.plans.serving import look_up_code, open_for_sql
from codeledger.queries import get_all_queries
from codeledger.session import get_session
from codeledger.sources.database import Database
from codeledger.sources.tables import Store, fault_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return 0, or report a missing or rejected release and return 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("codeledger").setLevel(logging.INFO)
    try:
        args.run(get_session(), args)
    except (FileNotFoundError, ReleaseRejected) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run_check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check whether a release is ready for extraction, and write its manifest and faults."""
    summary = check_release_folder(
        spark, args.folder, args.release, args.report, args.mark
    )
    print(", ".join(f"{name} {value}" for name, value in summary.asDict().items()))
    if not summary.ready:
        outcome = Outcome(
            [args.release], fault_table=fault_table(spark, args.report).path
        )
        outcome.reject(args.release, "not ready")
        outcome.raise_if_rejected()


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage the workbooks of a release."""
    extract_release(spark, args.folder, args.release, args.staging, args.mark)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a staged release into the store or the database."""
    print(
        load_release(spark, args.staging, args.release, _open_destination(spark, args))
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage the workbooks of a release and load them."""
    destination = _open_destination(spark, args)
    print(
        ingest_release(
            spark, args.folder, args.release, args.staging, destination, args.mark
        )
    )


def _create_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the three tables in a new database."""
    _open_database(spark, args).create_tables()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query against a data folder or a store."""
    _output_result(get_all_queries()[args.name](spark, args.data), args)


def _run_lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Look up one code in the store."""
    _output_result(
        look_up_code(spark, args.store, args.list, args.code, args.release), args
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement against the store's termo, medicamento and opme tables."""
    open_for_sql(spark, args.store)
    _output_result(spark.sql(args.statement), args)


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _open_destination(
    spark: SparkSession, args: argparse.Namespace
) -> Store | Database:
    return (
        Store(spark, args.store, args.buckets)
        if args.store
        else _open_database(spark, args)
    )


def _open_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    properties = json.loads(args.database.read_text())
    url = properties.pop("url")
    table_prefix = properties.pop("table_prefix", "")
    return Database(spark, url, properties, table_prefix)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "codeledger", description="Versioned code lists on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    handlers = {
        "check": _run_check,
        "extract": _extract,
        "load": _load,
        "ingest": _run_ingest,
        "create-tables": _create_tables,
        "query": _run_query,
        "lookup": _run_lookup,
        "sql": _sql,
    }
    for name, run in handlers.items():
        commands.add_parser(
            name, help=run.__doc__, description=run.__doc__
        ).set_defaults(run=run)
    check, extract, load, ingest, create_tables, query, lookup, sql = (
        commands.choices.values()
    )

    db_kwargs = {
        "type": Path,
        "help": "a JSON file with the JDBC url, driver, user and password",
    }
    for command in (check, extract, ingest):
        command.add_argument(
            "--folder", required=True, help="the folder with the workbooks"
        )
        command.add_argument(
            "--mark",
            default=DEFAULT_FILE_MARKER,
            help="the word before a list's number",
        )
    for command in (check, extract, load, ingest):
        command.add_argument(
            "--release", required=True, help="the release's label, such as 202601"
        )
    check.add_argument(
        "--report", required=True, help="the folder for the manifest and the faults"
    )
    for command in (extract, load, ingest):
        command.add_argument(
            "--staging", required=True, help="the root folder of staging"
        )
    for command in (load, ingest):
        destination = command.add_mutually_exclusive_group(required=True)
        destination.add_argument("--store", help="the root folder of the stored tables")
        destination.add_argument("--database", **db_kwargs)
        command.add_argument(
            "--buckets", type=int, help="the device list's parts in a new store"
        )
    create_tables.add_argument("--database", required=True, **db_kwargs)

    output_kwargs = {"help": "a new Parquet folder; without it, rows are shown"}
    for command in (lookup, sql):
        command.add_argument(
            "--store", required=True, help="the root folder of the stored tables"
        )
        command.add_argument("--output", **output_kwargs)
    lookup.add_argument("list", help="the number of the code list")
    lookup.add_argument("code")
    lookup.add_argument(
        "--release", help="one release; without it, all that list the code"
    )
    sql.add_argument("statement")

    query_parsers = query.add_subparsers(dest="name", required=True, metavar="name")
    for name, query_fn in get_all_queries().items():
        summary = query_fn.__doc__.partition("\n")[0]
        command = query_parsers.add_parser(
            name, help=summary, description=query_fn.__doc__
        )
        command.add_argument(
            "--data", required=True, help="a folder of input tables, or a store"
        )
        command.add_argument("--output", **output_kwargs)
    return parser

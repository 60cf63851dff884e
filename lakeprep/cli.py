"""Spark jobs that load, catalog and extract data in a date-partitioned data lake.

Each command runs one library function. Its options are that function's parameters.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeprep.catalog import clone, crawl, extracts, nested, partitions, refresh
from lakeprep.catalog.client import Catalog, MissingTableError
from lakeprep.lake import compaction
from lakeprep.landing import relayout
from lakeprep.movies import decades
from lakeprep.profiles import deliveries, extract, inferred, rebuild
from lakeprep.queries import QUERIES, run_query
from lakeprep.reporting import log
from lakeprep.session import build_session, configure_session
from lakeprep.sources.store import ObjectStore
from lakeprep.streaming import watch
from lakeprep.streaming.job import StreamJob
from lakeprep.syncs import copying, events, loading, manifests
from lakeprep.workspace import own_scratch

COMMANDS: dict[str, Callable] = {
    "extract": extract.extract_delivery,
    "extract-all": extract.extract_all,
    "extract-missing": extract.extract_missing,
    "extract-inferred": inferred.extract_inferred,
    "rebuild-extracts": rebuild.rebuild_extracts,
    "reconcile-extracts": rebuild.reconcile_published,
    "load-profiles": deliveries.load_deliveries,
    "relayout": relayout.relayout,
    "relayout-and-extract": relayout.relayout_and_extract,
    "classify-manifests": manifests.classify_store,
    "copy-syncs": copying.copy_pending_syncs,
    "resume-syncs": copying.resume_pending_syncs,
    "copy-latest-sync": copying.copy_latest_sync,
    "audit-syncs": copying.audit_lake,
    "load-syncs": loading.load_pending_syncs,
    "build-events": events.build_event_table,
    "crawl-application": crawl.crawl_application,
    "crawl-raw": crawl.crawl_raw_folders,
    "crawl-nested": nested.crawl_nested,
    "crawl-extracts": extracts.crawl_extracts,
    "refresh-application": refresh.refresh_application,
    "register-days": partitions.register_days,
    "recover-partitions": partitions.recover_database,
    "describe-tables": clone.describe_tables,
    "clone-tables": clone.clone_database,
    "compact": compaction.compact_folder,
    "decade-report": decades.write_decade_report,
    "watch-manifests": watch.watch_manifests,
    "watch-sync-records": watch.watch_sync_records,
    "watch-landing": watch.watch_landing,
    "watch-profiles": watch.watch_profiles,
    "watch-columns": watch.watch_columns,
    "query": run_query,
}

# argparse settings for each command parameter. Parameters without a default are required.
_OPTIONS: dict[str, dict] = {
    "deliveries": {"metavar": "ROOT", "help": "the store with the profile deliveries"},
    "archive": {
        "metavar": "TABLE",
        "help": "the Parquet archive of earlier deliveries",
    },
    "landing": {"metavar": "ROOT", "help": "the store in which profile files land"},
    "vendor": {"metavar": "ROOT", "help": "the vendor's export store"},
    "lake": {"metavar": "ROOT", "help": "the lake"},
    "output": {"metavar": "ROOT", "help": "the store that gets the extracts"},
    "catalog": {
        "metavar": "ROOT",
        "help": "the lake over whose folders the catalog's tables lie",
    },
    "job": {
        "metavar": "FOLDER",
        "help": "where the stream keeps its checkpoint and tables",
    },
    "keeper": {"help": "the record keeper's id"},
    "datenum": {"metavar": "YYYYMMDD", "help": "the day of the archived delivery"},
    "input_datenum": {"metavar": "YYYYMMDD", "help": "the day of the delivery"},
    "output_datenum": {
        "metavar": "YYYYMMDD",
        "help": "the day under which the extract is filed",
    },
    "default_datenum": {
        "metavar": "YYYYMMDD",
        "help": "the day to use if the landing folder has no marker",
    },
    "owner_prefix": {"help": "read only the plan owners whose id starts with this"},
    "single_file": {
        "action": "store_true",
        "help": "write each extract as one file; for small ones only",
    },
    "run_date": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "by default today in UTC",
    },
    "start": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "the day after the last partition",
    },
    "days": {"type": int, "help": "how many days to register"},
    "syncs_per_load": {
        "type": int,
        "help": "how many syncs are loaded and marked together",
    },
    "application": {"help": "the vendor application, such as lpw"},
    "database": {"help": "a database of the catalog"},
    "table_name": {"help": "a table of that database"},
    "suffix": {"help": "what a clone's name has after the table's"},
    "folder": {"metavar": "KEY", "help": "a folder of the lake, such as fees/"},
    "report_path": {"metavar": "FOLDER", "help": "where the report is written"},
    "table_path": {
        "metavar": "FOLDER",
        "help": "where the table and its quarantine are written",
    },
    "quarantine_path": {"metavar": "FOLDER", "help": "where rejected input is written"},
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of those that list-queries prints",
    },
    "snapshot": {
        "metavar": "FOLDER",
        "help": "the folder with the snapshot's Parquet tables",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="lakeprep", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(function), description=description
        )
        for parameter in _get_parameters(function):
            _add_options(subparser, parameter)
        subparser.add_argument(
            "--result",
            metavar="FOLDER",
            help="a new folder to save the whole result in as Parquet",
        )
    subparsers.add_parser(
        "list-queries", help="Print the names of the queries and what they return."
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 on invalid input, a missing table or a failed file copy."""
    options = vars(build_parser().parse_args(argv))
    if options["command"] == "list-queries":
        print(
            "\n".join(
                f"{name:36} {_get_docstring_summary(query)}"
                for name, query in QUERIES.items()
            )
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = configure_session(
        SparkSession.getActiveSession()
        or build_session(f"lakeprep {options['command']}")
    )
    function = COMMANDS[options["command"]]
    log.info("Starting %s", options["command"])
    with own_scratch(spark):
        try:
            result = function(
                *(
                    _resolve_argument(spark, parameter, options)
                    for parameter in _get_parameters(function)
                )
            )
        except (MissingTableError, ValueError) as error:
            log.error("%s", error)
            return 1
        exit_code = _publish(
            result.totals if isinstance(result, extract.ExtractResult) else result,
            options["result"],
        )
    log.info("Finished %s with status %d", options["command"], exit_code)
    return exit_code


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0].replace("``", "")


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function, eval_str=True).parameters.values())


def _add_options(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.annotation is SparkSession:
        return
    flag = "--" + parameter.name.replace("_", "-")
    required_or_default = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    subparser.add_argument(flag, **required_or_default, **_OPTIONS[parameter.name])
    if parameter.annotation is ObjectStore:
        subparser.add_argument(
            f"{flag}-inventory",
            metavar="TABLE",
            help="a ready Parquet listing of that store",
        )
    if parameter.annotation is StreamJob:
        subparser.add_argument(
            "--interval",
            type=int,
            metavar="SECONDS",
            help="keep watching; by default run once",
        )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: dict
) -> object:
    value = options.get(parameter.name)
    if parameter.annotation is SparkSession:
        return spark
    if parameter.annotation is ObjectStore:
        inventory_path = options[f"{parameter.name}_inventory"]
        return ObjectStore(
            spark, value, spark.read.parquet(inventory_path) if inventory_path else None
        )
    if parameter.annotation is DataFrame:
        return spark.read.parquet(value)
    if parameter.annotation is Catalog:
        return Catalog(ObjectStore(spark, value))
    if parameter.annotation is StreamJob:
        return StreamJob(spark, value, options["interval"])
    return value


def _publish(result_df: DataFrame, output_path: str | None) -> int:
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)
    return int(
        "error" in result_df.columns
        and not result_df.filter("error IS NOT NULL").isEmpty()
    )

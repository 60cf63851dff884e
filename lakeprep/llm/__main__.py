"""Apply one training-data operator to the tables in a folder, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lakeprep.llm.queries import QUERIES
from lakeprep.session import build_session
from lakeprep.workspace import own_scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="lakeprep.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__.partition("\n")[0], description=query.__doc__
        )
        subparser.add_argument(
            "--tables",
            required=True,
            metavar="FOLDER",
            help="holds documents.parquet and the others",
        )
        subparser.add_argument(
            "--result",
            required=True,
            metavar="FOLDER",
            help="a new folder for the result",
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"lakeprep {args.name}")
    with own_scratch(spark):
        QUERIES[args.name](spark, args.tables).write.parquet(args.result)


if __name__ == "__main__":
    main()

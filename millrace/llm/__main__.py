"""Run one corpus operator with its default settings on the tables in a data directory."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from millrace.llm import queries
from millrace.sources.storage import temporary_work
from millrace.sources.tables import write_table

COMMANDS = (
    queries.languages,
    queries.url_verdicts,
    queries.pseudonymized_texts,
    queries.near_duplicate_texts,
    queries.removed_passages,
    queries.near_duplicate_vectors,
    queries.nearest_neighbours,
    queries.source_mix,
    queries.training_windows,
    queries.stored_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the command's result to a new Parquet directory and clean up intermediate tables."""
    parser = argparse.ArgumentParser(prog="python -m millrace.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=inspect.getdoc(query)
        )
        subparser.add_argument("data_dir")
        subparser.add_argument("output")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    with temporary_work(spark):
        write_table(args.query(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()

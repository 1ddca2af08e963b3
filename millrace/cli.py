"""Command-line interface for batch jobs, streaming jobs and SQL queries."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from millrace.ml.regression import NothingToLearnError
from millrace.operators.cleaning import MissingColumnError
from millrace.plans.accidents import job as accidents
from millrace.plans.property_sales import job as property_sales
from millrace.plans.ratings import job as ratings
from millrace.plans.stations import job as stations
from millrace.plans.taxi import job as taxi
from millrace.plans.taxi.files import read_zones
from millrace.plans.words import job as words
from millrace.sources.csv_files import MalformedCsvError, read_csv_inferred
from millrace.sources.tables import read_evolving
from millrace.sources.verify import VerificationError
from millrace.sources.views import run_sql
from millrace.streaming import ratings as rating_streams
from millrace.streaming import stations as station_streams
from millrace.streaming import trips as trip_streams
from millrace.streaming.runner import Stream

# A job's parameters after the session become CLI arguments: positional parameters are paths, and
# keyword-only parameters are options.
JOBS = {
    "ratings": ratings.run,
    "rating-changes": ratings.run_changes,
    "recommendations": ratings.run_recommendations,
    "user-profiles": ratings.run_user_profiles,
    "taxi-history": taxi.run_history,
    "taxi-months": taxi.run_months,
    "taxi-reports": taxi.run_reports,
    "taxi-billed": taxi.run_billed,
    "taxi-period": taxi.run_period_reports,
    "taxi-days": taxi.run_daily_trend,
    "taxi-zones": taxi.run_zone_report,
    "taxi-dearest": taxi.run_dearest_trips,
    "taxi-tips": taxi.run_tip_model,
    "property": property_sales.run,
    "property-reports": property_sales.run_reports,
    "accidents": accidents.run,
    "accident-reports": accidents.run_reports,
    "accidents-by-month": accidents.ingest,
    "stations": stations.run,
    "words": words.run,
}

STREAMS = {
    "stream-clean-trips": trip_streams.start_clean_trips,
    "stream-boroughs": trip_streams.start_borough_totals,
    "stream-routes": trip_streams.start_route_updates,
    "stream-hours": trip_streams.start_window_totals,
    "stream-stations": station_streams.start_availability,
    "stream-rating-changes": rating_streams.start_rating_merges,
}

# Parameters with these names receive a DataFrame read from the given path.
_STATIC_TABLE_READERS = {"zones": read_zones, "information": read_evolving}
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int | None: {"type": int},
    str | None: {},
    datetime | None: {"type": datetime.fromisoformat, "metavar": "TIME"},
}
_INPUT_ERRORS = (
    AnalysisException,
    MalformedCsvError,
    FileNotFoundError,
    MissingColumnError,
    NothingToLearnError,
    VerificationError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, writing job logs to stderr."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    spark_conf = {"spark.ui.enabled": "false", **dict(args.conf)}
    try:
        args.run(SparkSession.builder.config(map=spark_conf).getOrCreate(), args)
    except _INPUT_ERRORS as error:
        sys.exit(f"millrace: {error}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    _add_key_value_option(parser, "--conf", "KEY=VALUE", "a Spark setting")
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, **_get_help_kwargs(job))
        for path in _get_path_params(job):
            subparser.add_argument(path)
        for option, option_type in _get_option_types(job).items():
            subparser.add_argument(
                "--" + option.replace("_", "-"), **_ARGPARSE_KWARGS_BY_TYPE[option_type]
            )
        subparser.set_defaults(run=_run_job, job=job)

    for name, start in STREAMS.items():
        subparser = subparsers.add_parser(name, **_get_help_kwargs(start))
        for path in [
            "source",
            *_get_static_table_params(start),
            "output",
            "checkpoint",
        ]:
            subparser.add_argument(path)
        subparser.add_argument("--files-per-batch", type=int)
        subparser.add_argument("--state-partitions", type=int)
        subparser.add_argument(
            "--catch-up-only", action="store_true", help="stop when up to date"
        )
        subparser.set_defaults(run=_run_stream, start=start)

    subparser = subparsers.add_parser("sql", help="Answer a question in Spark SQL.")
    subparser.add_argument("question")
    _add_key_value_option(
        subparser,
        "--table",
        "NAME=PATH",
        "a view of Parquet files, or of a path ending .csv",
    )
    subparser.set_defaults(run=_run_sql)
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job_kwargs = {
        name: getattr(args, name)
        for name in [*_get_path_params(args.job), *_get_option_types(args.job)]
    }
    args.job(spark, **job_kwargs | _read_static_tables(spark, args.job, args)).show(
        args.rows, truncate=False
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    stream = Stream(
        args.source,
        args.output,
        args.checkpoint,
        files_per_batch=args.files_per_batch,
        state_partitions=args.state_partitions,
        catch_up_only=args.catch_up_only,
    )
    args.start(
        spark, stream, **_read_static_tables(spark, args.start, args)
    ).awaitTermination()


def _read_static_tables(
    spark: SparkSession, func: Callable, args: argparse.Namespace
) -> dict[str, DataFrame]:
    names = _get_static_table_params(func)
    return {
        name: _STATIC_TABLE_READERS[name](spark, getattr(args, name)) for name in names
    }


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    def read_table(path: str) -> DataFrame:
        return (read_csv_inferred if path.endswith(".csv") else read_evolving)(
            spark, path
        )

    tables = {name: read_table(path) for name, path in args.table}
    run_sql(spark, args.question, tables).show(args.rows, truncate=False)


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag, type=pair, action="append", default=[], metavar=metavar, help=help_text
    )


def _get_path_params(job: Callable) -> list[str]:
    return inspect.getfullargspec(job).args[1:]


def _get_option_types(job: Callable) -> dict[str, type]:
    argspec = inspect.getfullargspec(job)
    return {name: argspec.annotations[name] for name in argspec.kwonlyargs}


def _get_static_table_params(func: Callable) -> list[str]:
    return [
        name
        for name in inspect.signature(func).parameters
        if name in _STATIC_TABLE_READERS
    ]


def _get_help_kwargs(func: Callable) -> dict[str, str]:
    docstring = inspect.getdoc(func).replace("`", "")
    return {"help": docstring.splitlines()[0], "description": docstring}

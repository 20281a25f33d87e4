"""Run one warehouse job. A failed quality gate or check exits with status 1 for the scheduler."""

import inspect
import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    BooleanOptionalAction,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from farehouse.jobs import JOBS
from farehouse.models.catalog import create_session_views, register_views
from farehouse.session import build_session
from farehouse.sources.warehouse import DEFAULT_SCHEMA, Warehouse
from farehouse.streaming.feed import FeedConfig

# A job listed here fails if any row of its result matches the condition.
FAILURE_CONDITIONS = {
    "daily_elt_run": "state = 'failed'",
    "nightly_merge_run": "state <> 'success'",
    "source_data_tests": "NOT passed",
    "staging_data_tests": "NOT passed",
    "mart_data_tests": "NOT passed",
    "source_freshness": "state = 'error'",
    "assert_completed_trip_has_payment": "true",
    "assert_completed_trip_duration_positive": "true",
    "assert_no_negative_revenue": "true",
}

# With a fixed default time, a stalled loader would always pass the freshness check.
REQUIRED_PARAMETERS = ("checked_at", "run_at")
# Scheduled jobs run repeatedly, so by default they assume that more input will arrive.
SCHEDULED_DEFAULTS = {"end_of_input": False}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the command given in ``argv`` and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if not (args.warehouse or args.source):
        parser.error("give --source, --warehouse or both")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session(f"farehouse {args.command}")
    warehouse = _build_warehouse(spark, args)

    match args.command:
        case "sql":
            create_session_views(warehouse)
            return _output_result(spark.sql(args.query), args)
        case "register":
            register_views(warehouse)
        case "compact":
            warehouse.table(args.layer, args.table).compact()
        case "unused":
            for path in warehouse.table(args.layer, args.table).unused_paths():
                print(path)
        case "release":
            warehouse.release()
        case name:
            return _output_result(_run_job(JOBS[name], spark, warehouse, args), args)
    return 0


def _parse_utc_time(text: str) -> datetime:
    """Parse an ISO timestamp to the warehouse's naive UTC. Schedulers often include an offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def _allow_none(convert: Callable) -> Callable:
    return lambda text: None if text == "none" else convert(text)


def _parse_route(text: str) -> tuple[str, str]:
    layer, separator, schema = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected LAYER=NAME, not {text!r}")
    return layer, schema


# Keyword arguments for add_argument, keyed by the job parameter's type annotation.
_OPTION_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    str: {},
    bool: {"action": BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    datetime: {"type": _parse_utc_time},
    datetime | None: {"type": _allow_none(_parse_utc_time)},
    str | None: {"type": _allow_none(str)},
    Sequence[datetime]: {"type": _parse_utc_time, "nargs": "+"},
    Sequence[datetime | None]: {"type": _allow_none(_parse_utc_time), "nargs": "*"},
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="farehouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, needs_warehouse: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        _add_warehouse_options(subparser, needs_warehouse)
        return subparser

    for name, job in JOBS.items():
        writes_tables = "warehouse" in inspect.signature(job).parameters
        _add_job_options(add_command(name, inspect.getdoc(job), writes_tables), job)

    sql_parser = add_command(
        "sql", "Query the warehouse's raw tables and models by name."
    )
    sql_parser.add_argument("query")
    _add_result_options(sql_parser)
    add_command(
        "register", "Enter the stored models in Spark's catalog, for reporting tools."
    )
    add_command("release", "Free a warehouse whose run was killed.")
    for maintenance_parser in (
        add_command(
            "compact", "Fold the many batches of a table into few large files."
        ),
        add_command("unused", "List the paths that a table no longer needs."),
    ):
        maintenance_parser.add_argument("layer")
        maintenance_parser.add_argument("table")
    return parser


def _add_warehouse_options(parser: ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--warehouse", required=required, help="root folder of the warehouse"
    )
    parser.add_argument(
        "--schema",
        type=_parse_route,
        action="append",
        metavar="LAYER=NAME",
        help="route a layer",
    )
    parser.add_argument(
        "--default-schema", help="schema of the layers that are not routed"
    )


def _add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="new folder for the whole result, as Parquet")
    parser.add_argument(
        "--show", type=int, default=70, help="rows of the result to print"
    )


def _add_job_options(parser: ArgumentParser, job: Callable) -> None:
    """Derive CLI options from the job's signature, so the two stay in sync."""
    is_streaming = "feed" in inspect.signature(job).parameters
    parser.add_argument(
        "--source",
        required=is_streaming,
        help="folder of the raw tables; without it, the warehouse's tables are read",
    )
    if is_streaming:
        parser.add_argument(
            "--every", help="keep running, with a batch every e.g. '1 minute'"
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="spread a backlog over batches"
        )
    for param in _get_job_parameters(job):
        is_required = param.name in REQUIRED_PARAMETERS
        parser.add_argument(
            "--" + param.name.replace("_", "-"),
            default=SCHEDULED_DEFAULTS.get(param.name, param.default),
            required=is_required,
            help=None if is_required else "default: %(default)s",
            **_OPTION_KWARGS_BY_TYPE[param.annotation],
        )
    _add_result_options(parser)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    common_params = ("spark", "source", "warehouse", "feed")
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.name not in common_params
    ]


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse | None:
    if not args.warehouse:
        return None
    if not (args.schema or args.default_schema):
        return Warehouse(spark, args.warehouse)
    schemas = dict(args.schema or ())
    return Warehouse(
        spark, args.warehouse, schemas, args.default_schema or DEFAULT_SCHEMA
    )


def _run_job(
    job: Callable, spark: SparkSession, warehouse: Warehouse | None, args: Namespace
) -> DataFrame:
    kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(job)
    }
    params = inspect.signature(job).parameters
    if "warehouse" in params:
        kwargs["warehouse"] = warehouse
    if "feed" in params:
        kwargs["feed"] = FeedConfig(args.files_per_batch, args.every)
    return job(spark, args.source or warehouse, **kwargs)


def _output_result(result: DataFrame, args: Namespace) -> int:
    """Print and optionally write the result, computing it only once. Return the exit status."""
    if args.output:
        result.write.parquet(args.output)
        result = result.sparkSession.read.parquet(args.output)
    if args.command not in FAILURE_CONDITIONS:
        result.show(args.show, truncate=40)
        return 0
    result.persist()
    try:
        result.show(args.show, truncate=40)
        return 0 if result.filter(FAILURE_CONDITIONS[args.command]).isEmpty() else 1
    finally:
        result.unpersist()

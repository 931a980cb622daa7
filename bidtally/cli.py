"""Command-line interface. Each job is a subcommand whose options are derived from its function signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from bidtally.functions.sampling import SampleRates
from bidtally.hours import Hours
from bidtally.jobs import JOBS
from bidtally.operators.checks import CheckFailed
from bidtally.plans.runs.daily import daily_aggregates_run
from bidtally.plans.runs.hourly import hourly_aggregates_run
from bidtally.plans.runs.tasks import FAILED, WAITING
from bidtally.session import build_session, scratch_space
from bidtally.sources.inputs import Inputs
from bidtally.sources.schemas import INPUT_TABLES, InputTable
from bidtally.streaming.deliveries import Pace

EXIT_NOT_READY = 3
EXIT_CHECK_FAILED = 4

# Required on the command line because the job functions' defaults are only suitable for trial runs.
REQUIRED_OPTIONS = (
    "warehouse",
    "run_day",
    "run_days",
    "mark",
    "first_scored_day",
    "reruns",
    "days",
    "dated_rates",
)

log = logging.getLogger(__name__)


def hours(text: str) -> Hours:
    """Parse ``FIRST`` or ``FIRST..LAST``, where the bounds are either days or hours."""
    bounds = text.split("..")
    hour_range = (
        Hours.between(*bounds)
        if "T" in text
        else Hours.between_days(*map(date.fromisoformat, bounds))
    )
    if not hour_range:
        raise argparse.ArgumentTypeError(f"{text} ends before it begins")
    return hour_range


def rates(text: str) -> SampleRates:
    """Parse ``RATE``, optionally followed by ``,HOUR=RATE`` for each rate change."""
    initial, *changes = text.split(",")
    return SampleRates(
        float(initial),
        {hour: float(rate) for hour, rate in (pair.split("=") for pair in changes)},
    )


def rows_per_hour(text: str) -> int | dict[str, int]:
    """Parse ``ROWS`` or a comma-separated list of ``TABLE=ROWS`` pairs."""
    if "=" not in text:
        return int(text)
    return {
        table: int(row_count)
        for table, row_count in (pair.split("=") for pair in text.split(","))
    }


def input_table(name: str) -> InputTable:
    """Look up an input table by name. The table must have hour and day columns."""
    if name not in INPUT_TABLES or not INPUT_TABLES[name].day:
        raise ValueError(name)
    return INPUT_TABLES[name]


def rerun(text: str) -> tuple[datetime, ...]:
    """Parse ``HOUR@AFTER`` into a tuple of datetimes."""
    return tuple(map(datetime.fromisoformat, text.split("@")))


OPTIONS = {
    "folder": {"help": "folder of the input tables"},
    "root": {"help": "folder of the event files"},
    "namespace": {"help": "catalog schema"},
    "warehouse": {"help": "folder of the tables that the jobs write"},
    "hours": {
        "type": hours,
        "help": "such as 2024-04-01T02, 2024-04-01T02..2024-04-01T09 or 2024-04-01",
    },
    "rate": {
        "type": rates,
        "help": "inverse sample rate, such as 10 or 10,2024-04-02T06=12.5",
    },
    "dated_rates": {
        "type": rates,
        "help": "the inverse sample rates as now known, such as 10,2024-04-02T06=12.5",
    },
    "table_name": {"help": "name of a table in the warehouse"},
    "min_rows": {
        "type": rows_per_hour,
        "help": "rows needed per hour: one number, or TABLE=ROWS,...",
    },
    "threshold": {"type": int, "help": "rows needed per hour"},
    "thresholds": {"type": int, "nargs": "+", "help": "rows needed per hour"},
    "table": {"type": input_table, "help": "name of an input table"},
    "reload": {"action": "store_true", "help": "run finished tasks again"},
    "null_safe": {"action": "store_true", "help": "let keys with a null match"},
    "reruns": {
        "type": rerun,
        "nargs": "+",
        "help": "HOUR@AFTER: run HOUR again once AFTER is loaded",
    },
    "now": {
        "type": datetime.fromisoformat,
        "help": "the current time with its zone (default: the clock)",
    },
    "today": {
        "type": date.fromisoformat,
        "help": "the current day in UTC (default: the clock)",
    },
    **dict.fromkeys(
        ("day", "run_day", "first_scored_day"), {"type": date.fromisoformat}
    ),
    **dict.fromkeys(("days", "run_days"), {"type": date.fromisoformat, "nargs": "+"}),
    **dict.fromkeys(("mark", "arrived_since"), {"type": datetime.fromisoformat}),
    **dict.fromkeys(("count", "keep_days", "recent_days"), {"type": int}),
    **dict.fromkeys(("deviation", "min_share", "tolerance"), {"type": float}),
    "periods": {"type": int, "nargs": "+", "help": "numbers of days to keep"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "bidtally", description="Warehouse jobs of an ad exchange."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return an exit code for the scheduler: 0, ``EXIT_NOT_READY`` or ``EXIT_CHECK_FAILED``."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    output_path = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bidtally").setLevel(logging.INFO)
    spark = spark or build_session()
    with scratch_space(spark):
        return _run_job(spark, job, options, output_path)


def _run_job(
    spark: SparkSession, job: Callable, options: dict, output_path: str | None
) -> int:
    try:
        result = job(spark, **_build_job_arguments(spark, job, options))
    except CheckFailed as error:
        log.error("stopped by a fatal check: %s", error)
        return EXIT_CHECK_FAILED
    if isinstance(result, bool):
        print("ready" if result else "not ready")
        return 0 if result else EXIT_NOT_READY
    if not isinstance(result, DataFrame):
        print(*result, sep="\n")
    elif output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)
    return (
        _get_exit_code(result)
        if job in (hourly_aggregates_run, daily_aggregates_run)
        else 0
    )


def _get_exit_code(run_report_df: DataFrame) -> int:
    statuses = {
        status for (status,) in run_report_df.select("status").distinct().collect()
    }
    return (
        EXIT_CHECK_FAILED
        if FAILED in statuses
        else EXIT_NOT_READY if WAITING in statuses else 0
    )


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    signature = inspect.signature(job)
    for name, parameter in list(signature.parameters.items())[1:]:
        if name == "source":
            source_group = subparser.add_mutually_exclusive_group(required=True)
            source_group.add_argument("--folder", **OPTIONS["folder"])
            source_group.add_argument(
                "--namespace", help="catalog schema of the input tables or their views"
            )
        elif name == "pace":
            subparser.add_argument("--files-per-delivery", type=int)
            subparser.add_argument(
                "--every",
                help="keep running, and look for new files this often, as in '5 minutes'",
            )
        else:
            has_trial_default = name in REQUIRED_OPTIONS or isinstance(
                parameter.default, Hours
            )
            required = has_trial_default or (
                parameter.default is parameter.empty and name != "today"
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}", required=required, **OPTIONS[name]
            )
    if signature.return_annotation == DataFrame.__name__:
        subparser.add_argument(
            "--output",
            help="write the result to this new folder as Parquet, in place of showing it",
        )


def _build_job_arguments(spark: SparkSession, job: Callable, options: dict) -> dict:
    parameters = inspect.signature(job).parameters
    now = datetime.now(timezone.utc)
    if "source" in parameters:
        folder = options.pop("folder", None)
        namespace = options.pop("namespace", None)
        options["source"] = (
            Inputs.from_folder(spark, folder)
            if folder
            else Inputs.from_namespace(spark, namespace)
        )
    if "pace" in parameters:
        options["pace"] = Pace(
            options.pop("files_per_delivery", None), options.pop("every", None)
        )
    time_defaults = {"now": now, "today": now.date()}
    return {
        name: value for name, value in time_defaults.items() if name in parameters
    } | options

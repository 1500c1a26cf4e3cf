"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

from salestally.functions.rules import Codes
from salestally.models import customers as customer_models
from salestally.models import orders as order_models
from salestally.models import pace as pace_models
from salestally.models import targets as target_models
from salestally.periods import Period, as_date
from salestally.plans import (
    arranged_source,
    audits,
    change_ledger,
    closures,
    corrections,
    customers,
    daily_run,
    databases,
    estimates,
    exports,
    extracts,
    feed,
    history,
    holidays,
    integrity,
    matching,
    names,
    pace,
    reconciliations,
    scorecards,
    settlement,
    stored_totals,
    targets,
    tracking,
    trends,
    year_to_date,
)
from salestally.session import build_session, tune_shuffle_partitions
from salestally.sources.connection import Database
from salestally.sources.tables import SourceTables
from salestally.streaming import bookings
from salestally.streaming import sales as live_sales
from salestally.streaming import tracking as live_tracking
from salestally.streaming.inbox import Inbox

JOB_MODULES = (
    daily_run,
    scorecards,
    year_to_date,
    feed,
    extracts,
    exports,
    history,
    stored_totals,
    change_ledger,
    databases,
    arranged_source,
    holidays,
    closures,
    targets,
    names,
    pace,
    trends,
    customers,
    settlement,
    tracking,
    integrity,
    audits,
    corrections,
    reconciliations,
    matching,
    estimates,
    pace_models,
    order_models,
    customer_models,
    target_models,
    live_sales,
    bookings,
    live_tracking,
)


def _database(path: str) -> Database:
    """Load connection settings from a JSON file, which keeps passwords out of the process list."""
    properties = json.loads(Path(path).read_text("utf-8"))
    url = properties.pop("url")
    read_only = properties.pop("read_only", False)
    return Database(url, properties, read_only)


def _codes(path: str) -> Codes:
    """Load code lists from a JSON file. Omitted fields keep their defaults."""
    return Codes(**json.loads(Path(path).read_text("utf-8")))


def _holiday_rules(path: str) -> holidays.HolidayRules:
    """Load holiday rules from a JSON array of objects with ``HolidayRule`` fields."""
    return [
        holidays.HolidayRule(**rule)
        for rule in json.loads(Path(path).read_text("utf-8"))
    ]


# Maps a parameter's type annotation to its argparse settings.
OPTION_TYPES = {
    "str": {},
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "float": {"type": float},
    "Decimal": {"type": Decimal},
    "DateLike": {"type": as_date, "metavar": "DATE"},
    "Holidays": {"type": as_date, "metavar": "DATE", "nargs": "*"},
    "Database": {"type": _database, "metavar": "JSON_FILE"},
    "Codes": {"type": _codes, "metavar": "JSON_FILE"},
    "HolidayRules": {"type": _holiday_rules, "metavar": "JSON_FILE"},
    "Sequence[str]": {"metavar": "COLUMN", "nargs": "*"},
    "Inbox": {"metavar": "INBOX_DIR"},
}


def discover_jobs() -> dict[str, Callable]:
    """Return the jobs by name: public functions in the job modules whose first parameter is ``spark``."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="salestally", description="Sales-performance reporting on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="NEW_DIR", help="write the whole result there as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print if it is not saved",
        )
    return parser


def _get_default_dates() -> dict[str, date]:
    """Return the default date arguments for scheduled jobs, relative to today."""
    today = date.today()
    ytd_period = Period.year_to_date(today - timedelta(days=1))
    return {
        "run_date": today,
        **dict.fromkeys(("first_day", "ytd_first_day"), ytd_period.first),
        **dict.fromkeys(("last_day", "ytd_last_day"), ytd_period.last),
    }


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    # Scheduled jobs must never default to a hard-coded date: derive it from today or make the option required.
    is_fixed_date = isinstance(parameter.default, date) or parameter.name == "year"
    default = _get_default_dates().get(
        parameter.name, parameter.empty if is_fixed_date else parameter.default
    )
    required = default is parameter.empty
    display_default = (
        " ".join(map(str, default)) if isinstance(default, tuple) else default
    )
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=required,
        default=default,
        help=None if required or default is None else f"default: {display_default}",
        **OPTION_TYPES[parameter.annotation.removesuffix(" | None")],
    )
    if parameter.annotation == "Inbox":
        subparser.add_argument(
            "--poll-seconds",
            type=int,
            help="keep running, and look for new files this often",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then save or display its result."""
    options = vars(build_parser().parse_args(argv))
    job_name, save_path, num_rows = (
        options.pop(key) for key in ("job", "save", "show")
    )
    if "inbox" in options:
        options["inbox"] = Inbox(
            options["inbox"], poll_seconds=options.pop("poll_seconds")
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"salestally {job_name}")
    if "source_dir" in options:
        tune_shuffle_partitions(
            spark, SourceTables(spark, options["source_dir"]).largest_size()
        )
    result_df = discover_jobs()[job_name](spark, **options)
    if result_df is None:
        return
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=False)

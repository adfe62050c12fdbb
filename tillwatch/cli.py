"""Command-line interface for daily runs, backfills, individual jobs and streaming jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.fleet import BURN_RATE_DAYS, FleetSettings
from tillwatch.models.callouts import Crews
from tillwatch.plans import (
    daily,
    feeds,
    fleet,
    history,
    incremental,
    issues,
    learning,
    scheduling,
    series,
)
from tillwatch.session import build_session
from tillwatch.sinks.history_store import HistoryStore
from tillwatch.sources.inputs import FileInputs, Inputs, TableInputs
from tillwatch.sources.store_inputs import StoreInputs
from tillwatch.streaming.burn_rates import BurnRates
from tillwatch.streaming.feeds import (
    FeedJoin,
    HistoryIngest,
    LatestStock,
    LowStockAlerts,
)
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.readings import WeeklyStockLevels
from tillwatch.streaming.receipts import ReceiptErrorCounts
from tillwatch.streaming.usage import UsageGrowth

STREAMS: dict[str, Callable[[Inputs, str], StreamJob]] = {
    "history_ingest": lambda inputs, path: HistoryIngest(
        inputs.spark, path, inputs.table("level_history"), inputs.aliases()
    ),
    "feed_join": lambda inputs, path: FeedJoin(inputs.spark, path, inputs.aliases()),
    "latest_stock": lambda inputs, path: LatestStock(
        inputs.spark, path, inputs.aliases()
    ),
    "low_stock_alerts": lambda inputs, path: LowStockAlerts(
        inputs.spark, path, inputs.aliases()
    ),
    "receipt_error_counts": lambda inputs, path: ReceiptErrorCounts(inputs.spark, path),
    "burn_rates": lambda inputs, path: BurnRates(inputs.spark, path, inputs.settings),
    "usage_growth": lambda inputs, path: UsageGrowth(
        inputs.spark, path, inputs.settings
    ),
    "weekly_stock_levels": lambda inputs, path: WeeklyStockLevels(inputs.spark, path),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Map job names to the public ``tillwatch.plans`` functions that take ``source`` and return a DataFrame."""
    return {
        name: function
        for module in (
            daily,
            incremental,
            history,
            feeds,
            issues,
            series,
            fleet,
            scheduling,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("return") == "DataFrame"
        and "source" in function.__annotations__
    }


def _build_inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    settings = FleetSettings.tuned(
        dict(args.capacity), dict(args.reserve), args.burn_rate_days
    )
    return (FileInputs if args.raw_files else TableInputs)(spark, args.input, settings)


def _container_value(text: str) -> tuple[str, float]:
    name, _, value = text.partition("=")
    return name, float(value)


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    run_class = incremental.IncrementalRun if args.incremental else daily.DailyRun
    run_class(_build_inputs(spark, args), args.run_time, args.output).run().show(
        truncate=False
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    store = history.catch_up(
        _build_inputs(spark, args), args.output, args.days_per_load
    )
    print(f"{len(store.merged_days())} day(s) of feeds are in the history")


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.name]
    job_params = inspect.signature(job).parameters
    if "run_time" in job_params and args.run_time is None:
        raise SystemExit(f"{args.name} needs --run-time")
    if args.from_store and args.output is None:
        raise SystemExit("--from-store needs --output")
    inputs = _build_inputs(spark, args)
    if args.from_store:
        inputs = StoreInputs(inputs, HistoryStore(spark, args.output))
    available_kwargs = {
        "run_time": args.run_time,
        "output_dir": args.output,
        "settings": inputs.settings,
    }
    available_kwargs["crews"] = Crews(stops_per_day=args.stops_per_day)
    result = job(
        spark,
        inputs,
        **{
            name: available_kwargs[name]
            for name in available_kwargs.keys() & job_params
        },
    )
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()


def _differences(spark: SparkSession, args: argparse.Namespace) -> None:
    column_mapping = dict(pair.rsplit("=", 1) for pair in args.rename)
    series.own_table_differences(
        spark, args.input, args.table, column_mapping, dict(args.capacity)
    ).write.parquet(args.result)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = STREAMS[args.name](
        _build_inputs(spark, args), f"{args.output}/streams/{args.name}"
    )
    job.start(args.inbox, args.every).awaitTermination()
    job.result().show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    run_time_kwargs = {
        "type": datetime.fromisoformat,
        "help": "such as 2022-02-07T08:00",
    }
    container_kwargs = {
        "action": "append",
        "type": _container_value,
        "metavar": "NAME=VALUE",
    }

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=help_text, description=help_text)
        sub.set_defaults(run=handler)
        sub.add_argument("--input", required=True, help="the folder with the inputs")
        sub.add_argument(
            "--output", required=handler is not _job, help="the folder for what is kept"
        )
        sub.add_argument(
            "--raw-files", action="store_true", help="the inputs are CSV files"
        )
        sub.set_defaults(capacity=[], reserve=[], burn_rate_days=BURN_RATE_DAYS)
        if handler in (_daily, _job):
            sub.add_argument(
                "--capacity", help="such as qtr=1200; repeatable", **container_kwargs
            )
            sub.add_argument(
                "--reserve", help="such as lum9=150; repeatable", **container_kwargs
            )
            sub.add_argument(
                "--burn-rate-days", type=int, help="how far burn rates reach back"
            )
        return sub

    sub = add_command("daily", _daily, "merge one day's feeds and publish all reports")
    sub.add_argument("--run-time", required=True, **run_time_kwargs)
    sub.add_argument(
        "--incremental",
        action="store_true",
        help="work from summaries; skip the all-time CSVs",
    )

    sub = add_command(
        "backfill", _backfill, "merge all waiting days of feeds into the history"
    )
    sub.add_argument("--days-per-load", type=int, default=history.DAYS_PER_LOAD)

    sub = add_command("job", _job, "run one job")
    sub.add_argument(
        "name",
        choices=discover_jobs(),
        metavar="NAME",
        help="a name from the list command",
    )
    sub.add_argument("--run-time", **run_time_kwargs)
    sub.add_argument(
        "--stops-per-day", type=int, help="the extra stops that callout_plan may use"
    )
    sub.add_argument(
        "--from-store", action="store_true", help="read the history that --output keeps"
    )
    sub.add_argument(
        "--result", help="a new folder for the result; otherwise its top is shown"
    )

    sub = add_command("stream", _stream, "run or resume a streaming job")
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument(
        "--inbox", required=True, help="the folder that deliveries arrive in"
    )
    sub.add_argument(
        "--every", help="keep polling at this interval, such as '5 minutes'"
    )

    sub = subparsers.add_parser(
        "differences", help="work out the changes in a long table of your own"
    )
    sub.set_defaults(run=_differences)
    sub.add_argument("table", help="its name; the input folder holds <table>.parquet")
    sub.add_argument("--input", required=True, help="the folder with the table")
    sub.add_argument("--result", required=True, help="a new folder for the result")
    sub.add_argument(
        "--rename", action="append", default=[], metavar="OLD=NEW", help="repeatable"
    )
    sub.add_argument(
        "--capacity",
        required=True,
        help="such as beans=1200; repeatable",
        **container_kwargs,
    )

    subparsers.add_parser("list", help="list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
    else:
        logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
        logging.getLogger(__package__).setLevel(logging.INFO)
        args.run(build_session(), args)

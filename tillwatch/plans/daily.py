"""The daily pipeline, plus a standalone job for each of its outputs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwatch.fleet import (
    CASH,
    CASHLESS,
    DEVICE_CLASSES,
    STANDARD_SETTINGS,
    DeviceClass,
    FleetSettings,
)
from tillwatch.operators import forecast, growth, history, issues, reports
from tillwatch.operators.receipts import get_receipt_errors
from tillwatch.operators.schedule import (
    attach_schedule,
    attach_service_days,
    next_service_dates,
)
from tillwatch.operators.series import LevelSeries
from tillwatch.operators.work_orders import parse_open_work_orders
from tillwatch.plans import DEFAULT_RUN_TIME
from tillwatch.plans.history import merge_days
from tillwatch.schemas import INPUT_TABLES, READINGS
from tillwatch.session import (
    checkpoint,
    literal_table,
    scratch_folder,
    run_concurrently,
)
from tillwatch.sinks.history_store import HistoryStore
from tillwatch.sinks.reports import OutputFolder, Report
from tillwatch.sources.inputs import Inputs, Source, open_inputs, get_settings

# Default trial settings: larger cash containers, different reserves and a two-week burn-rate window.
TRIAL_SETTINGS = FleetSettings.tuned(
    capacities={"qtr": 1200, "cv": 400, "bnv": 15000, "stack5": 300},
    reserves={"nickle": 100, "bnv": 3000, "stack6": 25, "lum9": 150},
    burn_rate_days=14,
)


class RunDay:
    """Lazily built DataFrames for a single run. Nothing is published or stored.

    They are derived from the input history plus the run date's feed files.
    """

    def __init__(
        self, inputs: Inputs, run_time: datetime, settings: FleetSettings | None = None
    ):
        self.inputs = inputs
        self.settings = settings or inputs.settings
        self.run_time = run_time
        self.date = run_time.date()

    @property
    def schedule(self) -> DataFrame:
        return self.inputs.table("device_schedule")

    @cached_property
    def feed_readings(self) -> DataFrame:
        return checkpoint(self.inputs.feed_readings([self.date]))

    @cached_property
    def history(self) -> DataFrame:
        return history.merge_history(
            self.inputs.table("level_history"), self.feed_readings
        )

    def series_of(self, readings: DataFrame, **series_options) -> LevelSeries:
        containers = self.settings.containers
        days = self.settings.burn_rate_days
        return LevelSeries(readings, containers, burn_rate_days=days, **series_options)

    @cached_property
    def series(self) -> LevelSeries:
        if self.inputs.has_merged(self.date):
            return self.inputs.series(
                self.settings.containers, self.settings.burn_rate_days
            )
        return self.series_of(self.history)

    @cached_property
    def dashboard_series(self) -> LevelSeries:
        with_service_days = attach_service_days(self.history, self.schedule)
        return self.series_of(
            with_service_days, carried=["service_days"], by_range=True
        )

    @cached_property
    def readings(self) -> DataFrame:
        deduplicated = history.first_readings(self.history)
        return history.fill_missing_notes(deduplicated).select(*READINGS.names)

    @cached_property
    def issues(self) -> DataFrame:
        """Open issues, left unmaterialized so each report joins only the text and machines it needs."""
        return open_issues(self.inputs, self.run_time)

    @property
    def next_dates(self) -> DataFrame:
        return next_service_dates(self.inputs.table("service_calendar"), self.run_time)

    @cached_property
    def outlook(self) -> DataFrame:
        return forecast.build_service_outlook(
            self.series, self.schedule, self.next_dates
        )

    @cached_property
    def flags(self) -> DataFrame:
        return forecast.filter_needs_service(self.outlook)

    def history_export(self) -> DataFrame:
        return attach_schedule(self.readings, self.schedule)

    def monthly_report(self) -> DataFrame:
        return reports.monthly_report(self.readings, self.schedule, self.date)

    def daily_report(self, device_class: DeviceClass) -> DataFrame:
        return reports.daily_report(
            self.readings,
            self.schedule,
            self.issues,
            self.flags,
            self.date,
            device_class,
        )

    def dashboard_extract(self) -> DataFrame:
        return reports.dashboard_extract(
            self.dashboard_series, self.schedule, self.issues
        )

    def growth_report(self) -> DataFrame:
        weekly_usage = growth.compute_weekly_usage(
            self.series.changes(), self.settings.containers
        )
        return growth.growth_report(weekly_usage, self.schedule)


class DailyRun(RunDay):
    """A run that persists its history in ``output_dir`` and publishes every report from it.

    The input history seeds the store on the first run; after that, the store is the source of truth.
    Every write either overwrites its report or inserts only missing keys, so a run is idempotent and
    can be restarted after an interruption at any point.
    """

    def __init__(self, inputs: Inputs, run_time: datetime, output_dir: str):
        super().__init__(inputs, run_time)
        self.output = OutputFolder(output_dir, self.date)
        self.store = HistoryStore(inputs.spark, output_dir)

    @cached_property
    def schedule(self) -> DataFrame:
        return self.store.renamed(super().schedule).drop("former_station")

    @cached_property
    def readings(self) -> DataFrame:
        return self.store.readings()

    @property
    def history(self) -> DataFrame:
        return self.readings

    @property
    def series(self) -> LevelSeries:
        """The dashboard series, reused so the flags, dashboard and growth report share one shuffle."""
        return self.dashboard_series

    @cached_property
    def issues(self) -> DataFrame:
        return checkpoint(self.store.renamed(super().issues).drop("former_station"))

    @cached_property
    def flags(self) -> DataFrame:
        return checkpoint(super().flags)

    def run(self) -> DataFrame:
        """Merge the run date's feeds, publish the reports, and return the row counts written."""
        spark = self.inputs.spark
        self._check_inputs()
        merge = partial(merge_days, self.inputs, self.store, [self.date])
        run_concurrently(spark, [merge, lambda: self.issues])
        return literal_table(
            spark,
            self._publish_all(),
            "output_name string, row_count long, dated_rows long",
        )

    def _publish_all(self) -> list[tuple]:
        output = self.output

        def publish_series_reports() -> list[tuple]:
            dashboard = output.dashboard_extract.sized_for(
                self.inputs.spark, self.series.max_levels
            )
            with self.series.kept():
                return self._together(
                    partial(
                        self._publish,
                        "dashboard_extract",
                        dashboard,
                        self.dashboard_extract,
                    ),
                    partial(
                        self._publish,
                        "growth_report",
                        output.growth_report,
                        self.growth_report,
                    ),
                    self._publish_daily_reports,
                )

        return self._together(
            publish_series_reports,
            partial(
                self._publish,
                "history_export",
                output.history_export,
                self.history_export,
            ),
            partial(
                self._publish,
                "monthly_report",
                output.monthly_report,
                self.monthly_report,
            ),
        )

    def _publish(
        self, name: str, report: Report, rows: Callable[[], DataFrame]
    ) -> list[tuple]:
        return [_publish_and_count(name, report, rows())]

    def _publish_daily_reports(self) -> list[tuple]:
        specs = [
            (
                f"daily_report_{c.name}",
                self.output.daily_report(c),
                self.daily_report(c),
            )
            for c in DEVICE_CLASSES
        ]
        return run_concurrently(
            self.inputs.spark, (partial(_publish_and_count, *spec) for spec in specs)
        )

    def _together(self, *steps: Callable[[], list[tuple]]) -> list[tuple]:
        return [
            count
            for counts in run_concurrently(self.inputs.spark, steps)
            for count in counts
        ]

    def _check_inputs(self) -> None:
        is_first_run = not self.store.loads()
        self.inputs.check(
            name for name in INPUT_TABLES if is_first_run or name != "level_history"
        )


def _publish_and_count(
    name: str, report: Report, rows: DataFrame
) -> tuple[str, int, int | None]:
    """Publish a report, counting rows during the write to avoid a second scan.

    Retried tasks are counted only once.
    """
    metrics = [F.count("*").alias("rows")]
    if "reading_date" in rows.columns:
        metrics.append(F.count("reading_date").alias("dated"))
    observation = Observation()
    report.publish(rows.observe(observation, *metrics))
    return name, observation.get["rows"], observation.get.get("dated")


def open_issues(inputs: Inputs, run_time: datetime) -> DataFrame:
    """Build service issues from the latest receipt and work-order exports."""
    errors = get_receipt_errors(inputs.current("receipt_events"))
    locations = inputs.table("location_map")
    orders = parse_open_work_orders(
        inputs.current("work_orders"), locations, run_time.year
    )
    return issues.build_service_issues(errors, orders, run_time.date())


def _build_daily_tables(
    spark: SparkSession, source: Source, run_time: datetime
) -> RunDay:
    return RunDay(open_inputs(spark, source), run_time)


def output_folder(
    spark: SparkSession, output_dir: str | None, run_time: datetime
) -> OutputFolder:
    """Return a run's output locations under ``output_dir``, defaulting to a new scratch directory."""
    return OutputFolder(output_dir or scratch_folder(spark, "output"), run_time.date())


def daily_run(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the day's feeds into the history, publish all six reports and count their rows."""
    root = output_folder(spark, output_dir, run_time).root
    return DailyRun(open_inputs(spark, source), run_time, root).run()


def history_export(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish all readings with their current service days as CSV, and read them back."""
    df = _build_daily_tables(spark, source, run_time).history_export()
    return output_folder(spark, output_dir, run_time).history_export.publish(df)


def monthly_report(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the readings for the run month, leaving other months' reports unchanged."""
    df = _build_daily_tables(spark, source, run_time).monthly_report()
    return output_folder(spark, output_dir, run_time).monthly_report.publish(df)


def daily_report_cash(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the run date's levels, issues and service flags for cash machines."""
    df = _build_daily_tables(spark, source, run_time).daily_report(CASH)
    return output_folder(spark, output_dir, run_time).daily_report(CASH).publish(df)


def daily_report_cashless(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the run date's stock, issues and service flags for cashless machines."""
    df = _build_daily_tables(spark, source, run_time).daily_report(CASHLESS)
    return output_folder(spark, output_dir, run_time).daily_report(CASHLESS).publish(df)


def dashboard_extract(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the long-format dashboard table: cleaned series, burn rates and open issues.

    The returned DataFrame is not materialized, so any action recomputes it. A persisted copy would be
    larger than the extract, and reading the CSV back can't distinguish the string ``NA`` from null.
    """
    tables = _build_daily_tables(spark, source, run_time)
    df = tables.dashboard_extract()
    report = output_folder(spark, output_dir, run_time).dashboard_extract
    report.sized_for(spark, tables.dashboard_series.max_levels).publish(df)
    return df


def growth_report(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each machine's last four weeks of usage, with growth and the six-week trend."""
    df = checkpoint(_build_daily_tables(spark, source, run_time).growth_report())
    output_folder(spark, output_dir, run_time).growth_report.publish(df)
    return df


def service_issues(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each machine's open receipt error and work orders."""
    return open_issues(open_inputs(spark, source), run_time)


def service_outlook(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return every current level with its threshold, to show borderline levels and missing thresholds."""
    return _build_daily_tables(spark, source, run_time).outlook


def service_forecast(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the containers forecast to run out or fill up before their next scheduled visit."""
    return forecast.filter_needs_service(service_outlook(spark, source, run_time))


def flagged_devices_by_container(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build crew pick lists by grouping flagged machines by class and container."""
    return forecast.devices_by_container(service_forecast(spark, source, run_time))


def pick_list_pages(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Paginate pick lists at 50 machines per page, for fleets whose lists are too large for one row."""
    return forecast.paginate_pick_lists(service_forecast(spark, source, run_time))


def visit_load_list(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute the quantities to deliver and collect at each station's next visit."""
    flagged = service_forecast(spark, source, run_time)
    return forecast.compute_visit_loads(flagged, get_settings(source).containers)


def service_flag_changes(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compare the run date's service flags with the previous day's, recomputed from stored history."""
    tables = _build_daily_tables(spark, source, run_time)
    stored_series = tables.series_of(tables.inputs.table("level_history"))
    calendar = tables.inputs.table("service_calendar")
    visit_dates = next_service_dates(calendar, run_time - timedelta(days=1))
    previous_outlook = forecast.build_service_outlook(
        stored_series, tables.schedule, visit_dates
    )
    return forecast.compare_service_flags(tables.outlook, previous_outlook)


def fleet_settings_trial(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_RUN_TIME,
    output_dir: str | None = None,
    settings: FleetSettings = TRIAL_SETTINGS,
) -> DataFrame:
    """Publish the daily reports under other settings, and list the flags that this adds or drops.

    The reports go below ``settings_trial``, so those of the regular run stay as they are.
    """
    inputs = open_inputs(spark, source)
    baseline = RunDay(inputs, run_time, STANDARD_SETTINGS)
    trial = RunDay(inputs, run_time, settings)
    trial.feed_readings = baseline.feed_readings
    trial.flags = checkpoint(trial.flags)
    root = output_folder(spark, output_dir, run_time).root
    get_report = OutputFolder(f"{root}/settings_trial", trial.date).daily_report
    run_concurrently(
        spark,
        [partial(get_report(c).publish, trial.daily_report(c)) for c in DEVICE_CLASSES],
    )
    return forecast.compare_forecasts(baseline.flags, trial.flags)

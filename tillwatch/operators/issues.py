"""Combine receipt errors and work orders into one table of open service issues."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwatch.operators.rows import named_sql

# Values that identify issue types in the container column.
RECEIPT_ISSUE = "RR"
WORK_ORDER_ISSUE = "wo"

ISSUE_COLUMNS = (
    "station",
    "device",
    "issue_date",
    "issue",
    "description",
    "container",
    "date_service",
)


def tag_receipt_errors(errors: DataFrame, run_date: date) -> DataFrame:
    """Convert receipt errors to issues due on the run date."""
    issue_cols = {
        "issue_date": col("event_date"),
        "issue": lit(RECEIPT_ISSUE),
        "container": lit(RECEIPT_ISSUE),
        "date_service": lit(run_date),
    }
    return errors.withColumns(issue_cols).select(*ISSUE_COLUMNS)


def collapse_work_orders(
    orders: DataFrame, run_date: date, skip_nulls: bool = False
) -> DataFrame:
    """Aggregate work orders into one issue per machine, concatenating descriptions in file order.

    A null description makes the concatenated result null unless ``skip_nulls`` is set. The station
    and service date come from the first order.
    """

    def build_concat_sql(column: str) -> str:
        concat_sql = (
            f"listagg({column}) WITHIN GROUP (ORDER BY line_no, station NULLS LAST)"
        )
        return (
            concat_sql
            if skip_nulls
            else f"IF(count({column}) = count(*), {concat_sql}, NULL)"
        )

    agg_exprs = {
        "first": "min_by(struct(station, date_service), (line_no, station IS NULL, station))",
        "issue": build_concat_sql("short_description"),
        "description": build_concat_sql("description"),
    }
    return (
        orders.groupBy("device")
        .agg(*named_sql(agg_exprs))
        .select("*", "first.*")
        .withColumns({"issue_date": lit(run_date), "container": lit(WORK_ORDER_ISSUE)})
        .select(*ISSUE_COLUMNS)
    )


def build_service_issues(
    errors: DataFrame, orders: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per machine and issue type."""
    return collapse_work_orders(orders, run_date).unionByName(
        tag_receipt_errors(errors, run_date)
    )

from __future__ import annotations

from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import csv_line, make_df, collect_rows
from tillwatch.functions import containers, dates, text


def check(spark, column, cases: dict, data_type: str = "string") -> None:
    df = make_df(spark, f"value {data_type}", *((value,) for value in cases))
    assert dict(collect_rows(df.select("value", column.alias("result")))) == cases


def test_parse_number_extracts_first_number(spark):
    cases = {
        "$1,234.50": 1234.5,
        "5c": 5,
        "-3.5": -3.5,
        ".5": 0.5,
        "12 of 30": 12,
        "7.": 7,
    }
    check(
        spark, text.parse_number("value"), cases | dict.fromkeys(["n/a", "-", "", None])
    )


def test_parse_count_requires_full_match(spark):
    invalid = dict.fromkeys(["NA", "1e3", "12 pcs", "5.", "1,000", "7\n", "", None])
    check(spark, text.parse_count("value"), {" 300.0 ": 300, "-1": -1} | invalid)


def test_recode_values_matches_exactly_without_chaining(spark):
    recoded = text.recode_values("value", {"Quay ": "Quay", "Quay": "Harbour"})
    check(
        spark, recoded, {"Quay ": "Quay", "Quay": "Harbour", "quay": "quay", None: None}
    )


def test_split_fields_merges_or_drops_extra_fields(spark):
    merged = text.split_fields("value", " ", ["a", "b"], merge_extra=True)["b"]
    check(spark, merged, {"x y z": "y z", "x  y": " y", "x ": "", "x": None})
    check(spark, text.split_fields("value", ".", ["a", "b"])["b"], {"x.y.z": "y"})


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\r\n\\é', max_size=6), min_size=3, max_size=3),
        min_size=30,
    )
)
def test_csv_cells_round_trips_csv_writer_output(spark, records):
    lines = make_df(spark, "line string", *((csv_line(*cells),) for cells in records))
    cells = lines.filter(text.is_csv_record("line")).select(
        text.csv_cells("line").alias("cells")
    )
    parsed = cells.select(
        *(text.cell_at("cells", str(i)).alias(f"c{i}") for i in range(4))
    )
    assert collect_rows(parsed) == [
        (*(cell or None for cell in cells), None) for cells in records
    ]


def test_is_csv_record_validates_quoting_at_any_length(spark):
    valid = dict.fromkeys(
        ["", ",", '"",""""', '"' + 'a""' * 50_000 + '"', "," * 50_000], True
    )
    check(
        spark,
        text.is_csv_record("value"),
        valid | dict.fromkeys(['"a', 'a"b', '"a"b', ' "a"'], False),
    )


def test_parse_us_date_parses_prefix_only(spark):
    valid = dict.fromkeys(
        ["5/2/2022", "05/02/2022 6:15", "5/2/2022x"], date(2022, 5, 2)
    )
    invalid = dict.fromkeys(
        ["2/30/2022", "2022-05-02", " 5/2/2022", "5/2/22", "1/1/0000", "", None]
    )
    check(spark, dates.parse_us_date("value"), valid | invalid)


def test_two_digit_year_format_consumes_exactly_two_digits(spark):
    cases = {"2/7/22 Mon": date(2022, 2, 7), "1/1/70": date(2070, 1, 1), "2/7/2": None}
    cases |= {"2/9/220800": date(2022, 2, 9), "2/7/2022": date(2020, 2, 7)}
    check(spark, dates.parse_us_date("value", year_digits=2), cases)


def test_parse_us_time_ignores_time_zone(spark):
    invalid = dict.fromkeys(
        ["3/13/2022 24:00", "3/13/2022 2:3", "3/13/2022 2:30 ", "3/13/2022"]
    )
    check(
        spark,
        dates.parse_us_time("value"),
        {"3/13/2022 2:30": datetime(2022, 3, 13, 2, 30)} | invalid,
    )


def test_date_from_filename(spark):
    invalid = [
        "stacker.220231.csv",
        "stacker.220207.csv.tmp",
        "Stacker.220207.csv",
        "stackerx220207.csv",
    ]
    cases = {"stacker.220207-a.csv": date(2022, 2, 7)} | dict.fromkeys(invalid)
    check(spark, dates.date_from_filename("value", "stacker"), cases)


def test_weeks_start_on_january_first_and_index_is_continuous_across_years(spark):
    weeks = {
        date(2022, 1, 7): 1,
        date(2022, 1, 8): 2,
        date(2022, 5, 2): 18,
        date(2022, 12, 31): 53,
    }
    check(spark, dates.week_of_year("value"), weeks, "date")
    weeks_since_2022 = dates.week_index("value") - 53 * 2022
    check(spark, weeks_since_2022, {date(2021, 12, 31): 0, date(2022, 1, 1): 1}, "date")
    check(
        spark, dates.week_start("value"), {date(2022, 1, 14): date(2022, 1, 8)}, "date"
    )


def test_period_labels():
    labels = dates.PeriodLabels("220502", "2022-05-02", "2022-05", "May")
    assert dates.period_labels(date(2022, 5, 2)) == labels


def test_device_class(spark):
    cases = {"221001": "cash", "222001": "cashless", "1221": None, None: None}
    check(spark, containers.device_class("value"), cases)

"""Schema definitions for the input tables and the stored history."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillwatch.fleet import STOCK_CONTAINERS, names

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


KEY_COLUMNS = {"station": TEXT, "reading_date": DATE, "device": TEXT}
CONTAINER_COLUMNS = dict.fromkeys(names(), DOUBLE)
STOCK_COLUMNS = dict.fromkeys(names(STOCK_CONTAINERS), DOUBLE)

# Maps each stock container to the raw column that holds its count.
STOCK_CELLS = {
    "stack5": "rem_stacker5",
    "stack6": "rem_stacker6",
    "lum9": "rem_stacker9",
    "lum10": "rem_stacker10",
    "lum13": "rem_stacker13",
    "lum14": "rem_stacker14",
}
STACKER_CELLS = ("locality", "dev_id", "synchronization", *STOCK_CELLS.values())

INPUT_TABLES = {
    "level_history": schema(
        row_id=LONG, service_day=TEXT, **KEY_COLUMNS, **CONTAINER_COLUMNS
    ),
    "cash_lines": schema(file_name=TEXT, line_no=LONG, line_text=TEXT),
    "stacker_rows": schema(
        file_name=TEXT, line_no=LONG, **dict.fromkeys(STACKER_CELLS, TEXT)
    ),
    "receipt_events": schema(
        file_name=TEXT,
        modified_at=TIME,
        line_no=LONG,
        locality=TEXT,
        device=TEXT,
        event_time=TEXT,
        event_description=TEXT,
    ),
    "work_orders": schema(
        file_name=TEXT,
        modified_at=TIME,
        line_no=LONG,
        location_name=TEXT,
        device_id=TEXT,
        symptom_code=TEXT,
        short_description=TEXT,
        detailed_description=TEXT,
    ),
    "location_map": schema(location_name=TEXT, station=TEXT),
    "device_schedule": schema(device=TEXT, station=TEXT, service_day=TEXT),
    "service_calendar": schema(
        calendar_date=TEXT, weekly=TEXT, every_other=TEXT, biweekly=TEXT, triweekly=TEXT
    ),
    "station_aliases": schema(alias_name=TEXT, station=TEXT),
}

READINGS = schema(**KEY_COLUMNS, **CONTAINER_COLUMNS)
STORED_HISTORY = schema(
    **KEY_COLUMNS, **CONTAINER_COLUMNS, loaded_from=DATE, row_id=LONG
)
STATUS_TABLE = schema(service_day=TEXT, **KEY_COLUMNS, **CONTAINER_COLUMNS)

# CSV headers of the all-time status table that differ from its column names.
STATUS_TABLE_HEADERS = {
    "service_day": "Service_Day",
    "station": "Station",
    "reading_date": "Date",
    "device": "Device",
}

# Write options for every published CSV: RFC 4180 quoting, NA for null, and no trimming.
CSV_DIALECT = {
    "header": True,
    "nullValue": "NA",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Read options: empty fields, quoted or unquoted, are also parsed as null.
CSV_READ_DIALECT = {
    **CSV_DIALECT,
    "emptyValue": CSV_DIALECT["nullValue"],
    "multiLine": True,
}

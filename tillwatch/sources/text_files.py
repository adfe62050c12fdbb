"""Splittable CSV scans that preserve each record's file name and position.

Keep-first deduplication needs row positions, which Spark's CSV reader doesn't provide, and multiline
fields force that reader to process each file in a single task. These scans read plain lines instead,
so a large file is still read in parallel and each split detects its own record boundaries. Only one
summary row per split and the fragments of records that cross a block boundary are shuffled.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, isnotnull, lit, struct, when

from tillwatch.operators.groups import (
    SingleTaskGroups,
    detect_skewed_groups,
    apply_over_groups,
)
from tillwatch.operators.rows import (
    broadcast_if_small,
    broadcast_within_limit,
    named_sql,
    total_bytes,
    with_sql,
)
from tillwatch.session import checkpoint
from tillwatch.sources import csv_blocks
from tillwatch.sources.file_sets import FileSet

# Serialize the parser module with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(csv_blocks)

SPLIT_KEY = ["file_name", "split"]


class MalformedQuoteError(ValueError):
    """A CSV file has a stray or unclosed quote, which would shift all later records."""


class RecordScan:
    """Scans a set of files once so that their records can be read repeatedly.

    Records follow RFC 4180: quoted fields may span lines, and blank lines between records are
    skipped. Malformed quotes raise an error immediately. If ``is_csv`` is false, every line is a record.

    The lines are checkpointed because a rescan may produce different splits, for example after
    executors are added or removed.
    """

    def __init__(self, files: FileSet, is_csv: bool = True):
        pack = partial(csv_blocks.pack_blocks, is_csv)
        blocks_df = checkpoint(files.lines().mapInArrow(pack, csv_blocks.BLOCK_COLUMNS))
        splits_df = checkpoint(_resolve_split_offsets(blocks_df))
        offsets_df = splits_df.select(*SPLIT_KEY, "in_quotes", "before")
        first_error = F.min(when(isnotnull("fault"), struct("file_name", "fault")))
        size, error, has_fragments = splits_df.agg(
            total_bytes(offsets_df), first_error, bool_or("cuts")
        ).first()
        if error:
            raise MalformedQuoteError(
                f"record {error.fault} of {error.file_name} is ill-quoted"
            )
        self._splits = splits_df
        self._has_fragments = has_fragments
        self._blocks = (
            blocks_df.join(broadcast_within_limit(offsets_df, size), SPLIT_KEY)
            .selectExpr("*", "readings[in_quotes] AS reading")
            .selectExpr(
                *SPLIT_KEY,
                "block",
                "lines",
                "reading",
                "before + reading.before AS before",
            )
        )

    def records(self) -> DataFrame:
        """Return all records as (``file_name``, ``line_no``, ``line_text``), numbered from 1 per file."""
        return self._records_in(self._blocks)

    def headers(self) -> DataFrame:
        """Return the first record of each file without unpacking later blocks."""
        return self._records_in(self._blocks.filter("before = 0")).filter("line_no = 1")

    def numbered(self, df: DataFrame, name: str) -> DataFrame:
        """Add a global 1-based record number to rows from this scan, ordered by file name and position."""
        counts_df = self._splits.groupBy("file_name").agg(
            F.max("through").alias("size")
        )
        counts_df = counts_df.withColumn("everything", lit(True))
        totals_df = apply_over_groups(
            counts_df,
            ["everything"],
            ["file_name"],
            lambda files, groups: groups.running_sum(files, "total", "size"),
            detect_skewed_groups(counts_df, ["everything"]),
        )
        offsets_df = broadcast_if_small(
            totals_df.selectExpr("file_name", f"total - size AS {name}")
        )
        return with_sql(df.join(offsets_df, "file_name"), {name: f"{name} + line_no"})

    def _records_in(self, blocks_df: DataFrame) -> DataFrame:
        multiline_expr = r"array_join(transform(sequence(first, last), at -> string(lines[at])), '\n')"
        text_expr = (
            f"(first, last) -> IF(first = last, string(lines[first]), {multiline_expr})"
        )
        exploded_df = blocks_df.selectExpr(
            *SPLIT_KEY,
            "block",
            "before",
            "IF(reading.begins_open, 0, -1) AS head",
            "IF(reading.ends_open, size(reading.lasts) - 1, -1) AS tail",
            f"posexplode(zip_with(reading.firsts, reading.lasts, {text_expr})) AS (nth, line_text)",
        ).selectExpr(
            "*", "before + nth + 1 AS line_no", "nth IN (head, tail) AS is_fragment"
        )
        df = exploded_df.filter("NOT is_fragment").select(
            "file_name", "line_no", "line_text"
        )
        if self._has_fragments:
            merged_text = expr(
                r"listagg(line_text, '\n') WITHIN GROUP (ORDER BY split, block)"
            )
            df = df.union(
                exploded_df.filter("is_fragment")
                .groupBy("file_name", "line_no")
                .agg(merged_text)
            )
        # Every filter on the text re-evaluates this expression, so apply the regex only to the lines it
        # changes: those with a trailing carriage return, and those with invalid UTF-8 bytes, which it replaces.
        is_clean = r"is_valid_utf8(line_text) AND NOT endswith(line_text, '\r')"
        return with_sql(
            df,
            {
                "line_text": rf"IF({is_clean}, line_text, regexp_replace(line_text, '\r\\z', ''))"
            },
        )


def _resolve_split_offsets(blocks_df: DataFrame) -> DataFrame:
    """Compute each split's initial ``in_quotes`` state and its file's record counts ``before`` and ``through`` it.

    ``fault`` is the number of a record with malformed quotes, and ``cuts`` is true if any block ends mid-record.
    The windows process one row per split, so their size is bounded by the scan's task count.
    """

    def agg_per_quote_state(agg_func: str, field: str) -> str:
        return (
            f"array({agg_func}(readings[0].{field}), {agg_func}(readings[1].{field}))"
        )

    agg_exprs = {
        "flips": "sum(flips)",
        "records": agg_per_quote_state("max", "through"),
        "faults": agg_per_quote_state("min", "fault"),
        "cuts": agg_per_quote_state("bool_or", "ends_open"),
    }
    groups = SingleTaskGroups(["file_name"], ["split"])
    splits_df = groups.running_sum(
        blocks_df.groupBy(SPLIT_KEY).agg(*named_sql(agg_exprs)), "all_flips", "flips"
    )
    splits_df = with_sql(splits_df, {"in_quotes": "int((all_flips - flips) % 2)"})
    splits_df = groups.totals(
        groups.running_sum(splits_df, "through", "records[in_quotes]"),
        {"final": "max(split)"},
    )
    unclosed_record_expr = "IF(split = final AND all_flips % 2 = 1, through + 1, NULL)"
    return splits_df.selectExpr(
        "*", "through - records[in_quotes] AS before"
    ).selectExpr(
        *SPLIT_KEY,
        "in_quotes",
        "before",
        "through",
        "cuts[in_quotes] AS cuts",
        f"coalesce(before + faults[in_quotes], {unclosed_record_expr}) AS fault",
    )


def scan_lines(files: FileSet) -> DataFrame:
    """Return all lines as (``file_name``, ``line_no``, ``line_text``), numbered from 1 per file."""
    return RecordScan(files, is_csv=False).records()


def scan_records(files: FileSet) -> DataFrame:
    """Like ``scan_lines``, but for RFC 4180 records, whose quoted fields may span lines."""
    return RecordScan(files).records()

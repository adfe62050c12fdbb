"""Column functions for parsing numbers, CSV cells and fields from raw feed text."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    create_map,
    expr,
    get,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    replace,
    split,
    struct,
    substring_index,
    translate,
    try_element_at,
    when,
)

FIRST_NUMBER = r"-?(?:[0-9][0-9,]*(?:[.][0-9]+)?|[.][0-9]+)"
WHOLE_CELL_NUMBER = r"\A *-?[0-9]+(?:[.][0-9]+)? *\z"

# One RFC 4180 cell. Possessive quantifiers keep matching linear on cells of any length.
CSV_CELL = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
CSV_CELL_CONTENT = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?,'


def parse_number(cell: Column | str) -> Column:
    """Parse the first number, ignoring thousands separators: ``$1,234.50`` gives 1234.5."""
    return replace(regexp_extract(cell, FIRST_NUMBER, 0), lit(",")).try_cast("double")


def parse_count(cell: Column | str) -> Column:
    """Parse a cell containing only a plain number, optionally padded with spaces."""
    return regexp_extract(cell, WHOLE_CELL_NUMBER, 0).try_cast("double")


def note_count(counts: Iterable[Column]) -> Column:
    """Sum the per-denomination counts; the result is null if any count is null."""
    return reduce(operator.add, counts)


def recode_values(value: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace exact matches of ``mapping`` keys in a single pass; other values are unchanged."""
    if not mapping:
        return coalesce(value)
    lookup = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return coalesce(try_element_at(lookup, value), value)


def split_fields(
    text: Column | str, separator: str, fields: Sequence[str], merge_extra: bool = False
) -> Column:
    """Split a string into a struct of untrimmed fields; missing fields are null.

    Extra parts are dropped, or kept in the last field if ``merge_extra`` is set.
    """
    parts = split(text, re.escape(separator), len(fields) if merge_extra else -1)
    return struct(*(get(parts, index).alias(name) for index, name in enumerate(fields)))


def _has_no_quotes(line: Column | str) -> Column:
    """Check for the fast path: most lines have no quotes and need no regex parsing."""
    return ~contains(line, lit('"'))


def is_csv_record(line: Column | str) -> Column:
    """Check whether a string is a single, correctly quoted CSV record."""
    return _has_no_quotes(line) | regexp_like(
        line, lit(rf"\A{CSV_CELL}(?:,{CSV_CELL})*+\z")
    )


def csv_cells(line: Column | str) -> Column:
    """Split a correctly quoted CSV record into an array of cells, to be read with ``cell_at``.

    Cells after the last quote only need a plain split on commas.
    """
    head = regexp_extract(line, r'(?s)\A.*"', 0)
    tail = substring_index(line, '"', -1)
    head_cells = regexp_extract_all(concat(head, lit(",")), lit(CSV_CELL_CONTENT), 1)
    tail_cells = F.slice(split(tail, ","), 2, octet_length(tail))
    return when(_has_no_quotes(line), split(line, ",")).otherwise(
        concat(head_cells, tail_cells)
    )


def cell_at(cells_col: str, index_col: str) -> Column:
    """Return the unescaped ``csv_cells`` element at ``index_col``; null if empty or missing."""
    return expr(f"""replace(nullif(get({cells_col}, {index_col}), ''), '""', '"')""")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

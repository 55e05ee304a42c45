"""Parse CSV lines into fields using strict RFC 4180 quoting.

Spark's CSV reader silently repairs malformed quoting and applies a declared schema by position. Feed ingestion
must instead detect malformed lines and map fields to columns using each file's own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from dockledger.functions.dates import ISO_DATE, ISO_TIMESTAMP, parse_timestamp

# Missing-value markers used by spreadsheets and statistics tools.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_FIELD_CONTENT = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'
# When detecting record boundaries, only a quote at the start of a field opens a quoted value.
_TERMINATED_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,'
_WHOLE_NUMBER = r"\A-?[0-9]{1,15}(\.0)?\z"
_DECIMAL_NUMBER = r"\A-?[0-9]{1,15}(\.[0-9]++)?\z"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(line) == ""


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether a record prefix ends inside an unclosed quoted value."""
    return text.rlike(rf'\A(?:{_TERMINATED_FIELD})*+"(?:[^"]++|"")*+\z')


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip their enclosing quotes. Return null if the quoting is malformed."""
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"),
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT)),
    )


def unquote(field: Column) -> Column:
    """Unescape the doubled quotes in a field returned by ``split_fields``."""
    return replace(field, lit('""'), lit('"'))


def parse_header(line: Column) -> Column:
    """Parse a header into column names, ignoring a byte-order mark. Return null if the quoting is malformed."""
    return transform(split_fields(regexp_replace(line, r"\A\x{FEFF}", "")), unquote)


def cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``, returning null for null tokens and invalid values."""
    if data_type == "bigint":
        return when(
            text.rlike(_WHOLE_NUMBER), substring_index(text, ".", 1).try_cast("bigint")
        )
    if data_type == "double":
        return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
    if data_type in ("date", "timestamp_ntz"):
        return coalesce(
            parse_timestamp(text, ISO_DATE), parse_timestamp(text, ISO_TIMESTAMP)
        ).cast(data_type)
    return when(~text.isin(*NULL_TOKENS), text.try_cast(data_type))

"""Strict parsing of numbers in text.

A plain cast is too lenient for input validation: it accepts ``1d``, ``0x1p3``, ``Infinity`` and any padding.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    btrim,
    coalesce,
    concat,
    from_json,
    lit,
    lower,
    replace,
    transform,
    when,
)

from sparkscore.functions.numeric import finite_or_null, is_finite

# Case-sensitive markers for missing values in CSV fields.
NULL_WORDS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

INTEGER = r"\A[+-]?[0-9]++\z"
DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def trim(text: Column | str, characters: str) -> Column:
    """Remove any of ``characters`` from both ends."""
    return btrim(text, lit(characters))


def trim_line(text: Column | str) -> Column:
    """Remove leading and trailing spaces and carriage returns from a line or field."""
    return trim(text, " \r")


def csv_field(text: Column) -> Column:
    """Format a string as a CSV field, quoting it only when necessary."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def resolve_alias(name: Column, aliases: Mapping[str, str]) -> Column:
    """Map a column alias to its canonical name, leaving other names unchanged."""
    return coalesce(
        *[when(name == alias, canonical) for alias, canonical in aliases.items()], name
    )


def is_null_marker(text: Column) -> Column:
    """Check whether a CSV field represents a missing value."""
    return text.isin(*NULL_WORDS)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign. Return null on invalid input or overflow."""
    return when(text.rlike(INTEGER), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent. Return null on invalid input."""
    return when(text.rlike(DECIMAL), finite_or_null(text.try_cast("double")))


def parse_fields(
    fields: Column | str, null_markers: Sequence[str] = NULL_WORDS
) -> Column:
    """Parse an array of fields: null markers become null, other values ``parse_decimal`` rejects become non-finite.

    A dozen separate parse expressions would generate a method too large for the JIT compiler.
    """

    def parse(text: Column) -> Column:
        return when(text.rlike(DECIMAL), text.try_cast("double")).when(
            ~text.isin(*null_markers), math.nan
        )

    return transform(fields, parse)


def first_invalid_index(parsed_col: str) -> Column:
    """Return the zero-based index of the first field that ``parse_fields`` failed to parse, or null if none."""
    all_finite = is_finite(array_max(parsed_col)) & is_finite(array_min(parsed_col))
    return when(
        ~all_finite,
        array_position(transform(parsed_col, is_finite), False).cast("int") - 1,
    )


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` case-insensitively. Return null on invalid input."""
    return when(lower(text).isin("true", "false"), lower(text) == "true")


def parse_integer_list(text: Column) -> Column:
    """Parse a JSON array of integers. Return null on invalid input."""
    item = r"-?(?:0|[1-9][0-9]*+)\s*+"
    return when(
        text.rlike(rf"\A\s*\[\s*+(?:{item}(?:,\s*+{item})*+)?\]\s*\z"),
        from_json(text, "array<int>"),
    )

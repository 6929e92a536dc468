"""Parse uploaded CSV files, each a single string with its own header, into records aligned to the model's inputs.

Spark's CSV reader requires one schema for all files and cannot reject an individual file. Instead, two regular
expressions split the text into records and each record into fields. Between these steps, records are
repartitioned so that large files are parsed in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    isnotnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)

from sparkscore.functions.numeric import fill_null
from sparkscore.functions.text import (
    NULL_WORDS,
    first_invalid_index,
    parse_fields,
    resolve_alias,
)
from sparkscore.operators.cleaning import encode_sex
from sparkscore.operators.columns import record
from sparkscore.operators.joins import LookupTable
from sparkscore.runtime import checkpoint
from sparkscore.schema import FEATURES
from sparkscore.sources.tables import EXPORT_HEADERS

ACCEPTED = "accepted"

# Tokens treated as missing values and imputed as 0.
MISSING_VALUE_TOKENS = (*NULL_WORDS, "inf", "-inf")
KNOWN_HEADERS = (*FEATURES, "sex")

# Number of consecutive records kept together when a file is repartitioned.
RECORDS_PER_CHUNK = 512

# RFC 4180. A quote opens a quoted section only at the start of a field. All quantifiers are possessive,
# so matching runs in linear time without growing the stack.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\n]*+'
_NONEMPTY_RECORD = rf"(?!\n|\z){_FIELD}(?:,{_FIELD})*+"
_ENDS_INSIDE_QUOTES = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'


def _split_records(text_col: str) -> Column:
    normalized_text = replace(
        regexp_replace(text_col, r"\A\x{FEFF}", ""), lit("\r\n"), lit("\n")
    )
    return regexp_extract_all(normalized_text, lit(_NONEMPTY_RECORD), 0)


def _split_fields(raw_record: Column) -> Column:
    """Split a record into fields, preserving quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), raw_record), lit(f",({_FIELD})"), 1
    )
    return when(raw_record.contains('"'), quote_aware_fields).otherwise(
        split(raw_record, ",")
    )


def _unquote(field: Column) -> Column:
    """Strip enclosing quotes. Escaped quotes are left as is, since no known header or number contains a quote."""
    return when(
        field.startswith('"'), regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
    ).otherwise(field)


class TriageResult(NamedTuple):
    """The result of validating a set of uploads."""

    verdicts: DataFrame
    # Records from accepted uploads, numbered from 1, with the eleven features.
    records: DataFrame
    # Rejected uploads in full, with their verdict.
    refused: DataFrame


def check_uploads(uploads_df: DataFrame, export_headers: bool = False) -> DataFrame:
    """Validate each upload and return its ``verdict``, record count, missing features and unknown column count."""
    return _compute_verdicts(_parse_uploads(uploads_df, export_headers))


def triage_uploads(uploads_df: DataFrame, export_headers: bool = False) -> TriageResult:
    """Parse uploads once and split them into accepted and rejected. Missing columns, fields and values become 0."""
    parsed_df = checkpoint(_parse_uploads(uploads_df, export_headers))
    verdicts_df = _compute_verdicts(parsed_df)
    rejected_lookup = LookupTable(
        verdicts_df.filter(col("verdict") != ACCEPTED).select("upload_id", "verdict"),
        ["upload_id"],
    )
    records_df = parsed_df.filter("record_no > 0").select(
        "upload_id", "record_no", "uploaded_at", *FEATURES
    )
    return TriageResult(
        verdicts_df,
        rejected_lookup.join_to(records_df, "left_anti", salt_by="record_no"),
        rejected_lookup.join_to(uploads_df, "inner", salt_by="upload_id"),
    )


def _compute_verdicts(parsed_df: DataFrame) -> DataFrame:
    checks_df = parsed_df.groupBy("upload_id").agg(
        *[
            F.max(name).alias(name)
            for name in ("unclosed", "too_long", "not_numeric", "missing", "n_extra")
        ],
        F.max("record_no").alias("n_records"),
    )
    verdict = (
        when(col("unclosed"), "malformed")
        .when(col("n_records") == 0, "no_records")
        .when(col("too_long"), "too_many_fields")
        .when(col("not_numeric"), "not_numeric")
        .otherwise(ACCEPTED)
    )
    missing_features = [
        expr(f"IF(getbit(missing, {i}) = 1, '{name}', NULL)")
        for i, name in enumerate(FEATURES)
    ]
    detail_cols = [
        expr(f"IF(unclosed, NULL, {name}) AS {name}")
        for name in ("n_records", "missing_columns", "n_extra")
    ]
    summary_df = checks_df.withColumn(
        "missing_columns", concat_ws(",", *missing_features)
    )
    return summary_df.select("upload_id", verdict.alias("verdict"), *detail_cols)


def _parse_uploads(uploads_df: DataFrame, export_headers: bool) -> DataFrame:
    """Parse each record into features and validation flags. Record 0 is the header, present even for empty files."""
    records_df = _with_layout(
        uploads_df, EXPORT_HEADERS if export_headers else {}
    ).selectExpr(
        "upload_id",
        "uploaded_at",
        "layout",
        "posexplode_outer(records) AS (record_no, record)",
    )
    repartitioned_df = records_df.repartition(
        "upload_id", expr(f"record_no div {RECORDS_PER_CHUNK}")
    )
    fields_df = repartitioned_df.withColumn("fields", _split_fields(col("record")))
    raw_values = transform(
        "layout.positions", lambda position: trim(_field_at(position))
    )

    feature_cols = {
        name: expr(f"coalesce(numbers[{i}], 0D)") for i, name in enumerate(FEATURES)
    }
    sex_position = col("layout.sex_position")
    feature_cols["sex_num"] = when(
        sex_position > 0, encode_sex(_field_at(sex_position))
    ).otherwise(feature_cols["sex_num"])
    raw_record = fill_null("record", "")
    return fields_df.withColumn(
        "numbers", parse_fields(raw_values, MISSING_VALUE_TOKENS)
    ).select(
        "upload_id",
        "uploaded_at",
        fill_null("record_no", 0).cast("bigint").alias("record_no"),
        *[column.alias(name) for name, column in feature_cols.items()],
        (raw_record.contains('"') & raw_record.rlike(_ENDS_INSIDE_QUOTES)).alias(
            "unclosed"
        ),
        (size("fields") > col("layout.width")).alias("too_long"),
        ((col("record_no") > 0) & isnotnull(first_invalid_index("numbers"))).alias(
            "not_numeric"
        ),
        "layout.missing",
        "layout.n_extra",
    )


def _field_at(position: Column) -> Column:
    return _unquote(fill_null(get("fields", position - 1), ""))


def _with_layout(uploads_df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Add ``records`` and the header's ``layout`` struct, which is kept small because it is copied to every record.

    Positions are 1-based, with 0 meaning absent; ``sex`` has one only when used as the fallback for ``sex_num``.
    ``missing`` is a bitmask with one bit per feature.
    """
    header = coalesce(_split_fields(get("records", 0)), array())
    column_names = transform(
        header, lambda field: resolve_alias(_unquote(field), aliases)
    )
    with_headers_df = uploads_df.withColumn(
        "records", _split_records("csv_text")
    ).withColumn("names", column_names)

    position_sql = {
        name: f"int(array_position(names, '{name}'))" for name in KNOWN_HEADERS
    }
    presence_sql = position_sql | {
        "sex_num": f"{position_sql['sex_num']} + {position_sql['sex']}"
    }
    layout = record(
        positions=expr(f"array({', '.join(position_sql[name] for name in FEATURES)})"),
        sex_position=expr(
            f"IF({position_sql['sex_num']} = 0, {position_sql['sex']}, 0)"
        ),
        width=size("names"),
        missing=expr(
            " + ".join(
                f"IF({presence_sql[name]} = 0, {1 << i}, 0)"
                for i, name in enumerate(FEATURES)
            )
        ),
        n_extra=size(F.filter("names", lambda name: ~name.isin(*KNOWN_HEADERS))),
    )
    return with_headers_df.withColumn("layout", layout)

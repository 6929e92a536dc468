"""Parse unquoted applicant CSV extracts whose column layout may vary between files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_zip,
    col,
    explode_outer,
    expr,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from sparkscore.functions.numeric import fill_null
from sparkscore.functions.text import (
    INTEGER,
    first_invalid_index,
    is_null_marker,
    parse_decimal,
    parse_fields,
    parse_integer,
    resolve_alias,
    trim_line,
)
from sparkscore.operators.columns import literal_at
from sparkscore.operators.joins import LookupTable
from sparkscore.schema import MEASURES
from sparkscore.sources.tables import EXPORT_HEADERS

LINEAGE_COLUMNS = ("file_name", "line_no", "dataset")
APPLICANT_COLUMNS = ("row_id", "target", *MEASURES)

# The exported index column has no name in the header.
INDEX_HEADER = ""

# Inferred column types, from the narrowest to the widest.
COLUMN_TYPES = ("integer", "float", "text")


def _header_names() -> Column:
    """Split a header into trimmed column names, stripping any byte order mark (BOM) preserved during ingestion."""
    return transform(
        split(regexp_replace("line_text", r"\A\x{FEFF}", ""), ","), trim_line
    )


def normalize_export_headers(lines_df: DataFrame) -> DataFrame:
    """Replace the public export's column names with the canonical names in every header line."""
    aliases = {
        alias: INDEX_HEADER if name == "row_id" else name
        for alias, name in EXPORT_HEADERS.items()
    }
    normalized = array_join(
        transform(_header_names(), lambda name: resolve_alias(name, aliases)), ","
    )
    return lines_df.withColumn(
        "line_text", when(col("line_no") == 1, normalized).otherwise(col("line_text"))
    )


def parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``dataset`` and trimmed header ``names``, nulling duplicates after the first occurrence."""
    headers_df = lines_df.filter("line_no = 1").withColumn("names", _header_names())
    deduplicated_names = "transform(names, (name, i) -> IF(array_position(names, name) = i + 1, name, NULL)) AS names"
    return headers_df.selectExpr("file_name", "dataset", deduplicated_names)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each nonblank data line using its file's header. Invalid lines keep their text and get a ``reason``.

    Joins one small layout row per file to the lines so they can be parsed in their existing partitions.
    """
    positions = [
        array_position("names", name) for name in (INDEX_HEADER, *APPLICANT_COLUMNS[1:])
    ]
    layouts_df = parse_headers(lines_df).select(
        "file_name",
        "names",
        size("names").alias("width"),
        array(*positions).cast("array<int>").alias("positions"),
    )
    data_lines_df = lines_df.filter(
        (col("line_no") > 1) & (trim_line("line_text") != "")
    )
    joined_df = LookupTable(layouts_df, ["file_name"]).join_to(
        data_lines_df, "left", salt_by="line_no"
    )
    split_df = joined_df.withColumn("fields", split("line_text", ","))

    raw_values = transform(
        "positions",
        lambda position: fill_null(trim_line(get("fields", position - 1)), ""),
    )
    typed_df = split_df.withColumn("texts", raw_values).withColumns(
        {"numbers": parse_fields("texts"), "row_id": parse_integer(get("texts", 0))}
    )

    _, target, *measures = (get("numbers", i) for i in range(len(APPLICANT_COLUMNS)))
    is_unlabelled_test_row = (col("dataset") == "test") & is_null_marker(
        get("texts", 1)
    )
    error_messages = [f"{name} is not a number" for name in APPLICANT_COLUMNS]
    reason = (
        when(expr("coalesce(positions[0], 0) = 0"), "no header with an index column")
        .when(isnull("dataset"), "the file is neither training nor test data")
        .when(size("fields") != col("width"), "field count differs from the header")
        .when(isnull("row_id"), "row_id is not an integer")
        .when(
            ~(fill_null(target.isin(0, 1), False) | is_unlabelled_test_row),
            "target is not 0 or 1",
        )
        .otherwise(literal_at(error_messages, "string", first_invalid_index("numbers")))
    )
    return typed_df.withColumn("reason", reason).select(
        *LINEAGE_COLUMNS,
        "row_id",
        target.try_cast("int").alias("target"),
        *[value.alias(name) for name, value in zip(MEASURES, measures)],
        "reason",
        when(isnotnull("reason"), col("line_text")).alias("line_text"),
        "names",
        "fields",
    )


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid applicant rows from ``parse_lines``, with their lineage columns."""
    return parsed_df.filter("reason IS NULL").select(
        *LINEAGE_COLUMNS, *APPLICANT_COLUMNS
    )


def select_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines from ``parse_lines`` to quarantine, with their raw text and rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").select(
        *LINEAGE_COLUMNS, "line_text", "reason"
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest ``column_type`` for each ``dataset`` and named header column, using only valid lines.

    Null markers count as ``float``, and columns with no values default to ``float``.
    """
    # Selecting valid lines inside the generator prevents the optimizer from parsing them again in a filter.
    named_fields = when(isnull("reason"), arrays_zip("names", "fields"))
    fields_df = parse_lines(lines_df).select(
        "dataset", inline_outer(named_fields).alias("column_name", "field")
    )
    field = trim_line("field")
    is_number = is_null_marker(field) | isnotnull(parse_decimal(field))
    type_rank = when(field.rlike(INTEGER), 0).when(is_number, 1).otherwise(2)
    max_rank_df = fields_df.groupBy("dataset", "column_name").agg(
        F.max(type_rank).alias("width")
    )

    header_names_df = parse_headers(lines_df).select(
        "dataset", explode_outer("names").alias("column_name")
    )
    columns_df = header_names_df.filter(col("column_name") != INDEX_HEADER).distinct()
    column_type = get(lit(list(COLUMN_TYPES)), fill_null("width", 1)).alias(
        "column_type"
    )
    return columns_df.join(max_rank_df, ["dataset", "column_name"], "left").select(
        "dataset", "column_name", column_type
    )

"""Parse the files of an experiment-tracking directory, given as ``file_path`` and ``file_text`` columns.

<experiment_id>/meta.yaml                  experiment metadata as flat ``name: value`` lines
<experiment_id>/<run_id>/meta.yaml         run metadata in the same format
<experiment_id>/<run_id>/metrics/<name>    ``ts_ms value step`` lines
<experiment_id>/<run_id>/params/<name>     a single value
<experiment_id>/<run_id>/tags/<name>       a single value
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    isnull,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    replace,
    size,
    split,
    substring,
    when,
)

from sparkscore.functions.text import parse_decimal, parse_integer, trim_line
from sparkscore.operators.merging import last_per_key

POINT_COLUMNS = ("run_id", "metric", "ts_ms", "metric_value", "step")
RUN_COLUMNS = (
    "run_id",
    "experiment_id",
    "run_name",
    "start_ms",
    "end_ms",
    "status",
    "lifecycle_stage",
    "stage",
)

# Non-finite metric values logged by runs that have diverged.
NON_FINITE_WORDS = {"nan": math.nan, "inf": math.inf, "-inf": -math.inf}

# Number of consecutive lines kept together when a large metric file is repartitioned.
LINES_PER_CHUNK = 4_096


def _with_path_segments(files_df: DataFrame) -> DataFrame:
    """Split ``file_path`` into ``experiment``, ``run_id``, ``section`` and the remainder, ``entry_name``."""
    segments = split("file_path", "/", 4)
    column_names = ("experiment", "run_id", "section", "entry_name")
    return files_df.withColumns(
        {name: get(segments, i) for i, name in enumerate(column_names)}
    )


def parse_params_and_tags(files_df: DataFrame) -> DataFrame:
    """Return one row per parameter or tag file, with its ``kind``, name and raw text."""
    entries_df = _with_path_segments(files_df).filter(
        "section IN ('params', 'tags') AND entry_name != ''"
    )
    kind_expr = "IF(section = 'params', 'param', 'tag') AS kind"
    return entries_df.selectExpr(
        "file_path", "run_id", kind_expr, "entry_name", "file_text AS entry_value"
    )


def params(files_df: DataFrame) -> DataFrame:
    """Parse parameter files into ``run_params`` rows. For duplicates, keep the row whose path sorts last."""
    deduped_df = last_per_key(
        parse_params_and_tags(files_df).filter("kind = 'param'"),
        ["run_id", "entry_name"],
        ["file_path"],
    )
    return deduped_df.selectExpr(
        "run_id", "entry_name AS param", "entry_value AS param_value"
    )


def parse_metric_lines(files_df: DataFrame) -> DataFrame:
    """Parse non-empty metric lines into typed rows with an ``is_good`` flag. Invalid lines keep their raw text."""
    metric_files_df = _with_path_segments(files_df).filter(
        "section = 'metrics' AND entry_name != ''"
    )
    exploded_df = metric_files_df.select(
        "file_path",
        "run_id",
        "entry_name",
        posexplode(split("file_text", "\n")).alias("line_index", "line_text"),
    )
    chunk_id = expr(f"line_index div {LINES_PER_CHUNK}")
    nonempty_df = exploded_df.filter(trim_line("line_text") != "")
    lines_df = nonempty_df.repartition("file_path", chunk_id)

    ts_text, value_text, step_text = (get("fields", i) for i in range(3))
    non_finite_cases = [
        when(value_text == token, value) for token, value in NON_FINITE_WORDS.items()
    ]
    step = when(size("fields") == 2, 0).when(
        size("fields") == 3, parse_integer(step_text, "int")
    )
    metrics_df = lines_df.withColumn(
        "fields", split(trim_line("line_text"), " ")
    ).select(
        "file_path",
        (col("line_index") + 1).alias("line_no"),
        "run_id",
        col("entry_name").alias("metric"),
        parse_integer(ts_text).alias("ts_ms"),
        coalesce(parse_decimal(value_text), *non_finite_cases).alias("metric_value"),
        step.alias("step"),
        "line_text",
    )
    is_valid = expr(
        "ts_ms IS NOT NULL AND metric_value IS NOT NULL AND step IS NOT NULL"
    )
    return metrics_df.withColumns(
        {"is_good": is_valid, "line_text": when(~is_valid, col("line_text"))}
    )


def parse_run_metadata(files_df: DataFrame) -> DataFrame:
    """Parse each run's ``meta.yaml`` into a ``runs`` row with its source file and, if invalid, a ``reason``."""
    segments_df = _with_path_segments(files_df)
    stage_tags_df = segments_df.filter("section = 'tags' AND entry_name = 'stage'")
    metadata_df = segments_df.filter(
        "section = 'meta.yaml' AND entry_name IS NULL"
    ).withColumns(
        {
            "experiment_id": parse_integer(col("experiment")),
            "run_name": _extract_metadata_value("run_name"),
            "start_ms": parse_integer(_extract_metadata_value("start_time")),
            "end_ms": parse_integer(_extract_metadata_value("end_time")),
            "status": parse_integer(_extract_metadata_value("status"), "int"),
            "lifecycle_stage": _extract_metadata_value("lifecycle_stage"),
        }
    )
    reason = (
        when(isnull("experiment_id"), "experiment_id is not an integer")
        .when(isnull("start_ms"), "start_time is not an integer")
        .when(isnull("status"), "status is not an integer")
        .when(isnull("lifecycle_stage"), "lifecycle_stage is missing")
    )
    join_keys = ["experiment", "run_id"]
    runs_df = metadata_df.join(
        stage_tags_df.select(*join_keys, col("file_text").alias("stage")),
        join_keys,
        "left",
    )
    return runs_df.select(
        *RUN_COLUMNS, "file_path", "file_text", reason.alias("reason")
    )


def runs_from_metadata(metadata_df: DataFrame) -> DataFrame:
    """Deduplicate valid ``parse_run_metadata`` rows into one ``runs`` row per run; the path that sorts last wins."""
    valid_df = metadata_df.filter("reason IS NULL").select(*RUN_COLUMNS, "file_path")
    return last_per_key(valid_df, ["run_id"], ["file_path"]).select(*RUN_COLUMNS)


def parse_experiment_metadata(files_df: DataFrame) -> DataFrame:
    """Return one ``experiments`` row per experiment whose metadata has an integer ID, name and lifecycle stage."""
    metadata_df = _with_path_segments(files_df).filter(
        "run_id = 'meta.yaml' AND section IS NULL"
    )
    experiments_df = metadata_df.select(
        parse_integer(col("experiment")).alias("experiment_id"),
        _extract_metadata_value("name").alias("experiment_name"),
        *[
            _extract_metadata_value(name).alias(name)
            for name in ("artifact_location", "lifecycle_stage")
        ],
        "file_path",
    )
    valid_df = experiments_df.dropna(
        subset=["experiment_id", "experiment_name", "lifecycle_stage"]
    )
    return last_per_key(valid_df, ["experiment_id"], ["file_path"]).drop("file_path")


def _extract_metadata_value(key: str) -> Column:
    """Extract the value of the first ``key: value`` line, stripping single quotes; null if empty or a bare null."""
    text = trim_line(regexp_extract("file_text", rf"(?:\A|\n){key}:([^\n]*)", 1))
    unquoted = replace(substring(text, 2, length(text) - 2), lit("''"), lit("'"))
    return nullif(when(text.like("'%'"), unquoted).when(text != "null", text), lit(""))

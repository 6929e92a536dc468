"""Test helpers for running the SQL definitions and comparing tables."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from sparkscore.definitions import all_definitions

DEFINITIONS = all_definitions()
# Each job's output schema (column names and types), which downstream consumers rely on.
_RESULT_COLUMN_LINES = (
    Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)
RESULT_COLUMNS = dict(line.split(": ") for line in _RESULT_COLUMN_LINES)


def check_columns_and_collect(name: str, result_df: DataFrame) -> pa.Table:
    """Check a job's output schema against ``RESULT_COLUMNS`` and collect the result as an Arrow table."""
    actual_schema = ", ".join(map(" ".join, result_df.dtypes))
    assert actual_schema == RESULT_COLUMNS.get(name, actual_schema)
    return result_df.toArrow()


@cache
def defined(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(DEFINITIONS[name]).to_arrow_table()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_report(report_dir: Path) -> pd.DataFrame:
    """Read all part files of a CSV output into one pandas DataFrame."""
    return pd.concat(
        [pd.read_csv(part) for part in sorted(report_dir.glob("*.csv"))],
        ignore_index=True,
    )


def read_json(path: Path) -> dict:
    """Read a JSON output file."""
    return json.loads(path.read_text())


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: pa.Table | pd.DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns and rows, ignoring row order. Null and NaN differ, but pandas NaN is treated as null."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected, preserve_index=False)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    if not actual.num_rows:
        return
    expected = pa.table(
        {field.name: expected[field.name].cast(field.type) for field in actual.schema}
    )

    exact_cols = [
        f.name
        for f in actual.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_list(f.type)
    ]
    float_cols = [f.name for f in actual.schema if pa.types.is_floating(f.type)]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_cols:
            assert (
                pc.is_null(actual[name]).to_pylist()
                == pc.is_null(expected[name]).to_pylist()
            ), name
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name

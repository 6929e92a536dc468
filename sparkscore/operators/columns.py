"""Helpers for unpivoting and converting numeric columns, so that one narrow aggregation can process them all."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, get, lit, posexplode, struct


def stack_values(
    df: DataFrame, columns: Sequence[Column | str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot ``columns`` to long format: ``id_cols``, the column index ``column_no`` and its ``value``."""
    return df.select(
        *id_cols,
        posexplode(F.array(*columns).cast("array<double>")).alias("column_no", "value"),
    )


def stack_non_missing(
    df: DataFrame, columns: Sequence[Column | str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot with ``stack_values`` and drop null and NaN values."""
    return stack_values(df, columns, *id_cols).filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )


def record(**fields: Column) -> Column:
    """Build a struct column from the named fields."""
    return struct(*[value.alias(name) for name, value in fields.items()])


def literal_at(
    values: Sequence, data_type: str, index: Column | str = "column_no"
) -> Column:
    """Look up the literal ``values[index]`` by zero-based index. Use dicts for struct values.

    The values enter the plan as one literal rather than as code, so the compiled query stays small and reusable.
    """
    return get(from_json(lit(json.dumps(list(values))), f"array<{data_type}>"), index)


def as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to double, skipping any that are not in ``df``."""
    return df.withColumns(
        {
            name: col(name).cast("double")
            for name, dtype in df.dtypes
            if name in columns and dtype != "double"
        }
    )


def as_matrix(columns: pa.RecordBatch | Sequence[pa.Array]) -> np.ndarray:
    """Convert Arrow columns to a float64 matrix for use in tasks, with one row per column and nulls as NaN."""
    arrays = columns.columns if isinstance(columns, pa.RecordBatch) else columns
    return np.array(
        [array.to_numpy(zero_copy_only=False) for array in arrays], dtype=np.float64
    )

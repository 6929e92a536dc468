"""Global average ranks of numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, lit, struct

from sparkscore.operators.columns import as_doubles, as_matrix, stack_non_missing
from sparkscore.operators.joins import ROW_OVERHEAD_BYTES, fits_broadcast, salted_join
from sparkscore.operators.ordering import GroupOrder
from sparkscore.runtime import collect_tuples

BY_VALUE = GroupOrder(["column_no"], ["value"])


def average_rank(cumulative_count: str, tie_count: str) -> Column:
    """Return the average rank of ``tie_count`` equal values, given ``cumulative_count`` values at or below them."""
    return expr(f"{cumulative_count} - ({tie_count} - 1) / 2")


class ValueRanks:
    """A lookup of average ranks for each distinct value of the given columns; null and NaN are not ranked.

    Each value has an ``overall`` rank across all rows, plus a rank within the rows matching each condition in
    ``subsets``. Values are aggregated into counts first, so only distinct values are sorted, in one sort for all
    columns. Columns are ``small`` while their combined ranks fit in a broadcast; the rest are ``large``.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        subsets: Mapping[str, Column] | None = None,
    ):
        conditions = {"overall": lit(True), **(subsets or {})}
        self.columns = list(columns)
        self.subsets = list(conditions)
        values = stack_non_missing(
            df,
            columns,
            *[condition.alias(name) for name, condition in conditions.items()],
        )
        counts = values.groupBy("column_no", "value").agg(
            *[count_if(name).alias(name) for name in conditions]
        )
        cumulative = BY_VALUE.accumulate(
            BY_VALUE.cut(counts, like=values),
            {f"up_to_{name}": name for name in conditions},
        )
        ranks = struct(
            *[average_rank(f"up_to_{name}", name).alias(name) for name in conditions]
        )
        self._table = cumulative.select(
            "column_no", "value", "overall", ranks.alias("ranks")
        )

        sizes = collect_tuples(
            self._table.groupBy("column_no").agg(count("*"), F.sum("overall"))
        )
        self._n_values = {
            columns[column_no]: n_values for column_no, _, n_values in sizes
        }
        self.large, n_bytes = [], 0
        for column_no, n_distinct, _ in sorted(sizes, key=lambda size: size[1]):
            n_bytes += n_distinct * (2 * ROW_OVERHEAD_BYTES + 8 * (2 + len(conditions)))
            if not fits_broadcast(df.sparkSession, n_bytes):
                self.large.append(columns[column_no])
        self.small = [name for name in columns if name not in self.large]

    def join_large(self, df: DataFrame, row_key: str) -> DataFrame:
        """Add a ``<column>_ranks`` struct for each large column, using one salted shuffle join per column."""
        ranked = as_doubles(df, self.columns)
        for name in self.large:
            column_ranks = self._of([name]).withColumnsRenamed(
                {"value": name, "ranks": f"{name}_ranks"}
            )
            key_shares = column_ranks.select(
                name, (col("overall") / self._n_values[name]).alias("share")
            )
            lookup = column_ranks.select(name, f"{name}_ranks")
            ranked = salted_join(
                ranked, lookup, [name], "left", salt_by=row_key, key_shares=key_shares
            )
        return ranked

    def join_all(self, df: DataFrame, row_key: str) -> DataFrame:
        """Add ``<column>_ranks`` for every column, joining large columns first to keep the shuffled rows narrow."""
        ranked = self.join_large(df, row_key)
        # All small columns join the same table, so it is built and broadcast only once.
        shared_lookup = self._of(self.small).select(
            struct("column_no", "value"), "ranks"
        )
        for name in self.small:
            lookup = broadcast(shared_lookup.toDF(f"{name}_key", f"{name}_ranks"))
            ranked = ranked.join(
                lookup,
                expr(f"`{name}_key` = struct({self.columns.index(name)}, `{name}`)"),
                "left",
            )
        return ranked.drop(*[f"{name}_key" for name in self.small])

    def small_arrays(self) -> dict[str, np.ndarray]:
        """Collect a matrix per small column: a row of sorted values, then a row of ranks for each subset.

        Each row ends with a NaN sentinel, so NaN inputs map to NaN ranks.
        """
        arrow_table = (
            self._of(self.small)
            .select("column_no", "value", "ranks.*")
            .toArrow()
            .sort_by("value")
        )
        column_nos = arrow_table["column_no"].to_numpy()
        matrix = as_matrix(arrow_table.columns[1:])
        return {
            name: np.pad(
                matrix[:, column_nos == self.columns.index(name)],
                ((0, 0), (0, 1)),
                constant_values=np.nan,
            )
            for name in self.small
        }

    def _of(self, names: Sequence[str]) -> DataFrame:
        return self._table.filter(
            col("column_no").isin([self.columns.index(name) for name in names])
        )

"""Reproducible train and validation splits."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, startswith, struct, substring, when

from sparkscore.functions.hashing import seeded_digest, seeded_bernoulli
from sparkscore.runtime import collect_tuples

DEFAULT_SEED = 42
VALID_FRACTION = 0.2
SPLIT_SALT = "split"

# Number of digest hex digits resolved by the first scan and by each subsequent scan.
FIRST_DIGITS, MORE_DIGITS = 2, 4
# Once at most this many candidate rows remain for a cutoff, they are collected and sorted on the driver.
FEW_ROWS = 65_536


class SplitConfig(NamedTuple):
    """The seed and validation fraction needed to reproduce a stratified split."""

    seed: int = DEFAULT_SEED
    share: float = VALID_FRACTION

    @classmethod
    def of(cls, settings: Mapping) -> SplitConfig:
        """Build a config from ``random_state`` and ``test_size``, using defaults for missing or null values."""
        overrides = {
            "seed": settings.get("random_state"),
            "share": settings.get("test_size"),
        }
        return cls(
            **{name: value for name, value in overrides.items() if value is not None}
        )

    @property
    def salt(self) -> str:
        """The salt appended to the row id in the digest that orders rows within a class."""
        return SPLIT_SALT if self.seed == DEFAULT_SEED else f"{SPLIT_SALT}:{self.seed}"


@dataclass(frozen=True)
class StratifiedSplit:
    """A split with exact per-class counts, stored as each class's last ``(digest, row_id)`` in the validation set.

    Applying it takes one comparison per row, with no ranking, join or shuffle.
    """

    cutoffs: Mapping[int, tuple[str, int]]
    salt: str = SPLIT_SALT

    def is_valid(self) -> Column:
        """Return whether a row belongs to the validation split."""
        cutoff = _sort_key(lit(""), lit(0))
        for label, (digest, row_id) in self.cutoffs.items():
            cutoff = when(
                col("target") == label, _sort_key(lit(digest), lit(row_id))
            ).otherwise(cutoff)
        return _sort_key(seeded_digest("row_id", self.salt), col("row_id")) <= cutoff

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a ``split`` column with the value ``train`` or ``valid``."""
        return df.withColumn("split", _split_label(self.is_valid()))


class _CutoffSearch(NamedTuple):
    """Search state for a class: the cutoff has 1-based rank ``place`` among the ``n_rows`` with digest ``prefix``."""

    prefix: str
    place: int
    n_rows: int


def validation_row_count(n_rows: int, share: float = VALID_FRACTION) -> int:
    """Return the number of validation rows for a class, rounded half up."""
    return math.floor(share * n_rows + 0.5)


def fit_stratified_split(
    df: DataFrame, share: float = VALID_FRACTION, salt: str = SPLIT_SALT
) -> StratifiedSplit:
    """Assign the first ``share`` of each ``target`` class, ordered by ``row_id`` digest, to validation.

    Ranking within a class would sort most of the table in one task. Instead, each scan counts rows by a
    longer digest prefix and narrows the search to the prefix that contains the cutoff.
    """
    if not 0 < share < 1:
        raise ValueError(f"the validation share must lie between 0 and 1, not {share}")
    hashed_df = df.filter("target IS NOT NULL").select(
        "target", seeded_digest("row_id", salt).alias("digest"), "row_id"
    )

    length = FIRST_DIGITS
    searches = {}
    for label, counts in _count_by_prefix(hashed_df, length).items():
        if n_valid := validation_row_count(sum(n for _, n in counts), share):
            searches[label] = _find_cutoff_prefix(counts, n_valid)
    while any(
        search.n_rows > FEW_ROWS and len(search.prefix) < 32
        for search in searches.values()
    ):
        length += MORE_DIGITS
        prefix_counts = _count_by_prefix(_filter_by_prefix(hashed_df, searches), length)
        searches = {
            label: _find_cutoff_prefix(prefix_counts[label], search.place)
            for label, search in searches.items()
        }

    candidates = _collect_sorted_by_class(_filter_by_prefix(hashed_df, searches))
    return StratifiedSplit(
        {
            label: candidates[label][search.place - 1]
            for label, search in searches.items()
        },
        salt,
    )


def add_hash_split(
    df: DataFrame, seed: int, share: float = VALID_FRACTION
) -> DataFrame:
    """Add ``split`` by hashing only ``row_id``. Sizes are approximate, but assignments are stable as data changes."""
    return df.withColumn(
        "split", _split_label(seeded_bernoulli("row_id", f"{SPLIT_SALT}:{seed}", share))
    )


def _split_label(is_valid: Column) -> Column:
    return when(is_valid, "valid").otherwise("train")


def _sort_key(digest: Column, row_id: Column) -> Column:
    return struct(digest.alias("digest"), row_id.cast("bigint").alias("row_id"))


def _filter_by_prefix(
    hashed_df: DataFrame, searches: Mapping[int, _CutoffSearch]
) -> DataFrame:
    prefix = lit(None).cast("string")
    for label, search in searches.items():
        prefix = when(col("target") == label, search.prefix).otherwise(prefix)
    return hashed_df.filter(startswith("digest", prefix))


def _count_by_prefix(hashed_df: DataFrame, length: int) -> dict[int, list[tuple]]:
    return _collect_sorted_by_class(
        hashed_df.groupBy("target", substring("digest", 1, length)).count()
    )


def _collect_sorted_by_class(small_df: DataFrame) -> dict[int, list[tuple]]:
    classes = groupby(sorted(collect_tuples(small_df)), key=lambda row: row[0])
    return {label: [row[1:] for row in group] for label, group in classes}


def _find_cutoff_prefix(counts: list[tuple[str, int]], place: int) -> _CutoffSearch:
    for prefix, n_rows in counts:
        if place <= n_rows:
            return _CutoffSearch(prefix, place, n_rows)
        place -= n_rows
    raise RuntimeError("the table changed while it was being split")

"""Outlier capping, imputation with training medians, and generation of the synthetic sex category."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline_outer, isnull, lit, when

from sparkscore.functions.hashing import seeded_bernoulli
from sparkscore.functions.numeric import clip, fill_null
from sparkscore.operators.columns import as_doubles, record
from sparkscore.operators.quantiles import exact_percentiles
from sparkscore.schema import MEASURES


class Cap(NamedTuple):
    """An upper or lower bound on a column's values."""

    mode: Literal["upper", "lower"]
    limit: float

    def apply(self, value: Column) -> Column:
        """Clip values to the limit, preserving nulls."""
        return (
            clip(value, high=self.limit)
            if self.mode == "upper"
            else clip(value, low=self.limit)
        )

    def is_exceeded(self, value: Column) -> Column:
        """Return whether ``apply`` would clip the value."""
        return value > self.limit if self.mode == "upper" else value < self.limit


# Bounds on plausible values for the measure columns.
CAPS = {
    "util": Cap("upper", 1.0),
    "age": Cap("lower", 18.0),
    "late_30_59": Cap("upper", 10.0),
    "debt_ratio": Cap("upper", 10.0),
    "income": Cap("upper", 30_000.0),
    "late_90": Cap("upper", 10.0),
    "late_60_89": Cap("upper", 10.0),
    "dependents": Cap("upper", 10.0),
}
MEDIAN_IMPUTED_COLUMNS = ("income", "dependents")

# Seeds for the synthetic sex column. They differ because the same id refers to different people in train and test.
SEX_SEEDS = {"train": 42, "test": 43}


@dataclass(frozen=True)
class CleaningModel:
    """Fitted cleaning rules: cap values, then impute nulls in columns that have a median."""

    medians: Mapping[str, float] = field(default_factory=dict)
    caps: Mapping[str, Cap] = field(default_factory=lambda: dict(CAPS))

    def clean(self, name: str, value: Column) -> Column:
        """Cap and impute ``value`` using the rules for column ``name``."""
        capped = self.caps[name].apply(value) if name in self.caps else value
        return fill_null(capped, self.medians[name]) if name in self.medians else capped

    def apply(self, df: DataFrame) -> DataFrame:
        """Clean every column that has a rule. Rules for columns not in ``df`` are skipped."""
        cols_to_clean = [
            name for name in df.columns if name in self.caps or name in self.medians
        ]
        return df.withColumns(
            {name: self.clean(name, col(name)) for name in cols_to_clean}
        )

    def to_document(self) -> dict:
        """Serialise the rules to a JSON-compatible dict."""
        return {
            "cap_rules": {name: cap._asdict() for name, cap in self.caps.items()},
            "medians": dict(self.medians),
        }

    @classmethod
    def from_document(cls, document: Mapping) -> CleaningModel:
        """Build a model from the output of ``to_document``."""
        return cls(
            document["medians"],
            {name: Cap(**cap) for name, cap in document["cap_rules"].items()},
        )


def fit_cleaning(
    train_df: DataFrame,
    caps: Mapping[str, Cap] = CAPS,
    impute_cols: Sequence[str] = MEDIAN_IMPUTED_COLUMNS,
) -> CleaningModel:
    """Fit exact medians on the capped training columns. Columns with no values get no median."""
    available_cols = [name for name in impute_cols if name in train_df.columns]
    capped_df = CleaningModel(caps=caps).apply(train_df.select(*available_cols))
    medians = exact_percentiles(capped_df, available_cols, [0.5])
    return CleaningModel(
        {name: median for name, (median,) in medians.items() if median is not None},
        dict(caps),
    )


def summarise_cleaning(raw_df: DataFrame, cleaning: CleaningModel) -> DataFrame:
    """Report the cap, median and number of values each would change for every capped ``feature`` in ``raw_df``."""

    def summarise_feature(name: str, cap: Cap) -> Column:
        n_null = count_if(isnull(name))
        return record(
            feature=lit(name),
            cap_mode=lit(cap.mode),
            cap_limit=lit(float(cap.limit)),
            n_capped=count_if(cap.is_exceeded(col(name))),
            n_null=n_null,
            train_median=lit(cleaning.medians.get(name)).cast("double"),
            n_imputed=n_null * int(name in cleaning.medians),
        )

    summaries = [
        summarise_feature(name, cap)
        for name, cap in cleaning.caps.items()
        if name in raw_df.columns
    ]
    return raw_df.agg(array(*summaries).alias("effects")).select(
        inline_outer("effects")
    )


def encode_sex(sex: Column) -> Column:
    """Encode an exact match on ``male`` as 1 and anything else, including null, as 0."""
    return sex.eqNullSafe("male").cast("int")


def with_synthetic_sex(applicants_df: DataFrame, dataset: str) -> DataFrame:
    """Add ``sex`` and ``sex_num``. Both are generated from ``row_id`` and carry no information about the applicant."""
    sex = when(seeded_bernoulli("row_id", SEX_SEEDS[dataset], 0.5), "male").otherwise(
        "female"
    )
    return applicants_df.withColumn("sex", sex).withColumn(
        "sex_num", encode_sex(col("sex"))
    )


def clean_table(
    applicants_df: DataFrame,
    cleaning: CleaningModel,
    dataset: str,
    keep_extra: bool = False,
) -> DataFrame:
    """Clean the ``train`` or ``test`` applicants, cast the measures to double and add the synthetic sex columns."""
    selected_df = applicants_df.select(
        *[
            name
            for name in ("row_id", "target", *MEASURES)
            if name in applicants_df.columns
        ]
    )
    return with_synthetic_sex(
        as_doubles(
            cleaning.apply(applicants_df if keep_extra else selected_df), MEASURES
        ),
        dataset,
    )

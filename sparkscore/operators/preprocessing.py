"""Preprocessing of cleaned features into network inputs: clipping, log transform and standardisation.

Fitted parameters are embedded in the query plan as literals, so applying them is a single projection with no join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, nullif, stddev_pop, when

from sparkscore.functions.numeric import clip, log1p_positive, fill_null
from sparkscore.operators.columns import literal_at, stack_values
from sparkscore.operators.quantiles import exact_percentiles
from sparkscore.operators.splitting import SplitConfig
from sparkscore.runtime import create_local_dataframe
from sparkscore.schema import FEATURES, LATE_COUNTS

# Long-tailed features: all are winsorised at these percentiles, and the first three are also log-transformed.
LOG_FEATURES = ("util", "debt_ratio", "income")
WINSORISED_FEATURES = (*LOG_FEATURES, *LATE_COUNTS)
WINSOR_FRACTIONS = (0.01, 0.99)


class FeatureRule(NamedTuple):
    """Preprocessing parameters for one feature. The defaults are a no-op; nulls are always preserved."""

    feature: str
    p1: float | None = None
    p99: float | None = None
    is_logged: bool = False
    mean: float = 0.0
    scale: float = 1.0

    def apply(self, value: Column) -> Column:
        """Clip, optionally log-transform, and standardise ``value``."""
        clipped = clip(value, self.p1, self.p99)
        return (
            (log1p_positive(clipped) if self.is_logged else clipped) - self.mean
        ) / self.scale


@dataclass(frozen=True)
class Preprocessing:
    """Preprocessing rules for all features, in the network's input order."""

    rules: tuple[FeatureRule, ...]

    @classmethod
    def identity(cls, features: Iterable[str] = FEATURES) -> Preprocessing:
        """Create no-op rules for ``features``."""
        return cls(tuple(map(FeatureRule, features)))

    @property
    def features(self) -> list[str]:
        """The feature names in input order."""
        return [rule.feature for rule in self.rules]

    @property
    def summary(self) -> str:
        """A comma-separated list of the enabled steps."""
        steps = {
            "clip": any(rule.p99 is not None for rule in self.rules),
            "log": any(rule.is_logged for rule in self.rules),
            "scale": True,
        }
        return ", ".join(step for step, enabled in steps.items() if enabled)

    def of(self, features: Iterable[str]) -> Preprocessing:
        """Select the rules for ``features`` in the given order. Raises ``KeyError`` if a feature has no rule."""
        rules_by_name = {rule.feature: rule for rule in self.rules}
        return Preprocessing(tuple(rules_by_name[name] for name in features))

    def aligned_to(self, features: Sequence[str]) -> Preprocessing:
        """Select rules as in ``of``, defaulting to a no-op for features without a rule."""
        return Preprocessing(Preprocessing.identity(features).rules + self.rules).of(
            features
        )

    def settled(self) -> Preprocessing:
        """Return a copy with means and scales rounded to seven significant digits of the scale.

        Their low-order bits depend on the merge order of partial sums. Training would amplify that
        floating-point noise into a different model, so it uses the rounded values for reproducibility.
        """

        def round_rule(rule: FeatureRule) -> FeatureRule:
            digits = 6 - math.floor(math.log10(rule.scale))
            return rule._replace(
                mean=round(rule.mean, digits), scale=round(rule.scale, digits)
            )

        return Preprocessing(tuple(map(round_rule, self.rules)))

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their preprocessed values."""
        return df.withColumns(
            {rule.feature: rule.apply(col(rule.feature)) for rule in self.rules}
        )

    def inputs(self, values: Mapping[str, Column] | None = None) -> list[Column]:
        """Build network inputs from ``values`` (default: the feature columns), filling null results with 0."""
        values = values or {name: col(name) for name in self.features}
        return [fill_null(rule.apply(values[rule.feature]), 0.0) for rule in self.rules]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the rules as a DataFrame with one row per feature, numbered from 1."""
        rows = [
            (rule.feature, feature_no, *rule[1:])
            for feature_no, rule in enumerate(self.rules, 1)
        ]
        schema = "feature string, feature_no int, p1 double, p99 double, is_logged boolean, mean double, scale double"
        return create_local_dataframe(spark, rows, schema)

    def to_document(self, holdout: SplitConfig = SplitConfig()) -> dict:
        """Return the JSON-serialisable preprocessing metadata stored with a model."""
        clipped_rules = [
            rule for rule in self.rules if (rule.p1, rule.p99) != (None, None)
        ]
        return {
            "winsor_caps": {
                rule.feature: {"p1": rule.p1, "p99": rule.p99} for rule in clipped_rules
            },
            "log_cols": [rule.feature for rule in self.rules if rule.is_logged],
            "features": self.features,
            "random_state": holdout.seed,
            "test_size": holdout.share,
            "scaler": {
                rule.feature: {"mean": rule.mean, "scale": rule.scale}
                for rule in self.rules
            },
        }

    @classmethod
    def from_document(cls, document: Mapping) -> Preprocessing:
        """Deserialise the output of ``to_document``."""
        caps = document["winsor_caps"]
        log_cols = document["log_cols"]
        scaler = document["scaler"]
        return cls(
            tuple(
                FeatureRule(
                    name,
                    is_logged=name in log_cols,
                    **caps.get(name, {}),
                    **scaler[name],
                )
                for name in document["features"]
            )
        )


def mean_and_scale(column: str) -> list[Column]:
    """Return aggregates for ``mean`` and ``scale`` (population standard deviation, or 1 for a constant column).

    Constant columns are detected by comparing min and max, since their merged partial variances are not exactly zero.
    """
    scale = when(F.min(column) < F.max(column), nullif(stddev_pop(column), lit(0.0)))
    return [
        fill_null(avg(column), 0.0).alias("mean"),
        fill_null(scale, 1.0).alias("scale"),
    ]


def fit_scalers(
    train_df: DataFrame, preprocessors: Sequence[Preprocessing]
) -> list[Preprocessing]:
    """Fit means and scales for several preprocessors in one scan, preserving their clipping and log settings."""
    rules = list(
        dict.fromkeys(
            rule for preprocessor in preprocessors for rule in preprocessor.rules
        )
    )
    if not rules:
        return list(preprocessors)
    # A single expression with a rule lookup stays small enough to JIT-compile, regardless of the number of rules.
    rule_params = literal_at(
        [rule._asdict() for rule in rules],
        "struct<p1: double, p99: double, is_logged: boolean>",
    )
    clipped = clip(col("value"), rule_params.p1, rule_params.p99)
    transformed = when(rule_params.is_logged, log1p_positive(clipped)).otherwise(
        clipped
    )
    values_df = stack_values(train_df, [rule.feature for rule in rules]).withColumn(
        "value", transformed
    )
    fitted_rules = {
        rules[row.column_no]: rules[row.column_no]._replace(
            mean=row.mean, scale=row.scale
        )
        for row in values_df.groupBy("column_no")
        .agg(*mean_and_scale("value"))
        .collect()
    }
    return [
        Preprocessing(
            tuple(fitted_rules.get(rule, rule) for rule in preprocessor.rules)
        )
        for preprocessor in preprocessors
    ]


def fit_scaler(
    train_df: DataFrame, preprocessor: Preprocessing | None = None
) -> Preprocessing:
    """Fit means and scales for one preprocessor. Defaults to standardisation only."""
    return fit_scalers(train_df, [preprocessor or Preprocessing.identity()])[0]


def fit_preprocessing(
    train_df: DataFrame,
    features: Sequence[str] = FEATURES,
    winsorised_features: Sequence[str] = WINSORISED_FEATURES,
    log_features: Sequence[str] = LOG_FEATURES,
) -> Preprocessing:
    """Compute exact clipping bounds, then fit the scaler on the clipped and log-transformed values."""
    bounds = exact_percentiles(
        train_df,
        [name for name in features if name in winsorised_features],
        WINSOR_FRACTIONS,
    )
    rules = (
        FeatureRule(
            name, *bounds.get(name, (None, None)), is_logged=name in log_features
        )
        for name in features
    )
    return fit_scaler(train_df, Preprocessing(tuple(rules)))

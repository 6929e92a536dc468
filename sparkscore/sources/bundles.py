"""Load and save model bundles: a network plus its run ID, threshold, columns and preprocessing as raw text."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    expr,
    from_json,
    isnull,
    lit,
    nullif,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from sparkscore.functions.decisions import DEFAULT_THRESHOLD
from sparkscore.functions.numeric import fill_null
from sparkscore.functions.text import parse_decimal, trim
from sparkscore.model.network import ACTIVATIONS, Network
from sparkscore.operators.joins import fits_broadcast
from sparkscore.operators.preprocessing import FeatureRule, Preprocessing
from sparkscore.operators.splitting import DEFAULT_SEED, VALID_FRACTION, SplitConfig
from sparkscore.schema import FEATURES
from sparkscore.sources.tables import read_table, write_part

META_SCHEMA = (
    "winsor_caps map<string, struct<p1: double, p99: double>>, log_cols array<string>, "
    "features array<string>, random_state int, test_size double"
)

# More networks than this in one scan would make its generated code too large to compile.
BUNDLES_PER_SCAN = 16

WHITESPACE = " \t\r\n"


@dataclass(frozen=True)
class Bundle:
    """A loaded model bundle. ``meta`` follows ``META_SCHEMA``; ``input_names`` lists the service's input columns."""

    name: str
    run_id: str | None
    threshold: float
    meta: Mapping
    network: Network
    input_names: Sequence[str] = ()

    @property
    def holdout(self) -> SplitConfig:
        """The split configuration used to validate the network."""
        return SplitConfig.of(self.meta)

    @property
    def features(self) -> list[str]:
        """The network's input feature names, in order."""
        return self.meta.get("features") or []

    @property
    def problem(self) -> str | None:
        """The validation error that prevents scoring, or ``None`` if the bundle is valid."""
        if not self.features:
            return "its preprocessing metadata lists no features"
        if unknown := [str(name) for name in self.features if name not in FEATURES]:
            return f"it needs the unknown feature(s) {', '.join(unknown)}"
        if len(self.features) != self.network.input_width:
            return f"it lists {len(self.features)} features, but its network takes {self.network.input_width} inputs"
        if unknown := {shape.activation for shape in self.network.shapes} - {
            None,
            *ACTIVATIONS,
        }:
            return f"it uses the unknown activation {unknown.pop()}"
        return None

    def unscaled(self, features: Sequence[str] | None = None) -> Preprocessing:
        """Return the stored winsorization and log transforms, without scaling. Defaults to the bundle's features."""
        winsor_caps = dict(self.meta.get("winsor_caps") or {})
        log_cols = self.meta.get("log_cols") or []
        return Preprocessing(
            tuple(
                FeatureRule(
                    name, **(winsor_caps.get(name) or {}), is_logged=name in log_cols
                )
                for name in features or self.features
            )
        )


def _run_id() -> Column:
    return nullif(trim("run_id_txt", WHITESPACE), lit("")).alias("run_id")


def _threshold() -> Column:
    return fill_null(
        parse_decimal(trim("threshold_txt", WHITESPACE)), DEFAULT_THRESHOLD
    ).alias("threshold")


def _meta() -> Column:
    return from_json("meta_json", META_SCHEMA).alias("meta")


def _input_names() -> Column:
    """Parse input names from the JSON ``features`` key, ``columns`` key or top-level array; default to ``FEATURES``."""
    # The JSON parser ignores trailing content after a complete value; wrapping the value makes that a parse error.
    wrapper = try_parse_json(
        concat(lit('{"document":'), "columns_json", lit(',"complete":true}'))
    )
    candidates = [
        try_variant_get(wrapper, f"$.document{path}", "variant")
        for path in (".features", ".columns", "")
    ]
    names_variant = when(
        try_variant_get(wrapper, "$.complete", "boolean"), coalesce(*candidates)
    )
    names = when(
        schema_of_variant(names_variant) == "ARRAY<STRING>",
        names_variant.try_cast("array<string>"),
    )
    return (
        when(~exists(names, isnull), names)
        .otherwise(lit(list(FEATURES)))
        .alias("input_names")
    )


def settings(bundles_df: DataFrame) -> DataFrame:
    """Return each bundle's ``run_id``, ``threshold``, service ``input_names`` and network ``input_width``."""
    input_width = expr("size(get(get(layers, 0).weights, 0)) AS input_width")
    return bundles_df.select(
        "bundle", _run_id(), _threshold(), _input_names(), input_width
    )


def preprocessing_rows(bundles_df: DataFrame) -> DataFrame:
    """Return one row per bundle and feature with its clipping bounds, log-transform flag and split settings."""
    features_df = bundles_df.select("bundle", _meta()).selectExpr(
        "*", "posexplode(meta.features) AS (position, feature)"
    )
    return features_df.selectExpr(
        "bundle",
        "position + 1 AS feature_no",
        "feature",
        "meta.winsor_caps[feature].p1 AS p1",
        "meta.winsor_caps[feature].p99 AS p99",
        "coalesce(array_contains(meta.log_cols, feature), false) AS is_logged",
        f"coalesce(meta.random_state, {DEFAULT_SEED}) AS random_state",
        f"coalesce(meta.test_size, {VALID_FRACTION}D) AS test_size",
    )


def load_bundles(
    spark: SparkSession, models_dir: str, names: Sequence[str]
) -> list[Bundle]:
    """Load the named bundles from the ``model_bundles`` table, sorted by name. Unknown names are ignored."""
    bundles_df = read_table(spark, models_dir, "model_bundles").filter(
        col("bundle").isin(list(names))
    )
    rows = bundles_df.select(
        "bundle", _run_id(), _threshold(), _meta(), "layers", _input_names()
    ).collect()
    bundles = [
        Bundle(
            *scalar_fields,
            meta.asDict(recursive=True) if meta else {},
            Network.from_records(layers),
            input_names,
        )
        for *scalar_fields, meta, layers, input_names in rows
    ]
    return sorted(bundles, key=lambda bundle: bundle.name)


def iter_bundle_groups(spark: SparkSession, models_dir: str) -> Iterator[list[Bundle]]:
    """Yield all bundles in groups that fit one broadcast and one scan. An oversized bundle gets its own group."""
    n_bytes = expr(
        "aggregate(layers, 0L, (n, layer) -> n + 8L * size(flatten(layer.weights)))"
    )
    sizes_df = read_table(spark, models_dir, "model_bundles").select("bundle", n_bytes)
    names, total_bytes = [], 0
    for name, size in sizes_df.toLocalIterator():
        if names and (
            len(names) == BUNDLES_PER_SCAN
            or not fits_broadcast(spark, total_bytes + size)
        ):
            yield load_bundles(spark, models_dir, names)
            names, total_bytes = [], 0
        names.append(name)
        total_bytes += size
    yield load_bundles(spark, models_dir, names)


def load_run_bundles(spark: SparkSession, models_dir: str, run_id: str) -> list[Bundle]:
    """Load the bundles saved by a run, raising ``LookupError`` if there are none."""
    rows = (
        read_table(spark, models_dir, "model_bundles")
        .filter(_run_id() == run_id)
        .select("bundle")
        .collect()
    )
    if not rows:
        raise LookupError(f"{models_dir} has no model saved from a run {run_id!r}")
    return load_bundles(spark, models_dir, [row.bundle for row in rows])


def load_bundle(spark: SparkSession, models_dir: str, name_or_run_id: str) -> Bundle:
    """Load and validate a bundle by name. If no name matches, load the first valid bundle with that run ID."""
    try:
        matches = load_bundles(spark, models_dir, [name_or_run_id]) or load_run_bundles(
            spark, models_dir, name_or_run_id
        )
    except LookupError:
        raise LookupError(
            f"{models_dir} has no model bundle with the name or run id {name_or_run_id!r}"
        ) from None
    selected = min(matches, key=lambda bundle: bundle.problem is not None)
    if selected.problem:
        raise ValueError(f"bundle {selected.name!r} cannot be used: {selected.problem}")
    return selected


def save_bundle(spark: SparkSession, models_dir: str, bundle: Bundle) -> None:
    """Upsert a bundle into the ``model_bundles`` table, replacing any previously saved under the same name."""
    columns_json = json.dumps({"features": bundle.features})
    meta_json = json.dumps(bundle.meta)
    row = (
        bundle.name,
        bundle.run_id,
        repr(bundle.threshold),
        columns_json,
        meta_json,
        bundle.network.to_records(),
    )
    write_part(spark, models_dir, "model_bundles", bundle.name, [row])

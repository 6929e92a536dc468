"""A streaming scoring job that hot-reloads newly published models.

A release references a bundle, optionally includes a scaler, and takes effect at ``published_at``. Each request is
scored by the release in effect when it first arrived, so results do not depend on micro-batch boundaries.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import replace
from datetime import UTC, datetime
from functools import cached_property, lru_cache, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, desc, lit, unix_micros

from sparkscore.model.scorer import Scorer
from sparkscore.operators.preprocessing import FeatureRule, Preprocessing
from sparkscore.operators.serving import as_log_entries, with_features
from sparkscore.plans.fitted import PRODUCTION_BUNDLE, service_scaler, service_scorer
from sparkscore.runtime import create_local_dataframe, materialize_to_parquet
from sparkscore.sources.bundles import load_bundle, load_bundles
from sparkscore.sources.logs import request_log
from sparkscore.sources.outputs import Outputs
from sparkscore.sources.tables import read_table_or_empty, stream_table, write_part
from sparkscore.streaming.running import foreach_batch_writer, load_or_fit_scorer, run

log = logging.getLogger(__name__)

# Size of the LRU cache that keeps releases loaded between micro-batches.
MAX_CACHED_RELEASES = 8


def publish_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    bundle: str = PRODUCTION_BUNDLE,
    models_dir: str | None = None,
    scaler_file: str | None = None,
    at: str | None = None,
) -> DataFrame:
    """Publish a bundle and the service's scaler to the ``stream_model_reload`` job that uses ``out_dir``.

    The release takes effect immediately, or at the ISO timestamp ``at`` (UTC unless it includes an offset).
    """
    out = Outputs.of(spark, out_dir, "publish_release")
    bundle_name = load_bundle(spark, models_dir or data_dir, bundle).name
    scaler = [
        (rule.feature, rule.mean, rule.scale)
        for rule in service_scaler(spark, data_dir, scaler_file)[0].rules
    ]
    release_id = (
        _read_releases(data_dir, out).agg(F.max("release_id")).first()[0] or 0
    ) + 1
    published_at = datetime.fromisoformat(at) if at else datetime.now(UTC)
    release_row = (
        release_id,
        bundle_name,
        published_at.replace(tzinfo=published_at.tzinfo or UTC),
    )
    write_part(spark, out.folder, "releases", str(release_id), [(*release_row, scaler)])
    return create_local_dataframe(
        spark, [release_row], "release_id bigint, bundle string, published_at timestamp"
    )


def stream_model_reload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score each request once with the release in effect on arrival, and append the decision to ``release_log``.

    Each micro-batch reloads ``releases`` from ``data_dir`` and ``out_dir``. Timestamp ties go to the highest
    release ID. A release whose bundle is unknown or does not match its input names is skipped with a warning.
    Requests that predate the first release use the ``prod`` bundle. Logged requests are never rescored.
    """
    out = Outputs.of(spark, out_dir, "stream_model_reload")
    loader = _ReleaseLoader(data_dir, models_dir or data_dir, out)
    base_log = request_log(spark, out.path("release_log"))
    release_log = replace(
        base_log,
        schema=f"{base_log.schema}, release_id bigint, bundle string, run_id string",
    )
    requests_df = with_features(stream_table(spark, data_dir, "score_requests")).drop(
        "channel", "sex"
    )
    run(
        foreach_batch_writer(
            requests_df, lambda batch_df, _: release_log.append(batch_df, loader.decide)
        ),
        out,
        every,
    )
    return release_log.read().select(
        "request_id",
        "batch_id",
        "release_id",
        "bundle",
        "run_id",
        "threshold",
        "prob_default",
        "prediction",
    )


def _read_releases(data_dir: str, out: Outputs) -> DataFrame:
    source_df, published_df = (
        read_table_or_empty(out.spark, folder, "releases")
        for folder in (data_dir, out.folder)
    )
    return source_df.union(published_df)


class _ReleaseLoader:
    """Finds and loads the releases needed to score a micro-batch."""

    def __init__(self, data_dir: str, models_dir: str, out: Outputs):
        self._data_dir = data_dir
        self._models_dir = models_dir
        self._out = out
        self._scorer = lru_cache(MAX_CACHED_RELEASES)(self._load)

    def decide(self, requests_df: DataFrame) -> DataFrame:
        """Score new requests into log entries. Staging them in arrival order lets each release scan only its range."""
        staged_df = materialize_to_parquet(
            requests_df.withColumn(
                "arrival", unix_micros("arrived_at")
            ).sortWithinPartitions("arrival")
        )
        start_us, end_us = (
            staged_df.agg(F.min("arrival"), F.max("arrival")).fillna(0).first()
        )
        scored_dfs = []
        for release, scorer in self._in_effect(start_us, end_us):
            in_range_df = staged_df.filter(
                col("arrival").between(release.since, end_us)
            )
            lineage = {
                "release_id": release.release_id,
                "bundle": release.bundle,
                "run_id": scorer.run_id,
            }
            scored_dfs.append(
                scorer.score(in_range_df).withColumns(
                    {name: lit(value) for name, value in lineage.items()}
                )
            )
            end_us = release.since - 1
        return as_log_entries(reduce(DataFrame.union, scored_dfs), current_timestamp())

    def _in_effect(self, start_us: int, end_us: int) -> Iterator[tuple[Row, Scorer]]:
        """Yield each valid release in effect during the range (epoch microseconds) with its scorer, latest first."""
        releases_df = _read_releases(self._data_dir, self._out).withColumn(
            "since", unix_micros("published_at")
        )
        candidates_df = releases_df.filter(col("since") <= end_us).orderBy(
            desc("since"), desc("release_id")
        )
        for release in candidates_df.toLocalIterator():
            if release.since <= end_us and (
                scorer := self._scorer(release.bundle, tuple(release.scaler or ()))
            ):
                yield release, scorer
                end_us = release.since - 1
            if end_us < start_us:
                return
        yield Row(
            release_id=None, bundle=PRODUCTION_BUNDLE, since=start_us
        ), self._initial

    @cached_property
    def _initial(self) -> Scorer:
        spark = self._out.spark
        return load_or_fit_scorer(
            self._out,
            lambda: service_scorer(
                spark, self._data_dir, PRODUCTION_BUNDLE, self._models_dir
            ),
        )

    def _load(self, bundle: str, scaler: tuple[Row, ...]) -> Scorer | None:
        """Load a scorer aligned to the bundle's input names. Features not in ``scaler`` use the initial scaling."""
        bundles = load_bundles(self._out.spark, self._models_dir, [bundle])
        if not bundles or len(bundles[0].input_names) != bundles[0].network.input_width:
            log.warning(
                "the release of %r is passed over: it is unknown or does not fit its input names",
                bundle,
            )
            return None
        release_rules = tuple(
            FeatureRule(entry.feature, mean=entry.mean, scale=entry.scale)
            for entry in scaler
        )
        preprocessing = Preprocessing(
            self._initial.preprocessing.rules + release_rules
        ).aligned_to(bundles[0].input_names)
        return Scorer(
            bundles[0].network, preprocessing, bundles[0].threshold, bundles[0].run_id
        )

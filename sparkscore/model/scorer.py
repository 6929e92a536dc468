"""Model scoring within a Spark query. Features are preprocessed in the JVM; only the forward pass runs in Python."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from sparkscore.functions.decisions import decide
from sparkscore.functions.numeric import fill_null, sigmoid
from sparkscore.model.network import LayerShape, Network
from sparkscore.operators.cleaning import CleaningModel
from sparkscore.operators.columns import as_matrix
from sparkscore.operators.preprocessing import Preprocessing
from sparkscore.schema import FEATURES
from sparkscore.sources import files


def network_logit(network: Network, inputs: Sequence[Column]) -> Column:
    """Compute the network's logit from preprocessed inputs, using an Arrow UDF with broadcast weights."""
    if len(inputs) != network.input_width:
        raise ValueError(
            f"the network takes {network.input_width} inputs, but there are {len(inputs)} features"
        )
    shapes = network.shapes
    broadcast_params = SparkSession.active().sparkContext.broadcast(network.values)

    @arrow_udf("double")
    def logit(*columns: pa.Array) -> pa.Array:
        return pa.array(
            Network(shapes, broadcast_params.value).logits(as_matrix(columns).T),
            pa.float64(),
        )

    return logit(*inputs)


@dataclass(frozen=True)
class Scorer:
    """A trained network with its preprocessing and decision threshold.

    If ``cleaning`` is set, features are capped and imputed as in training. Otherwise, missing values and
    features absent from the request schema default to 0, matching the service's simplified handling.
    """

    network: Network
    preprocessing: Preprocessing
    threshold: float
    run_id: str | None = None
    cleaning: CleaningModel | None = None

    def logit(self) -> Column:
        """Build the logit expression. Feature values must be finite or null."""
        feature_names = self.preprocessing.features
        if self.cleaning is None:
            feature_cols = {
                name: fill_null(name, 0.0) if name in FEATURES else lit(0.0)
                for name in feature_names
            }
        else:
            feature_cols = {
                name: self.cleaning.clean(name, col(name)) for name in feature_names
            }
        return network_logit(self.network, self.preprocessing.inputs(feature_cols))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prob_default``, ``prediction`` and ``threshold``. Scoring is stateless, so it supports streaming."""
        return self.decide(df.withColumn("prob_default", sigmoid(self.logit())))

    def decide(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``threshold`` to a DataFrame that has ``prob_default``."""
        threshold = lit(self.threshold)
        return df.withColumns(
            {"prediction": decide("prob_default", threshold), "threshold": threshold}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scorer to a single file, so the model, scaler and threshold are always updated together."""
        metadata = {
            "run_id": self.run_id,
            "threshold": self.threshold,
            "shapes": self.network.shapes,
            "preprocessing": self.preprocessing.to_document(),
            "cleaning": self.cleaning and self.cleaning.to_document(),
        }
        files.write_arrays(spark, path, metadata, values=self.network.values)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorer:
        """Load a scorer written by ``save``."""
        metadata, arrays = files.read_arrays(spark, path)
        return cls(
            Network(
                tuple(LayerShape(*shape) for shape in metadata["shapes"]),
                arrays["values"],
            ),
            Preprocessing.from_document(metadata["preprocessing"]),
            metadata["threshold"],
            metadata["run_id"],
            metadata["cleaning"] and CleaningModel.from_document(metadata["cleaning"]),
        )

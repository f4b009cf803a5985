"""A random forest that predicts a severity class from binned features.

Binning produces many duplicate rows, so the forest is trained on distinct rows weighted by their
counts. Every row contributes, and fixed bins with no bootstrap avoid row sampling, which makes
the model independent of how the input is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.columns import quoted, row_weight
from cellcast.functions.levels import LEVELS
from cellcast.sources.files import child_path, claim_output, read_json, write_json
from cellcast.workspace import checkpoint_with_metrics

PROBABILITY_COLUMNS = [f"p{level}" for level in LEVELS]

_NUM_TREES = 12
_MAX_DEPTH = 7
_MIN_ROWS_PER_LEAF = 25
# Smoothing applied to every prediction so that no class has zero probability.
_SMOOTHING = 1e-5


def _with_bins(df: DataFrame, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    # Bucketizer's bins are left-inclusive and ours are right-inclusive, so shift each edge up to the next float.
    splits = [
        [
            -math.inf,
            *(math.nextafter(edge, math.inf) for edge in feature_edges),
            math.inf,
        ]
        for feature_edges in edges.values()
    ]
    input_columns = {
        f"_value_{name}": F.expr(f"coalesce(double({quoted(name)}), double('-inf'))")
        for name in edges
    }
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(input_columns), outputCols=_bin_names(edges)
    )
    return bucketizer.transform(df.withColumns(input_columns))


def _bin_names(edges: Mapping[str, Sequence[float]]) -> list[str]:
    return [f"_bin_{name}" for name in edges]


def _with_feature_vector(
    binned: DataFrame, edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    return VectorAssembler(inputCols=_bin_names(edges), outputCol="_bins").transform(
        binned
    )


@dataclass(frozen=True)
class LevelClassifier:
    """Severity classifier. ``edges`` holds each feature's upper bin edges; missing values fall in the first bin.

    With no training data, ``forest`` is None and all classes get equal probability.
    """

    edges: Mapping[str, Sequence[float]]
    forest: RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        edges: Mapping[str, Sequence[float]],
        label: str,
        weight: str | None = None,
        seed: int = 42,
    ) -> LevelClassifier:
        """Train a model to predict ``label``, a level from 0 to 3, from the features named in ``edges``."""
        sample_weight = row_weight(weight).alias("_rows")
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(LEVELS)}}
        target = F.col(label).cast("double").alias("_class", metadata=label_metadata)
        binned = _with_bins(df, edges).select(*_bin_names(edges), target, sample_weight)
        training_rows = binned.groupBy(binned.columns[:-1]).agg(
            F.sum("_rows").alias("_rows")
        )
        training_rows, metrics = checkpoint_with_metrics(
            training_rows, rows=F.sum("_rows")
        )
        if not metrics["rows"]:
            return cls(edges, None)
        estimator = RandomForestClassifier(
            featuresCol="_bins",
            labelCol="_class",
            weightCol="_rows",
            predictionCol="_prediction",
            rawPredictionCol="_votes",
            probabilityCol="_probability",
            impurity="entropy",
            numTrees=_NUM_TREES,
            maxDepth=_MAX_DEPTH,
            maxBins=max(len(feature_edges) for feature_edges in edges.values()) + 1,
            minWeightFractionPerNode=min(_MIN_ROWS_PER_LEAF / metrics["rows"], 0.25),
            featureSubsetStrategy="0.6",
            bootstrap=False,
            seed=seed,
        )
        return cls(
            edges,
            estimator.fit(
                _with_feature_vector(
                    _pad_with_zero_weight_rows(training_rows, estimator.getMaxBins()),
                    edges,
                )
            ),
        )

    def predict(self, df: DataFrame, prediction_column: str) -> DataFrame:
        """Add the predicted class and the probabilities ``p0`` to ``p3``. Ties resolve to the lower class."""
        if self.forest is None:
            scored = df.withColumn("_p", F.lit([1 / len(LEVELS)] * len(LEVELS)))
        else:
            scored = self.forest.transform(
                _with_feature_vector(_with_bins(df, self.edges), self.edges)
            )
            scored = scored.withColumn("_p", vector_to_array("_probability"))
        smoothed_probabilities = [
            (F.col("_p")[level] * (1 - _SMOOTHING) + _SMOOTHING / len(LEVELS)).alias(
                name
            )
            for level, name in zip(LEVELS, PROBABILITY_COLUMNS)
        ]
        predicted_class = (
            F.array_position(
                F.array(*PROBABILITY_COLUMNS), F.greatest(*PROBABILITY_COLUMNS)
            )
            - 1
        )
        scored = scored.select(*df.columns, *smoothed_probabilities)
        return scored.select(
            *df.columns,
            predicted_class.cast("int").alias(prediction_column),
            *PROBABILITY_COLUMNS,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as ``forest`` and ``classifier.json`` under ``folder``."""
        if self.forest is not None:
            self.forest.write().overwrite().save(claim_output(spark, folder, "forest"))
        metadata = {
            "edges": {
                name: list(feature_edges) for name, feature_edges in self.edges.items()
            },
            "fitted": bool(self.forest),
        }
        write_json(spark, folder, "classifier.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LevelClassifier:
        """Load a saved model."""
        metadata = read_json(spark, folder, "classifier.json")
        forest = (
            RandomForestClassificationModel.load(child_path(folder, "forest"))
            if metadata["fitted"]
            else None
        )
        return cls(metadata["edges"], forest)


def _pad_with_zero_weight_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Append zero-weight rows, because MLlib rejects a feature with more categories than there are rows."""
    zeros = [F.lit(0).cast(field.dataType).alias(field.name) for field in df.schema]
    return df.union(df.sparkSession.range(num_rows, numPartitions=1).select(zeros))

"""Gradient-boosted regression trees, trained on the pooled data of all sites."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.errors import NoDataError
from dewline.functions.metrics import mean_absolute_error
from dewline.models import binning, histogram_trees
from dewline.models.forest import Forest

# Training scans the data once per tree level, so partitions should be neither tiny nor huge.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 1_000_000
# Row count at which the savings from packing rows into blocks outweigh the Python overhead.
PACKED_FROM_ROWS = 500_000

_VECTOR = "feature_vector"


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters. The loss is always squared error."""

    rate: float
    min_leaf_rows: int
    trees: int = 50
    max_depth: int = 5
    max_bins: int = 255
    seed: int = 42


@dataclass(frozen=True)
class Model:
    """A trained tree ensemble and its input feature list.

    Models trained on large datasets also have a ``forest``, which is faster than MLlib at scale.
    """

    stages: PipelineModel
    forest: Forest | None = field(default=None, repr=False)

    @classmethod
    def load(cls, path: str) -> "Model":
        """Load a model written by :meth:`save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Write the trees and the feature list to a new directory."""
        self.stages.save(path)

    @property
    def features(self) -> list[str]:
        """The model's input column names, in order."""
        return self.stages.stages[0].getInputCols()

    def predict(self, rows: DataFrame, output: str) -> DataFrame:
        """Add the prediction as the column ``output``. ``rows`` may be a streaming DataFrame."""
        return (
            self.stages.transform(rows)
            .drop(_VECTOR)
            .withColumnRenamed("prediction", output)
        )

    def predict_many(self, rows: DataFrame, output: str) -> DataFrame:
        """Like :meth:`predict`, but use vectorized scoring if the model has a ``forest``."""
        if self.forest is None:
            return self.predict(rows, output)
        feature_cols = [F.col(name).cast("double") for name in self.features]
        return rows.withColumn(output, self.forest.prediction(feature_cols))

    def masked_errors(
        self, rows: DataFrame, label: str, mask_values: Sequence[float]
    ) -> list[float]:
        """Return the unmasked MAE, then the MAE with each feature in turn set to its mask value.

        Scans the input once. Returns an empty list if the input is empty.
        """
        if self.forest is not None:
            return self.forest.masked_errors(
                _select_as_doubles(rows, self.features, label), mask_values
            )
        variants_df = rows.withColumn(
            "mask", F.explode(F.lit(list(range(1 + len(mask_values)))))
        )
        masked_cols = {
            name: F.when(F.col("mask") == mask_id, mask_value).otherwise(F.col(name))
            for mask_id, (name, mask_value) in enumerate(
                zip(self.features, mask_values, strict=True), 1
            )
        }
        scored_df = self.predict(
            variants_df.withColumns(masked_cols), "masked_prediction"
        )
        mae_col = mean_absolute_error(F.col(label), F.col("masked_prediction"))
        return [
            mae for _, mae in sorted(scored_df.groupBy("mask").agg(mae_col).collect())
        ]

    def error_by_tree_count(self, rows: DataFrame) -> list[float]:
        """Return the mean absolute error on labelled ``rows`` after each boosting iteration."""
        assembler, gbt_model = self.stages.stages
        if self.forest is not None:
            numeric_df = _select_as_doubles(
                rows, self.features, gbt_model.getLabelCol()
            )
            return self.forest.error_by_tree_count(numeric_df)
        if gbt_model.isSet("weightCol"):
            rows = rows.withColumn(gbt_model.getWeightCol(), F.lit(1))
        return list(
            gbt_model.evaluateEachIteration(assembler.transform(rows), "absolute")
        )

    def learning_curve(self, rows: DataFrame) -> DataFrame:
        """Return :meth:`error_by_tree_count` as a DataFrame with columns ``trees`` and ``mae``."""
        curve = list(enumerate(self.error_by_tree_count(rows), start=1))
        return rows.sparkSession.createDataFrame(curve, "trees int, mae double")


def fit(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    settings: BoostingConfig,
    copies: str | None = None,
) -> Model:
    """Train a model on ``rows``, which are scanned several times and should be cheap to read.

    ``copies`` names an optional weight column: each row represents that many rows with identical
    features and holds their mean label. With squared error this gives the same trees from less data.

    Large unweighted datasets are trained with :mod:`histogram_trees`, all others with MLlib.
    """
    row_count, total_weight = rows.agg(F.count("*"), F.sum(copies or F.lit(1))).first()
    if row_count == 0:
        raise NoDataError(f"There are no training rows for a model of {label}.")

    learner = GBTRegressor(
        featuresCol=_VECTOR,
        labelCol=label,
        lossType="squared",
        maxIter=settings.trees,
        stepSize=settings.rate,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        seed=settings.seed,
    )
    if total_weight < 2 * settings.min_leaf_rows:
        learner.setMaxDepth(0)
    elif copies is None:
        learner.setMinInstancesPerNode(settings.min_leaf_rows)
    else:
        learner.setMinWeightFractionPerNode(
            (settings.min_leaf_rows - 0.5) / total_weight
        )
    if copies is not None:
        learner.setWeightCol(copies)

    assembler = VectorAssembler(inputCols=list(features), outputCol=_VECTOR)
    if (
        copies is None
        and row_count >= PACKED_FROM_ROWS
        and settings.max_bins <= binning.BINS
    ):
        gbt_model, forest = histogram_trees.fit(
            _select_as_doubles(rows, features, label), row_count, learner
        )
        return Model(PipelineModel([assembler, gbt_model]), forest)

    num_partitions = _task_count(
        row_count, rows.sparkSession.sparkContext.defaultParallelism
    )
    # Assemble the vectors before the shuffle so that the many training tasks do not repeat it.
    assembled_df = assembler.transform(rows).repartition(num_partitions)
    return Model(PipelineModel([assembler, learner.fit(assembled_df)]))


def _select_as_doubles(
    rows: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    columns = enumerate([*features, label])
    return rows.select(
        [F.col(name).cast("double").alias(f"c{n}") for n, name in columns]
    )


def _task_count(rows: int, num_cores: int) -> int:
    target_parallelism = min(num_cores, math.ceil(rows / MIN_ROWS_PER_TASK))
    return max(target_parallelism, math.ceil(rows / MAX_ROWS_PER_TASK))

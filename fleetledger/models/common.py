"""Shared model utilities: classifier training, persistence and scoring, and metrics reporting."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.sources.scratch import write_and_read

log = logging.getLogger(__name__)

_HASHED_FEATURES = 1024


class ModelResult(NamedTuple):
    """A model's output and its evaluation metrics on held-out data."""

    rows: DataFrame
    quality: dict[str, Any]


def report_metrics(metrics_df: DataFrame, output_dir: str) -> dict[str, Any]:
    """Write a single row of metrics alongside the model, log it and return it as a dict."""
    metrics = write_and_read(metrics_df, f"{output_dir}/quality").first().asDict()
    log.info("quality of %s: %s", output_dir, metrics)
    return metrics


def train_classifier(
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    path: str,
    penalty: float,
    weight: str | None = None,
) -> None:
    """Fit a logistic regression on the boolean `label` and save it with its feature stages.

    Categorical features are hashed, which fixes the model size and handles unseen values. If
    `train_df` is empty, the saved model has no stages. `weight` names an optional sample weight
    column; by default all rows are weighted equally.
    """
    if train_df.isEmpty():
        PipelineModel([]).save(path)
        return
    stages, input_cols = [], list(numeric_cols)
    if categorical_cols:
        stages.append(
            FeatureHasher(
                inputCols=list(categorical_cols),
                numFeatures=_HASHED_FEATURES,
                outputCol="hashed",
            )
        )
        input_cols.append("hashed")
    stages.append(VectorAssembler(inputCols=input_cols, outputCol="features"))
    regression = LogisticRegression(
        family="binomial", regParam=penalty, maxIter=30, tol=1e-4
    )
    stages.append(regression.setWeightCol(weight) if weight else regression)
    Pipeline(stages=stages).fit(
        train_df.withColumn("label", F.expr("double(label)"))
    ).save(path)


def classify(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Add the saved classifier's positive-class probability, or 0.5 if it had no training data."""
    model = PipelineModel.load(path)
    if not model.stages:
        return df.withColumn(output_col, F.lit(0.5))
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )

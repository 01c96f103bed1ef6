"""Segment renters by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.analytics.leads import renters
from fleetledger.dates import PERIOD_CLOSE
from fleetledger.functions.times import truncate_to_date, timestamp_lit
from fleetledger.operators.versions import current_versions, versions_at
from fleetledger.schema import LEAD
from fleetledger.session import run_concurrently
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import Scratch, new_output_path, write_and_read

_RFM_MEASURES = ("recency_days", "rentals", "spend")

# Try both modes: k-means|| can waste clusters on outliers, and random on near-identical renters.
_INIT_MODES = ("k-means||", "random", "random")


def _log_transform(col_name: str) -> Column:
    return F.log1p(F.greatest(F.col(col_name).cast("double"), F.lit(0.0)))


def _standardise_features(rfm_df: DataFrame) -> Column:
    """Scale the log-transformed RFM measures to zero mean and unit variance across all renters."""
    moments = rfm_df.agg(
        *(
            F.array(F.avg(_log_transform(name)), F.stddev_pop(_log_transform(name)))
            for name in _RFM_MEASURES
        )
    ).first()
    scaled = (
        (_log_transform(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_RFM_MEASURES, moments, strict=True)
    )
    return F.array(*scaled)


def _fit_best_kmeans(features: DataFrame, n_segments: int) -> KMeansModel:
    estimators = (
        KMeans(
            k=n_segments, initMode=mode, seed=seed, tol=0.01, predictionCol="segment"
        )
        for seed, mode in enumerate(_INIT_MODES)
    )
    models = run_concurrently(
        features.sparkSession,
        *(partial(estimator.fit, features) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def segment_renters(
    leads: DataFrame, output_dir: str, n_segments: int = 5, now: datetime = PERIOD_CLOSE
) -> DataFrame:
    """Assign each renter to a k-means segment.

    Writes the assignments and each segment's centroid and size to `output_dir`, which must be a new
    directory.
    """
    recency = F.datediff(
        truncate_to_date(timestamp_lit(now)), truncate_to_date("last_booked")
    )
    with Scratch(leads.sparkSession) as scratch:
        rfm_df, n_renters = scratch.hold_and_measure(
            renters(leads)
            .withColumn("recency_days", recency)
            .select("license", *_RFM_MEASURES),
            F.count("*"),
        )
        features = rfm_df.withColumn("point", _standardise_features(rfm_df))
        features = features.withColumn("features", array_to_vector("point"))
        if n_renters:
            assignments = _fit_best_kmeans(features, n_segments).transform(features)
        else:
            assignments = features.withColumn("segment", F.lit(0))
        assignments = write_and_read(
            assignments.drop("features"), f"{output_dir}/renters"
        )

    centroid_cols = (
        F.avg(F.col("point")[i]).alias(f"{name}_centre")
        for i, name in enumerate(_RFM_MEASURES)
    )
    summary = assignments.groupBy("segment").agg(
        F.count("*").alias("renters"), *centroid_cols
    )
    summary.write.parquet(f"{output_dir}/segments")
    return assignments.drop("point")


def client_segments(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Cluster renters into five marketing segments by recency, frequency and spend.

    Returns one row per license with a won lead and saves the segment centroids and sizes. Uses the
    lead versions at `as_of` if given; otherwise current versions, with recency as of period close.
    """
    history = Inputs(spark, data_dir).history(LEAD)
    leads = versions_at(history, as_of) if as_of else current_versions(history)
    return segment_renters(
        leads, new_output_path(spark, "client-segments"), now=as_of or PERIOD_CLOSE
    )

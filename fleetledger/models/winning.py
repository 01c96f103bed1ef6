"""Estimate a lead's win probability from its status or from the features of its first version."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.dates import TRAINING_END
from fleetledger.functions.text import trim_and_lower, null_if_empty
from fleetledger.functions.times import (
    SECONDS_PER_DAY,
    exact_seconds_between,
    timestamp_lit,
)
from fleetledger.models.common import (
    ModelResult,
    classify,
    report_metrics,
    train_classifier,
)
from fleetledger.operators.versions import status_changes
from fleetledger.schema import LEAD, LOST, WON
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import Scratch, new_output_path, write_and_read

_WIN_PROBABILITY_SCHEMA = (
    "model string, status_id bigint, moves_out bigint, win_probability double"
)


def compute_win_probabilities(lead_history: DataFrame) -> DataFrame:
    """Compute the win probability per car model and status from observed status transitions.

    Spark aggregates the transitions to one row per car model and status pair. Each car model's
    absorbing Markov chain is then solved exactly, including cycles.
    """

    def solve_markov_chain(transitions: pd.DataFrame) -> pd.DataFrame:
        edges = transitions[["from_status_id", "to_status_id"]].to_numpy()
        statuses, status_indices = np.unique(edges, return_inverse=True)
        counts = np.zeros((len(statuses), len(statuses)), dtype=np.int64)
        counts[tuple(status_indices.reshape(edges.shape).T)] = transitions["moves"]
        outgoing_counts = counts.sum(axis=1)

        is_won = statuses == WON
        transition_matrix = counts / np.maximum(outgoing_counts, 1)[:, None]
        transition_matrix[is_won | (statuses == LOST)] = 0
        # Zero out states that cannot reach a win, as their cycles would make the system singular.
        can_win = is_won
        while (frontier := ~can_win & (transition_matrix @ can_win > 0)).any():
            can_win = can_win | frontier
        transition_matrix[~can_win] = 0
        win_probs = np.linalg.solve(
            np.eye(len(statuses)) - transition_matrix, is_won.astype(float)
        )
        return pd.DataFrame(
            {
                "model": transitions["from_model"].iloc[0],
                "status_id": statuses,
                "moves_out": outgoing_counts,
                "win_probability": np.where(
                    can_win & ~is_won, win_probs.clip(0, 1), is_won
                ),
            }
        )

    return (
        status_changes(lead_history)
        .where("to_status_id IS NOT NULL")
        .groupBy("from_model", "from_status_id", "to_status_id")
        .agg(F.count("*").alias("moves"))
        .groupBy("from_model")
        .applyInPandas(solve_markov_chain, _WIN_PROBABILITY_SCHEMA)
    )


def _label_first_versions(lead_history: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each lead's first version, if open, with its outcome at `cutoff` and latest outcome."""
    lead_window = Window.partitionBy("id")
    valid_from = F.col("valid_from")
    status = F.col("status_id")
    outcome = F.when(status.isin(WON, LOST), status == WON)
    derived_cols = {
        "first_from": F.min(valid_from).over(lead_window),
        "label": F.max_by(
            outcome, F.when(valid_from < timestamp_lit(cutoff), valid_from)
        ).over(lead_window),
        "won": F.max_by(outcome, valid_from).over(lead_window),
        "is_new": valid_from >= timestamp_lit(cutoff),
    }
    return lead_history.withColumns(derived_cols).where(
        (valid_from == F.col("first_from")) & outcome.isNull()
    )


def evaluate_ranking(scores: DataFrame) -> DataFrame:
    """Return the won and lost counts and the ROC AUC of the scored leads."""
    eval_df = scores.where("won IS NOT NULL").selectExpr(
        "win_probability", "double(won) AS label"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="win_probability").evaluate(
        eval_df
    )
    counts = scores.agg(
        F.count_if("won").alias("won"), F.count_if(~F.col("won")).alias("lost")
    )
    return counts.withColumn(
        "area_under_roc", F.when(F.expr("won > 0 AND lost > 0"), auc)
    )


def score_new_leads(
    lead_history: DataFrame, output_dir: str, cutoff: datetime = TRAINING_END
) -> ModelResult:
    """Train on leads won or lost before `cutoff` and score leads first seen at or after it.

    Features come only from each lead's first version. Writes the model, scores and metrics to
    `output_dir`, which must be a new directory.
    """

    def log_days(start: str, end: str) -> Column:
        return F.log1p(
            F.greatest(exact_seconds_between(start, end) / SECONDS_PER_DAY, F.lit(0))
        )

    numeric_cols = {
        "notice": log_days("created_at", "rental_start"),
        "length": log_days("rental_start", "rental_end"),
        "has_period": F.expr("(rental_end > rental_start) IS TRUE"),
        "has_budget": F.expr("(budget > 0) IS TRUE"),
        "has_license": null_if_empty("license").isNotNull(),
        "has_plate": null_if_empty("plate").isNotNull(),
    }
    categorical_cols = {
        "status": F.col("status_id").cast("string"),
        "car_model": trim_and_lower("model"),
    }
    features = _label_first_versions(lead_history, cutoff).withColumns(
        numeric_cols | categorical_cols
    )

    with Scratch(lead_history.sparkSession) as scratch:
        leads = scratch.hold(
            features.select(
                "id", "is_new", "label", "won", *numeric_cols, *categorical_cols
            )
        )
        train_df = leads.where("label IS NOT NULL")
        train_classifier(
            train_df,
            list(numeric_cols),
            list(categorical_cols),
            f"{output_dir}/model",
            penalty=0.01,
        )
        scored = classify(
            leads.where("is_new"), f"{output_dir}/model", "win_probability"
        )
        scores = write_and_read(
            scored.selectExpr("id AS lead_id", "win_probability", "won"),
            f"{output_dir}/scores",
        )
    return ModelResult(scores, report_metrics(evaluate_ranking(scores), output_dir))


def status_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an open lead's win probability given its status and car model.

    Returns one row per car model and status that occurs in a transition.
    """
    return compute_win_probabilities(Inputs(spark, data_dir).history(LEAD))


def lead_win_model(
    spark: SparkSession, data_dir: str, *, as_of: datetime = TRAINING_END
) -> DataFrame:
    """Return each recent lead's win probability, scored on its first version, and its outcome."""
    history = Inputs(spark, data_dir).history(LEAD)
    return score_new_leads(
        history, new_output_path(spark, "lead-win-model"), as_of
    ).rows

"""Evaluate models on held-out data and check for target leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pytest

from fleetledger.dates import TRAINING_END
from fleetledger.functions.times import timestamp_lit
from fleetledger.models.segments import segment_renters
from fleetledger.models.winning import score_new_leads, compute_win_probabilities
from fleetledger.operators.rows import first_per_key
from fleetledger.operators.versions import loaded_before
from fleetledger.schema import LEAD, LOST, WON
from fleetledger.sources.inputs import Inputs
from tests.support import at, create_df, rows_of, sql

MARCH = at("2025-03-02")


@pytest.fixture
def inputs(spark, medium_dir):
    return Inputs(spark, medium_dir)


def test_win_probabilities_match_iterative_markov_solution(
    awkward_tables, awkward_inputs
):
    transitions = defaultdict(Counter)
    versions = sorted(
        awkward_tables["lead_history"], key=lambda row: (row["id"], row["valid_from"])
    )
    for old, new in pairwise(versions):
        source, target = old["status_id"], new["status_id"]
        if old["id"] == new["id"] and source != target and None not in (source, target):
            transitions[old["model"], source][target] += 1
            transitions.setdefault((old["model"], target), Counter())
    probabilities = {
        (model, status): float(status == WON) for model, status in transitions
    }
    for _ in range(2000):
        for (model, status), targets in transitions.items():
            if targets and status not in (WON, LOST):
                weighted_sum = sum(
                    n * probabilities[model, target] for target, n in targets.items()
                )
                probabilities[model, status] = weighted_sum / targets.total()

    result = compute_win_probabilities(awkward_inputs.history(LEAD)).collect()
    assert {row[:2]: row.moves_out for row in result} == {
        k: v.total() for k, v in transitions.items()
    }
    assert {row[:2]: row.win_probability for row in result} == pytest.approx(
        probabilities
    )


def test_closed_cycle_has_zero_win_probability(spark):
    versions = [
        {"id": lead_id, "status_id": status, "valid_from": MARCH + timedelta(day)}
        for lead_id, path in enumerate([(1, 2, 1), (3, 1), (3, WON, 3)])
        for day, status in enumerate(path)
    ]
    result = compute_win_probabilities(create_df(spark, LEAD.history_columns, versions))
    assert rows_of(result, "status_id", "win_probability") == [
        (1, 0),
        (2, 0),
        (3, 0.5),
        (WON, 1),
    ]


def test_win_model_ranks_held_out_leads_without_leakage(inputs, tmp_path):
    history = inputs.history(LEAD)
    scores, metrics = score_new_leads(history, f"{tmp_path}/all")
    rows = scores.collect()
    won_scores, lost_scores = (
        np.array([r.win_probability for r in rows if r.won is label])
        for label in (True, False)
    )
    auc = (np.sign(won_scores[:, None] - lost_scores[None, :]).mean() + 1) / 2
    assert auc > 0.7
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)

    first_versions = first_per_key(history, ["id"], ["valid_from"])
    truncated_history = (
        loaded_before(history, TRAINING_END).union(first_versions).distinct()
    )
    leakage_free_scores = dict(
        rows_of(
            score_new_leads(truncated_history, f"{tmp_path}/known").rows,
            "lead_id",
            "win_probability",
        )
    )
    assert leakage_free_scores == pytest.approx(
        {row.lead_id: row.win_probability for row in rows}, abs=1e-4
    )


def test_identical_renters_share_a_segment(spark, tmp_path):
    base_lead = {"status_id": WON, "created_at": MARCH, "budget": Decimal("0.1")}
    leads = create_df(
        spark, LEAD.columns, [base_lead | {"license": f"L{n}"} for n in range(7)]
    )
    assert (
        len({row.segment for row in segment_renters(leads, str(tmp_path)).collect()})
        == 1
    )

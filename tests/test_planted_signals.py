"""Check that each model recovers a known signal from a small dataset that includes edge cases.

All leads, names and licenses are synthetic.
"""

import random
from datetime import timedelta
from decimal import Decimal
from itertools import chain, cycle, islice, product
from math import exp

import pytest
from pyspark.ml import PipelineModel

from fleetledger.dates import FORECAST_START, TRAINING_END
from fleetledger.models.budget import price_new_leads
from fleetledger.models.common import train_classifier
from fleetledger.models.demand import forecast_demand
from fleetledger.models.linkage import link_leads
from fleetledger.models.segments import segment_renters
from fleetledger.models.winning import score_new_leads
from fleetledger.schema import CLIENT, LEAD, LOST, WON
from tests.awkward import EPOCH
from tests.support import create_df, rows_of

PAST = TRAINING_END - timedelta(30)
LATER = TRAINING_END + timedelta(1)


def versions(key, first_load_ts, *updates):
    """Yield history rows one day apart, applying each update on top of the previous version."""
    values = {"id": key, "created_at": first_load_ts}
    for i, update in enumerate(updates):
        values = values | update
        load_ts = first_load_ts + timedelta(i)
        yield values | {"valid_from": load_ts, "is_current": i == len(updates) - 1}


def test_short_notice_leads_get_higher_win_probability(spark, tmp_path):
    rng, rows = random.Random(1), []
    for key in range(300):
        created_at = rng.choice([PAST, LATER])
        notice_days = rng.randrange(30)
        final_status = WON if notice_days + rng.randrange(10) < 20 else LOST
        initial_state = {
            "rental_start": created_at + timedelta(notice_days),
            "model": rng.choice([None, "", "A"]),
        }
        rows += versions(key, created_at, initial_state, {"status_id": final_status})
    rows += versions(-1, LATER, {})
    rows += versions(
        -2, LATER, {"status_id": 5, "model": "unseen", "rental_end": EPOCH}
    )
    rows += versions(-3, LATER, {"status_id": WON})

    scores, metrics = score_new_leads(
        create_df(spark, LEAD.history_columns, rows), str(tmp_path)
    )
    assert metrics["area_under_roc"] > 0.9
    edge_case_scores = scores.filter("lead_id < 0 AND win_probability BETWEEN 0 AND 1")
    assert rows_of(edge_case_scores, "lead_id", "won") == [(-2, None), (-1, None)]


@pytest.mark.parametrize(("past", "chance"), [([], 0.5), ([WON, WON], 1), ([LOST], 0)])
def test_empty_or_single_class_training_set_yields_probability(
    spark, tmp_path, past, chance
):
    rows = [*versions(-1, LATER, {})]
    for key, final_status in enumerate(past):
        rows += versions(key, PAST, {}, {"status_id": final_status})
    scores = score_new_leads(
        create_df(spark, LEAD.history_columns, rows), str(tmp_path)
    ).rows
    assert rows_of(scores) == [(-1, chance, None)]


def test_daily_rates_are_recovered_despite_budget_outliers(spark, tmp_path):
    def build_lead(key, created_at, model, days, budget=None):
        period = {"rental_start": LATER, "rental_end": LATER + timedelta(days)}
        return {
            "id": key,
            "created_at": created_at,
            "model": model,
            "budget": budget,
        } | period

    rows = [
        build_lead(0, PAST, model, days, Decimal(rate * days * error_factor))
        for model, rate in (("Small", 1000), ("Van", 5000))
        for days in (1, 2, 4)
        for error_factor in (1, 1, 1, 1, 100, 0, -1)
    ]
    rows += [
        build_lead(1, LATER, " VAN", 2.5),
        build_lead(2, LATER, "Small", 9),
        build_lead(3, LATER, None, 1),
    ]
    rows += [build_lead(4, LATER, "Van", 0), build_lead(5, LATER, "Van", -1)]
    prices = price_new_leads(create_df(spark, LEAD.columns, rows), str(tmp_path)).rows
    predicted = dict(rows_of(prices, "lead_id", "predicted_budget"))
    assert 999 < predicted.pop(3) < 5001
    assert predicted == pytest.approx({1: 15_000, 2: 9000})


def test_forecast_accounts_for_late_bookings(spark, tmp_path):
    rows = []
    for day in range(-130, 14):
        start = FORECAST_START + timedelta(day, hours=9)
        booking = {
            "model": "A",
            "rental_start": start,
            "rental_end": start + timedelta(hours=5),
        }
        for notice_days in (20, 20, 20, 20, 5, 5, 0, 0):
            rows += versions(len(rows), start - timedelta(notice_days), booking)
    rows += versions(-1, PAST, {"model": "never rented", "rental_end": EPOCH})
    rows += versions(
        -2, PAST, {"model": "", "rental_start": EPOCH, "rental_end": LATER}
    )

    forecast = forecast_demand(
        create_df(spark, LEAD.history_columns, rows), str(tmp_path)
    ).rows
    assert (
        rows_of(forecast, "model", "actual")
        == [("A", 8)] * 14 + [("never rented", 0)] * 14
    )
    assert all(
        row.forecast == pytest.approx(row.actual, abs=0.1) for row in forecast.collect()
    )


def test_segmentation_recovers_five_distinct_renter_profiles(spark, tmp_path):
    profiles = [
        (1, 1, 900),
        (200, 1, 900),
        (1, 9, 90_000),
        (200, 9, 900),
        (-5, 1, None),
    ]
    rows = [
        {
            "license": f"{profile_id}-{renter}",
            "status_id": WON,
            "created_at": LATER - timedelta(days_ago),
            "budget": budget and Decimal(budget + renter),
        }
        for profile_id, (days_ago, rentals, budget) in enumerate(profiles)
        for renter in range(12)
        for _ in range(rentals)
    ]
    rows += [
        rows[0] | {"license": ""},
        rows[0] | {"license": "lost", "status_id": LOST},
    ]
    result = segment_renters(
        create_df(spark, LEAD.columns, rows), str(tmp_path), now=LATER
    ).collect()
    assert len(result) == 60
    assert len({(row.license[0], row.segment) for row in result}) == 5
    assert {row.segment for row in result} == set(range(5))


def test_linkage_tolerates_typos_and_leaves_ambiguous_or_unknown_leads_unlinked(
    spark, tmp_path
):
    rng = random.Random(2)

    def random_string(alphabet):
        return "".join(rng.choices(alphabet, k=8))

    names = [
        f"{random_string('abcdefgh')} {random_string('klmnopqr')}" for _ in range(100)
    ]
    identities = [(name, random_string("0123456789")) for name in names + names[-10:]]
    clients, leads = [], []
    for key, (name, license) in enumerate(identities):
        clients += versions(key, PAST, {"client_name": name, "license": license})
        leads += versions(
            key, rng.choice([PAST, LATER]), {"client_name": name}, {"license": license}
        )
    lead_identities = [
        (identities[0][0].upper(), None),
        (identities[1][0], identities[1][1][:-1]),
        (identities[2][0][:-1] + "x", f" {identities[2][1]}"),
        (identities[99][0], "X" + identities[99][1][1:]),
        (identities[99][0], ""),
        (identities[3][0], "ZZZZZZZZ"),
        (None, None),
    ]
    for i, (name, license) in enumerate(lead_identities):
        leads += versions(1000 + i, LATER, {"client_name": name, "license": license})

    lead_history = create_df(spark, LEAD.history_columns, leads)
    client_history = create_df(spark, CLIENT.history_columns, clients)
    links, metrics = link_leads(lead_history, client_history, str(tmp_path))
    assert metrics["precision"] == 1
    assert rows_of(links, "lead_id", "outcome", "client_id") == [
        (1000, "linked", 0),
        (1001, "linked", 1),
        (1002, "linked", 2),
        (1003, "linked", 99),
        (1004, "ambiguous", None),
        (1005, "no_match", None),
        (1006, "no_match", None),
    ]


def test_same_name_clients_are_matched_despite_two_license_typos(spark, tmp_path):
    rng, clients, leads = random.Random(3), [], []
    for key in range(250):
        name = "Common Name" if key < 50 else "".join(rng.choices("abcdefgh", k=9))
        license = "".join(rng.choices("0123456789", k=10))
        clients += versions(key, PAST, {"client_name": name, "license": license})
        leads += versions(key, PAST, {"client_name": name}, {"license": license})
        if key < 50:
            chars = list(license)
            for i in rng.sample(range(10), 2):
                chars[i] = rng.choice(["X", "", chars[i] + "Y"])
            leads += versions(
                1000 + key, LATER, {"client_name": name, "license": "".join(chars)}
            )
    lead_history = create_df(spark, LEAD.history_columns, leads)
    client_history = create_df(spark, CLIENT.history_columns, clients)
    links = link_leads(lead_history, client_history, str(tmp_path)).rows
    assert rows_of(links, "lead_id", "client_id") == [
        (1000 + key, key) for key in range(50)
    ]


def run_linkage(spark, output_dir, client_identities, lead_identities):
    """Link the given leads to clients, training the model on 200 generated baseline clients.

    `client_identities` holds a list of (name, license) versions per client, and `lead_identities`
    holds one such pair per lead. Positions in each collection are used as ids.
    """

    def build_identity(name, license):
        return {"client_name": name, "license": license}

    rng, clients, leads = random.Random(5), [], []
    for key in range(1000, 1200):
        name, license = (
            "".join(rng.choices("abcdefgh", k=9)),
            f"DL{rng.randrange(10**10):010}",
        )
        entered_name = name if key % 4 else name[:-1] + "x"
        clients += versions(key, PAST, build_identity(name, license))
        leads += versions(
            key, PAST, build_identity(entered_name, None), {"license": license}
        )
        if key % 5 == 0:
            clients += versions(
                -key, PAST, build_identity(name, f"DL{rng.randrange(10**10):010}")
            )
    for key, identities in enumerate(client_identities):
        clients += versions(
            key, PAST, *(build_identity(*identity) for identity in identities)
        )
    for key, identity in enumerate(lead_identities):
        leads += versions(key, LATER, build_identity(*identity))
    lead_history = create_df(spark, LEAD.history_columns, leads)
    return link_leads(
        lead_history, create_df(spark, CLIENT.history_columns, clients), str(output_dir)
    ).rows


def test_same_name_clients_are_matched_despite_two_typos_in_long_licenses(
    spark, tmp_path
):
    rng = random.Random(6)
    client_identities = []
    lead_identities = []
    for digits in (10, 14):
        # Synthetic typos: substitution, deletion and insertion.
        for first_edit, second_edit in product(["X", "", "{}Y"], repeat=2):
            license = "DL" + "".join(rng.choices("0123456789", k=digits))
            chars = list(license)
            chars[3], chars[8] = first_edit.format(chars[3]), second_edit.format(
                chars[8]
            )
            client_identities.append([("Common Name", license)])
            lead_identities.append(("Common Name", "".join(chars)))
    links = run_linkage(spark, tmp_path, client_identities, lead_identities)
    assert rows_of(links, "lead_id", "client_id") == [(key, key) for key in range(18)]


def test_shared_name_does_not_exclude_client_from_scoring(spark, tmp_path):
    rng = random.Random(7)

    def build_same_name_clients(name):
        return [[(name, f"DL{rng.randrange(10**10):010}")] for _ in range(2)]

    target_clients = [
        [("Anna Unlicensed", None)],
        [("Boris Misspelt", "DL1111122222")],
        [("Clara Twicewrong", "DL1234567890")],
        [("Denis Thricewrong", "DL09876543210987654321")],
        [("Elena Twin", None)],
        [("Fedor Renewed", None)],
    ]
    client_identities = []
    for identities in target_clients:
        client_identities += [
            *build_same_name_clients(identities[0][0]),
            identities,
            *build_same_name_clients(identities[0][0]),
        ]
    client_identities += [
        target_clients[4],
        [*target_clients[5], ("Fedor Renewed", "DL3333344444")],
    ]
    # These typos are synthetic.
    expected = {
        ("Anna Unlicensed", "DL5555566666"): ("linked", 2),
        ("Boris Misspelx", None): ("ambiguous", None),
        ("Clara Twicewronx", "DL12X3456Y890"): ("linked", 12),
        ("Denis Thricewrong", "DL09X76543Y10987Z54321"): ("linked", 17),
        ("Elena Twin", "DL7777788888"): ("ambiguous", None),
        ("Fedor Renewed", "DL9999900000"): ("linked", 27),
        ("Boris Misspelt", "ZZZZZZZZZZZZ"): ("no_match", None),
    }
    links = (
        run_linkage(spark, tmp_path, client_identities, expected)
        .orderBy("lead_id")
        .collect()
    )
    assert [(row.outcome, row.client_id) for row in links] == list(expected.values())
    assert all(row.match_probability is not None for row in links)


def capture_linkage_training(spark, monkeypatch, output_dir, n_blank, n_namesakes):
    """Return the linkage classifier's training data and its fitted intercept and coefficients.

    Each lead only has a license in its last version. `n_blank` leads have no name, and
    `n_namesakes` leads share the same name.
    """

    def capture_and_train(training_df, *args, **kwargs):
        training_df.write.parquet(f"{output_dir}/lessons")
        train_classifier(training_df, *args, **kwargs)

    rng, clients, leads = random.Random(8), [], []
    for key, name in enumerate([None] * n_blank + ["Common Name"] * n_namesakes):
        license = f"DL{rng.randrange(10**10):010}"
        clients += versions(key, PAST, {"client_name": name, "license": license})
        leads += versions(
            key, PAST, {"client_name": name}, {"license": ""}, {"license": license}
        )
    monkeypatch.setattr(
        "fleetledger.models.linkage.train_classifier", capture_and_train
    )
    lead_history = create_df(spark, LEAD.history_columns, leads)
    link_leads(
        lead_history, create_df(spark, CLIENT.history_columns, clients), str(output_dir)
    )
    model = PipelineModel.load(f"{output_dir}/model").stages[-1]
    return spark.read.parquet(f"{output_dir}/lessons"), [
        model.intercept,
        *model.coefficients,
    ]


def test_weighted_training_rows_represent_all_pairs_for_shared_mentions(
    spark, monkeypatch, tmp_path
):
    training_df, _ = capture_linkage_training(
        spark, monkeypatch, tmp_path, n_blank=1000, n_namesakes=500
    )
    assert training_df.count() < 1_000_100
    weight_totals = training_df.groupBy("has_licenses", "has_names", "label").sum(
        "weight"
    )
    # Each lead has two versions without a license: null and empty string. Once it has a license,
    # a same-name lead gets the first and last client with that name as negative examples.
    assert rows_of(weight_totals) == [
        (False, False, False, 2 * 1000 * 999),
        (False, False, True, 2 * 1000),
        (False, True, False, 2 * 500 * 499),
        (False, True, True, 2 * 500),
        (True, False, True, 1000),
        (True, True, False, 2 * 499),
        (True, True, True, 500),
    ]


def test_weighted_and_unweighted_training_yield_same_coefficients(
    spark, monkeypatch, tmp_path
):
    unweighted_df, expected = capture_linkage_training(
        spark, monkeypatch, tmp_path / "single", 400, 200
    )
    monkeypatch.setattr("fleetledger.models.linkage._TRAINING_ROWS", 100_000)
    weighted_df, actual = capture_linkage_training(
        spark, monkeypatch, tmp_path / "weighted", 400, 200
    )
    assert unweighted_df.count() == 2 * 400**2 + 2 * 200**2 + 600 + 2 * 199
    assert weighted_df.count() < 100_000
    assert actual == pytest.approx(expected, abs=1e-3)


def test_rate_card_covers_all_accounts_and_effects_grow_with_rental_count(
    spark, tmp_path
):
    rng = random.Random(4)
    period = {"rental_start": LATER, "rental_end": LATER + timedelta(1)}
    accounts = {f"USUAL{n}": (20, rng.gauss(0, 0.1)) for n in range(30)}
    accounts |= {f"CHEAP{n_rentals}": (n_rentals, -0.3) for n_rentals in (1, 5, 29, 31)}
    rows = [
        {
            "created_at": PAST,
            "license": license,
            "budget": Decimal(round(1000 * exp(effect + noise))),
        }
        | period
        for license, (n_rentals, effect) in accounts.items()
        for noise in islice(chain([0], cycle([0.1, -0.1])), n_rentals)
    ]
    price_new_leads(create_df(spark, LEAD.columns, rows), str(tmp_path))
    rate_card = dict(
        rows_of(spark.read.parquet(f"{tmp_path}/model"), "level", "effect")
    )
    assert rate_card.keys() >= accounts.keys()
    assert (
        0
        > rate_card["CHEAP1"]
        > rate_card["CHEAP5"]
        > rate_card["CHEAP29"]
        > rate_card["CHEAP31"]
    )
    assert rate_card["CHEAP29"] == pytest.approx(rate_card["CHEAP31"], rel=0.05)


def test_forecast_with_long_half_life_uses_old_history(spark, tmp_path):
    rows = []
    for day in [*range(-400, -200), *range(14)]:
        start = FORECAST_START + timedelta(day, hours=9)
        booking = {
            "model": "A",
            "rental_start": start,
            "rental_end": start + timedelta(hours=5),
        }
        for notice_days in (20, 20, 0, 0):
            rows += versions(len(rows), start - timedelta(notice_days), booking)
    history = create_df(spark, LEAD.history_columns, rows)
    forecast = forecast_demand(history, str(tmp_path), half_life=1000).rows.collect()
    assert [row.forecast for row in forecast] == pytest.approx([4] * 14, abs=1)

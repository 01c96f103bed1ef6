"""Record linkage between clients and leads whose license is missing, mistyped or outdated.

A *mention* is a normalized name and license. If all its populated fields match one client exactly,
that client is the only candidate; several exact matches are ambiguous. For other mentions, every
client that ever had a *similar* name or license is a candidate, with no cap on their number and
regardless of their other fields. Two spellings are similar if they are equal after deleting at most
one character from each (symmetric deletion). Blocking runs on distinct spellings before joining to
clients, and clients with identical names and licenses are counted and scored once as a group.

A classifier scores each candidate on name and license similarity, and the best match must lead by a
margin. It is trained on all historical variants of leads that currently have an exact link, using
other clients with the same or similar names or licenses as hard negatives.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.dates import TRAINING_END
from fleetledger.functions.text import latin_code, name_key, edit_similarity
from fleetledger.functions.times import timestamp_lit
from fleetledger.models.common import (
    ModelResult,
    classify,
    report_metrics,
    train_classifier,
)
from fleetledger.operators.joins import lookup, force_sort_merge_join, skew_safe_join
from fleetledger.operators.rows import union_by_name
from fleetledger.operators.versions import current_versions
from fleetledger.schema import CLIENT, LEAD
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import Scratch, new_output_path, write_and_read

_MENTION_KEY = ["name_key", "license_key"]
_SPELLING_KEY = ["part", "spelling"]

# License equality is deliberately excluded to avoid label leakage. The labels are derived from it,
# so the model would learn to reject every typo.
_FEATURES = [
    "has_names",
    "same_name",
    "name_likeness",
    "has_licenses",
    "license_likeness",
]

# Above this count, identical training examples are merged into weighted rows. None are dropped.
_TRAINING_ROWS = 1_000_000


def _add_mention_key(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"name_key": name_key("client_name"), "license_key": latin_code("license")}
    )


def _explode_spellings(df: DataFrame) -> DataFrame:
    """Unpivot the name and license keys into (`part`, `spelling`) rows, dropping nulls."""
    unpivot_expr = (
        "stack(2, 'name', name_key, 'license', license_key) AS (part, spelling)"
    )
    return df.selectExpr("*", unpivot_expr).filter("spelling IS NOT NULL")


def _build_blocking_keys(df: DataFrame) -> DataFrame:
    """Hash each distinct spelling and its single-character deletions into blocking keys (`clue`).

    A hash collision only adds a low-scoring candidate.
    """
    hash_expr = "xxhash64(part, overlay(spelling, '', place, 1))"
    blocking_keys = F.expr(
        f"transform(sequence(1, length(spelling) + 1), place -> {hash_expr})"
    )
    spellings = _explode_spellings(df).select("part", "spelling").distinct()
    return force_sort_merge_join(
        spellings.withColumn("clue", F.explode(F.array_distinct(blocking_keys)))
    )


def _find_similar_spellings(mentions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pair each mention with every similar client `spelling` of the same `part`."""
    client_keys = _build_blocking_keys(profiles).selectExpr("clue", "spelling AS known")
    similar = (
        skew_safe_join(_build_blocking_keys(mentions), client_keys, ["clue"])
        .drop("clue")
        .distinct()
    )
    matches = skew_safe_join(
        _explode_spellings(mentions), force_sort_merge_join(similar), _SPELLING_KEY
    )
    return matches.drop("spelling").withColumnRenamed("known", "spelling")


def _deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Merge clients with identical profile sets, keeping the lowest ID and a count (`holders`)."""
    return (
        profiles.groupBy("client_id")
        .agg(F.sort_array(F.collect_set(F.struct(*_MENTION_KEY))).alias("forms"))
        .groupBy("forms")
        .agg(F.min("client_id").alias("client_id"), F.count("*").alias("holders"))
        .select("client_id", "holders", F.inline("forms"))
    )


def _count_exact_matches(profiles: DataFrame) -> DataFrame:
    """Return the client count (`holders`) and lowest ID per name, license and name-license pair."""
    key_variants = "stack(3, name_key, license_key, name_key, NULL, NULL, license_key)"
    return (
        profiles.selectExpr("client_id", f"{key_variants} AS (name_key, license_key)")
        .dropna(how="all", subset=_MENTION_KEY)
        .groupBy(*_MENTION_KEY)
        .agg(
            F.min("client_id").alias("client_id"),
            F.count_distinct("client_id").alias("holders"),
        )
    )


def _generate_candidate_pairs(
    mentions: DataFrame, profiles: DataFrame, scratch: Scratch
) -> DataFrame:
    """Generate the mention-client pairs to compare.

    `holders` counts tied clients and is null for non-candidates. `teaches` flags training pairs.
    """
    match_counts = scratch.hold(
        skew_safe_join(mentions, _count_exact_matches(profiles), _MENTION_KEY, "left")
    )
    exact_matches = match_counts.filter("holders > 0").select(
        *_MENTION_KEY, "client_id", "holders"
    )
    flagged_mentions = match_counts.selectExpr(
        *_MENTION_KEY, "in_doubt", "to_link AND holders IS NULL AS is_open"
    )
    similar = scratch.hold(
        _find_similar_spellings(
            flagged_mentions.filter("is_open OR in_doubt"), profiles
        )
    )

    client_spellings = force_sort_merge_join(
        _explode_spellings(_deduplicate_profiles(profiles)).drop(*_MENTION_KEY)
    )
    candidates = skew_safe_join(
        similar.filter("is_open"), client_spellings, _SPELLING_KEY
    ).select(*exact_matches.columns)

    # Cap negatives at two per spelling, or one common name would train the model to ignore names.
    min_max_ids = F.expr(
        "array_distinct(array(min(client_id), max(client_id))) AS ends"
    )
    negative_clients = force_sort_merge_join(
        _explode_spellings(profiles).groupBy(*_SPELLING_KEY).agg(min_max_ids)
    )
    hard_negatives = skew_safe_join(
        similar.filter("in_doubt"), negative_clients, _SPELLING_KEY
    ).selectExpr(*_MENTION_KEY, "explode(ends) AS client_id")
    return union_by_name(
        [
            candidates,
            union_by_name([exact_matches, hard_negatives]).withColumn(
                "teaches", F.lit(True)
            ),
        ]
    )


def _compute_similarity_features(
    candidate_pairs: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute each pair's highest name and license similarity across the client's history."""
    pairs = candidate_pairs.groupBy(*_MENTION_KEY, "client_id").agg(
        F.min("holders").alias("holders"), F.bool_or("teaches").alias("teaches")
    )
    client_aliases = profiles.selectExpr(
        "client_id", "name_key known_name", "license_key known_license"
    )
    name_similarity = F.max(edit_similarity("name_key", "known_name"))
    license_similarity = F.max(edit_similarity("license_key", "known_license"))
    return (
        skew_safe_join(pairs, client_aliases, ["client_id"])
        .groupBy(*_MENTION_KEY, "client_id", "holders", "teaches")
        .agg(
            name_similarity.isNotNull().alias("has_names"),
            name_similarity.eqNullSafe(1).alias("same_name"),
            F.zeroifnull(name_similarity).alias("name_likeness"),
            license_similarity.isNotNull().alias("has_licenses"),
            F.zeroifnull(license_similarity).alias("license_likeness"),
        )
    )


def _aggregate_training_examples(
    labeled_mentions: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Count training examples (`times`) per distinct combination of features and label.

    A labeled mention yields one example per training pair with its key. Counts are derived from
    aggregates, because a direct join would grow quadratically for blank mentions and common names.

    Leads with a mistyped license have no known client, so history has no labeled typos. To simulate
    them, 10% of positive pairs are scored as if one character were wrong, and 10% as if two were.
    """
    n_typos = "CASE pmod(hash(name_key, license_key), 10) WHEN 0 THEN 1 WHEN 1 THEN 2 ELSE 0 END"
    typo_penalty = F.expr(
        f"IF(label AND license_likeness = 1, {n_typos} / length(license_key), 0)"
    )
    pair_key = [*_MENTION_KEY, "client_id"]
    positives = labeled_mentions.withColumnRenamed("true_id", "client_id")
    per_client = positives.groupBy(*pair_key).agg(F.count("*").alias("n_true"))
    per_mention = per_client.groupBy(*_MENTION_KEY).agg(
        F.sum("n_true").alias("n_examples")
    )
    train_pairs = skew_safe_join(pairs.filter("teaches"), per_mention, _MENTION_KEY)
    return (
        skew_safe_join(train_pairs, per_client, pair_key, "left")
        .fillna(0, ["n_true"])
        .selectExpr(
            "*", "stack(2, true, n_true, false, n_examples - n_true) AS (label, times)"
        )
        .filter("times > 0")
        .withColumn("license_likeness", F.col("license_likeness") - typo_penalty)
        .groupBy(*_FEATURES, "label")
        .agg(F.sum("times").alias("times"))
    )


def _expand_weighted_examples(example_counts: DataFrame, total: int) -> DataFrame:
    """Expand each example into rows whose `weight` sums to `times`; `total` is the sum of `times`.

    One row per example would change the model: Spark treats a heavily weighted row as a single
    observation when estimating a feature's standard deviation, which scales the regularization.
    Row weights are therefore capped at `ceil(total / _TRAINING_ROWS)`.
    """
    max_weight = max(-(-total // _TRAINING_ROWS), 1)
    return (
        example_counts.selectExpr(
            *_FEATURES, "label", f"explode(sequence(times, 1, -{max_weight})) AS rest"
        )
        .selectExpr(*_FEATURES, "label", f"least(rest, {max_weight}) AS weight")
        .repartition(example_counts.sparkSession.sparkContext.defaultParallelism)
    )


def _select_best_matches(
    scored: DataFrame, threshold: float, margin: float
) -> DataFrame:
    """Select each mention's top candidate; linking needs over `margin` times the runner-up's odds."""
    prob = F.col("match_probability")
    rank_window = Window.partitionBy(*_MENTION_KEY).orderBy(prob.desc(), "client_id")
    next_prob = F.lead(prob, 1, 0.0).over(rank_window)
    is_unambiguous = (F.col("holders") == 1) & (
        prob * (1 - next_prob) > margin * next_prob * (1 - prob)
    )
    outcome = (
        F.when(prob <= threshold, "no_match")
        .when(is_unambiguous, "linked")
        .otherwise("ambiguous")
    )
    return (
        scored.withColumns(
            {"outcome": outcome, "place": F.row_number().over(rank_window)}
        )
        .filter("place = 1")
        .selectExpr(
            *_MENTION_KEY,
            "IF(outcome = 'linked', client_id, NULL) client_id",
            "match_probability",
            "outcome",
        )
    )


def _build_labeled_mentions(
    lead_history: DataFrame, leads: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return all historical mentions of leads with a known client (`true_id`).

    `in_doubt` flags mentions of leads whose license was ever missing or wrong. For leads created at
    or after `cutoff`, only mentions without the correct license are kept, as the `held_out` set.
    """
    linked = leads.filter("true_id IS NOT NULL").select(
        "id",
        "true_id",
        F.col("license").alias("true_license"),
        (F.col("created_at") >= timestamp_lit(cutoff)).alias("held_out"),
    )
    license_mismatch = F.expr("NOT license <=> true_license")
    spellings = (
        lead_history.join(linked, "id")
        .withColumn("in_doubt", F.max(license_mismatch).over(Window.partitionBy("id")))
        .filter(license_mismatch | ~F.col("held_out"))
        .groupBy("client_name", "license", "true_id", "held_out")
        .agg(F.max("in_doubt").alias("in_doubt"))
    )
    return _add_mention_key(spellings)


def link_leads(
    lead_history: DataFrame,
    client_history: DataFrame,
    output_dir: str,
    cutoff: datetime = TRAINING_END,
    threshold: float = 0.5,
    margin: float = 1.5,
    max_train_mentions: int = 500_000,
) -> ModelResult:
    """Link current leads whose license doesn't match exactly one current client, one row per lead.

    `outcome` is `linked` (with a `client_id`), `ambiguous` or `no_match`. The model is trained on
    mentions of leads created before `cutoff`, downsampled to about `max_train_mentions` if needed.
    It is evaluated on later leads, using versions from before their license was added or corrected.
    Writes the model, links and metrics to `output_dir`, which must be a new directory.
    """
    clients = current_versions(client_history)
    leads = lookup(current_versions(lead_history), clients, "license", role="true")
    with Scratch(lead_history.sparkSession) as scratch:
        leads = scratch.hold(
            leads.select("id", "created_at", "client_name", "license", "true_id")
        )
        unlinked = _add_mention_key(leads.filter("true_id IS NULL"))
        labeled_mentions, n_train_mentions = scratch.hold_and_measure(
            _build_labeled_mentions(lead_history, leads, cutoff),
            F.expr("count_if(NOT held_out)"),
        )
        is_sampled = (
            F.pmod(F.xxhash64(*_MENTION_KEY), F.lit(max(n_train_mentions, 1)))
            < max_train_mentions
        )
        train_mentions = labeled_mentions.filter("NOT held_out").filter(is_sampled)
        profiles = scratch.hold(
            _add_mention_key(client_history)
            .selectExpr("id AS client_id", *_MENTION_KEY)
            .distinct()
        )
        mentions_to_link = union_by_name(
            [unlinked, labeled_mentions.filter("held_out")]
        ).selectExpr(*_MENTION_KEY, "true to_link")
        mentions = (
            union_by_name([mentions_to_link, train_mentions])
            .groupBy(*_MENTION_KEY)
            .agg(*(F.bool_or(flag).alias(flag) for flag in ("to_link", "in_doubt")))
        )
        positives = train_mentions.selectExpr(
            *_MENTION_KEY, "true_id AS client_id", "true teaches"
        )
        candidate_pairs = union_by_name(
            [_generate_candidate_pairs(mentions, profiles, scratch), positives]
        )
        pairs = scratch.hold(_compute_similarity_features(candidate_pairs, profiles))

        example_counts, total = scratch.hold_and_measure(
            _aggregate_training_examples(train_mentions, pairs), F.sum("times")
        )
        train_df = scratch.hold(_expand_weighted_examples(example_counts, total or 0))
        train_classifier(
            train_df,
            _FEATURES,
            [],
            f"{output_dir}/model",
            penalty=0.0001,
            weight="weight",
        )
        scored = classify(
            pairs.filter("holders > 0"), f"{output_dir}/model", "match_probability"
        )
        best_matches = scratch.hold(_select_best_matches(scored, threshold, margin))

        metrics = skew_safe_join(
            labeled_mentions.filter("held_out"), best_matches, _MENTION_KEY, "left"
        ).agg(
            F.expr("count(*) AS mentions"),
            F.expr(
                "try_divide(count_if(client_id = true_id), count(client_id)) AS precision"
            ),
            F.expr("try_divide(count_if(client_id = true_id), count(*)) AS recall"),
        )
        links = skew_safe_join(unlinked, best_matches, _MENTION_KEY, "left").selectExpr(
            "id AS lead_id",
            "client_name",
            "license",
            "client_id",
            "match_probability",
            "coalesce(outcome, 'no_match') AS outcome",
        )
        return ModelResult(
            write_and_read(links, f"{output_dir}/links"),
            report_metrics(metrics, output_dir),
        )


def client_record_linkage(
    spark: SparkSession, data_dir: str, *, as_of: datetime = TRAINING_END
) -> DataFrame:
    """Find the likely client of each lead with no exact link by fuzzy name and license matching."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_output_path(spark, "client-record-linkage")
    return link_leads(
        inputs.history(LEAD), inputs.history(CLIENT), output_dir, as_of
    ).rows

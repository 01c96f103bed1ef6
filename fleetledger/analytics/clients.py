"""Reports on client value, retention, demographics and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.analytics.leads import renters, filter_won_leads_with_license
from fleetledger.functions.compare import null_sentinel
from fleetledger.functions.text import digits, trim_and_lower, normalize_alphanumeric
from fleetledger.functions.times import (
    EPOCH,
    truncate_to_date,
    exact_seconds_between,
    timestamp_lit,
    truncate_to_month,
    calendar_months_between,
)
from fleetledger.functions.values import money_or_zero, sum_money
from fleetledger.operators.graph import connected_components
from fleetledger.operators.joins import lookup, skew_safe_join
from fleetledger.operators.ranking import log_bucket, quantile_rank, values_at_ranks
from fleetledger.operators.rows import scalar_aggregate
from fleetledger.schema import CLIENT, LEAD, MONEY
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import Scratch, materialize


def compute_rfm_scores(renter_totals: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Score each renter's recency, frequency and spend (RFM) by quantile.

    To avoid a global sort, the few exact quantile cutoffs are attached to every row. A score is one
    plus the number of cutoffs that the value exceeds.
    """
    recency = exact_seconds_between(timestamp_lit(EPOCH), "last_booked")
    measures = {
        "recency_score": (recency, F.floor(recency / 3600).cast("bigint")),
        "frequency_score": (F.col("rentals"), log_bucket(F.col("rentals"))),
        "spend_score": (F.col("spend"), log_bucket(F.col("spend"))),
    }
    measure_structs = F.array(
        *(
            F.struct(
                F.lit(name).alias("score"),
                value.cast(MONEY).alias("value"),
                bucket.alias("band"),
            )
            for name, (value, bucket) in measures.items()
        )
    )
    ranks = {
        f"cut_{i}": quantile_rank(i, num_quantiles) for i in range(1, num_quantiles)
    }
    cutoffs = values_at_ranks(
        renter_totals.select(F.inline(measure_structs)),
        ["score"],
        "value",
        ranks,
        "band",
    )
    cutoffs_struct = F.struct(
        *(
            F.max(F.when(F.col("score") == name, F.array(*ranks))).alias(name)
            for name in measures
        )
    )

    def compute_score(name: str) -> Column:
        value, _ = measures[name]
        return (
            F.array_size(F.filter(f"_cuts.{name}", lambda cutoff: cutoff < value)) + 1
        )

    with_cutoffs = renter_totals.withColumn(
        "_cuts", scalar_aggregate(cutoffs, cutoffs_struct)
    )
    return with_cutoffs.withColumns(
        {name: compute_score(name) for name in measures}
    ).drop("_cuts")


def compute_cohort_retention(leads: DataFrame) -> DataFrame:
    """Compute retention and spend for each monthly cohort by months since the first booking."""
    bookings = filter_won_leads_with_license(leads).withColumn(
        "month", truncate_to_month("created_at")
    )
    first_month = F.min("month").over(Window.partitionBy("license"))
    activity = (
        bookings.groupBy("license", "month")
        .agg(F.sum("budget").alias("spend"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("renters"), F.sum("spend").alias("spend"))
    )
    activity = materialize(activity, "cohort-activity")

    window = Window.partitionBy("cohort_month").orderBy("month")
    fill_through_month = F.coalesce(
        F.add_months(F.lead("month").over(window), -1),
        scalar_aggregate(activity, F.max("month")),
    )
    month_spans = activity.withColumns(
        {
            "cohort_size": F.first("renters").over(window),
            "cumulative_spend": money_or_zero(F.sum("spend").over(window)),
            "age": calendar_months_between("cohort_month", "month"),
            "last_age": calendar_months_between("cohort_month", fill_through_month),
        }
    )
    is_active = F.col("months_since") == F.col("age")
    active_renters = F.when(is_active, F.col("renters")).otherwise(0)
    return month_spans.withColumn(
        "months_since", F.explode(F.sequence("age", "last_age"))
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        active_renters.alias("active_renters"),
        (active_renters / F.col("cohort_size")).alias("retention"),
        money_or_zero(F.when(is_active, F.col("spend"))).alias("spend"),
        "cumulative_spend",
    )


def aggregate_by_demographics(leads: DataFrame, clients: DataFrame) -> DataFrame:
    """Aggregate won rentals by the client's age decade at booking, gender and nationality."""
    client_cols = ["birth_date", "gender", "nationality"]
    joined = lookup(
        filter_won_leads_with_license(leads), clients, "license", "client", client_cols
    )

    born = F.col("birth_date")
    booked = truncate_to_date("created_at")
    before_birthday = F.struct(F.month(booked), F.day(booked)) < F.struct(
        F.month(born), F.day(born)
    )
    age = F.year(booked) - F.year(born) - before_birthday.cast("int")
    decade = F.when((born > null_sentinel("date")) & (born <= booked), age - age % 10)
    return (
        joined.filter("client_matches = 1")
        .groupBy(
            decade.alias("age_decade"),
            trim_and_lower("gender").alias("gender"),
            trim_and_lower("nationality").alias("nationality"),
        )
        .agg(
            F.count("*").alias("rentals"),
            F.count_distinct("client_id").alias("renters"),
            sum_money("budget").alias("revenue"),
        )
    )


def build_identity_clusters(client_history: DataFrame) -> DataFrame:
    """Cluster client ids that ever shared a license, phone or email, directly or transitively.

    Ids that share an identifier are linked to the lowest of them rather than pairwise, so the edge
    count stays linear even when millions of clients share a placeholder value.
    """
    identifiers = client_history.select(
        "id",
        normalize_alphanumeric("license").alias("license"),
        digits("phone").alias("phone"),
        trim_and_lower("email").alias("email"),
    )
    with Scratch(client_history.sparkSession) as scratch:
        unpivoted = (
            scratch.hold(identifiers).unpivot("id", None, "kind", "value").dropna()
        )
        shared = (
            unpivoted.groupBy("kind", "value")
            .agg(F.min("id").alias("parent"), F.max("id").alias("last"))
            .filter("parent < last")
        )
        edges = skew_safe_join(unpivoted, shared, ["kind", "value"]).selectExpr(
            "id AS node", "parent"
        )
        members = connected_components(edges, scratch).toDF("client_id", "cluster_id")
        members = materialize(members, "linked-clients")

    member_counts = members.groupBy("cluster_id").agg(F.count("*").alias("others"))
    clients = (
        client_history.selectExpr("id AS client_id")
        .distinct()
        .join(members, "client_id", "left")
        .selectExpr("client_id", "coalesce(cluster_id, client_id) AS cluster_id")
    )
    return skew_safe_join(clients, member_counts, ["cluster_id"], "left").selectExpr(
        "client_id", "cluster_id", "coalesce(others, 0) + 1 AS cluster_size"
    )


def client_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each renter from 1 to 5 on recency, frequency and spend.

    One row per license with a won lead. Equal values get equal scores.
    """
    inputs = Inputs(spark, data_dir)
    joined = lookup(
        renters(inputs.current(LEAD)), inputs.current(CLIENT), "license", "client"
    )
    totals = joined.select("license", "client_id", "last_booked", "rentals", "spend")
    return compute_rfm_scores(materialize(totals, "renter-totals"))


def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report renter retention and spend by months since the first booking.

    One row per cohort month and month offset, including months with no activity.
    """
    return compute_cohort_retention(Inputs(spark, data_dir).current(LEAD))


def renter_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by age decade, gender and nationality.

    One row per combination, over won leads whose license matches exactly one client.
    """
    inputs = Inputs(spark, data_dir)
    return aggregate_by_demographics(inputs.current(LEAD), inputs.current(CLIENT))


def client_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate client registrations linked by a license, phone or email.

    One row per client id, with the lowest id in its cluster and the cluster size.
    """
    return build_identity_clusters(Inputs(spark, data_dir).history(CLIENT))

"""Reports on the sales funnel and lead status transitions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.dates import PERIOD_CLOSE
from fleetledger.functions.times import (
    truncate_to_date,
    exact_seconds_between,
    timestamp_lit,
    truncate_to_month,
    rounded_seconds_between,
)
from fleetledger.functions.values import money_or_zero, sum_money
from fleetledger.operators.joins import skew_safe_join
from fleetledger.operators.periods import total_by_day
from fleetledger.operators.ranking import quantile_rank, values_at_ranks
from fleetledger.operators.rows import scalar_aggregate
from fleetledger.operators.versions import (
    loaded_before,
    spells,
    status_changes,
    version_window,
)
from fleetledger.schema import LEAD, LOST, RENTAL_PIPELINE_ID, WON
from fleetledger.sources.inputs import Inputs


def compute_daily_status_totals(lead_history: DataFrame) -> DataFrame:
    """Compute end-of-day lead counts and budget per status, including dates with no load."""
    last_load_date = scalar_aggregate(
        lead_history, truncate_to_date(F.max("valid_from"))
    )
    next_version_date = truncate_to_date(F.lead("valid_from").over(version_window()))
    version_spans = lead_history.select(
        "status_id",
        "budget",
        truncate_to_date("valid_from").alias("first_day"),
        F.coalesce(F.date_sub(next_version_date, 1), last_load_date).alias("last_day"),
    ).filter("first_day <= last_day")
    measures = {"budget": money_or_zero("budget")}
    return total_by_day(version_spans, ["status_id"], "stock_date", "leads", measures)


def build_cohort_funnel(
    lead_history: DataFrame, statuses: DataFrame, pipeline_id: int = RENTAL_PIPELINE_ID
) -> DataFrame:
    """Count the leads seen in each stage and the leads that reached it, per monthly cohort.

    Daily loads can miss a short-lived status, so a lead seen in a later stage also counts as having
    reached the earlier ones.
    """
    stages = statuses.filter(
        f"pipeline_id = {pipeline_id:d} AND status_sort IS NOT NULL"
        f" AND NOT is_archive AND status_id != {LOST}"
    )
    sorted_ids = F.sort_array(F.collect_list(F.struct("status_sort", "status_id")))[
        "status_id"
    ]
    cohort_status_sets = (
        lead_history.groupBy("id")
        .agg(
            truncate_to_month(F.min("created_at")).alias("cohort_month"),
            F.sort_array(F.collect_set("status_id")).alias("visited"),
        )
        .groupBy("cohort_month", "visited")
        .agg(F.count("*").alias("leads"))
        .withColumn("stages", scalar_aggregate(stages, sorted_ids))
    )
    remaining_stages = "slice(stages, place + 1, array_size(stages))"
    counts = (
        cohort_status_sets.select(
            "*", F.posexplode("stages").alias("place", "status_id")
        )
        .groupBy("cohort_month", F.expr("place + 1 AS stage_no"), "status_id")
        .agg(
            F.expr("sum(leads) AS cohort_leads"),
            F.expr("sum(IF(array_contains(visited, status_id), leads, 0)) AS seen"),
            F.expr(
                f"sum(IF(arrays_overlap(visited, {remaining_stages}), leads, 0)) AS reached"
            ),
        )
    )
    prev_reached = F.lag("reached").over(
        Window.partitionBy("cohort_month").orderBy("stage_no")
    )
    return counts.withColumn(
        "conversion", F.try_divide("reached", F.coalesce(prev_reached, "cohort_leads"))
    )


def build_transition_matrix(changes: DataFrame, statuses: DataFrame) -> DataFrame:
    """Compute transition counts, distinct leads and dwell times for each pair of statuses."""
    keys = ["from_status_id", "to_status_id"]
    totals = changes.groupBy(*keys).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("lead_id").alias("leads"),
        F.avg("dwell_seconds").alias("mean_dwell"),
    )
    median_ranks = {
        "lower": quantile_rank(1, 2),
        "upper": lambda n: quantile_rank(1, 2)(n + 1),
    }
    matrix = skew_safe_join(
        totals, values_at_ranks(changes, keys, "dwell_seconds", median_ranks), keys
    )
    for side in ("from", "to"):
        names = statuses.selectExpr(
            f"status_id AS {side}_status_id", f"status_name AS {side}_name"
        )
        matrix = matrix.join(names, f"{side}_status_id", "left")
    return matrix.selectExpr(
        *keys,
        "from_name",
        "to_name",
        "transitions",
        "leads",
        "transitions / sum(transitions) OVER (PARTITION BY from_status_id) AS share",
        "mean_dwell",
        "(lower + upper) / 2 AS median_dwell",
    )


def aggregate_status_paths(lead_spells: DataFrame) -> DataFrame:
    """Compute the lead count and mean duration for each distinct sequence of statuses."""
    step = F.struct("spell_no", F.expr("coalesce(string(status_id), 'null') AS status"))
    lead_paths = lead_spells.groupBy("lead_id").agg(
        F.sort_array(F.collect_list(step))["status"].alias("steps"),
        exact_seconds_between(F.min("entered_at"), F.max("entered_at")).alias(
            "seconds"
        ),
    )
    return lead_paths.groupBy(
        F.array_join("steps", ">").alias("path"),
        F.array_size("steps").alias("spells"),
        (F.array_size(F.array_distinct("steps")) < F.array_size("steps")).alias(
            "has_loop"
        ),
    ).agg(
        F.expr("count(*) AS leads"),
        F.expr("double(sum(seconds)) / count(*) AS mean_seconds"),
    )


def find_overdue_leads(
    lead_spells: DataFrame, as_of: datetime = PERIOD_CLOSE
) -> DataFrame:
    """Find open leads whose time in status exceeds the p90 of completed spells in that status."""
    non_terminal = lead_spells.filter(~F.col("status_id").isin(WON, LOST))
    completed = non_terminal.filter("left_at IS NOT NULL")
    p90 = values_at_ranks(
        completed,
        ["status_id"],
        "seconds_in_status",
        {"usual_seconds": quantile_rank(9, 10)},
    )
    elapsed = rounded_seconds_between("entered_at", timestamp_lit(as_of)).alias(
        "waiting_seconds"
    )
    ongoing = non_terminal.filter("left_at IS NULL").select(
        "lead_id", "status_id", "entered_at", elapsed
    )
    return skew_safe_join(ongoing, p90, ["status_id"]).filter(
        "waiting_seconds > usual_seconds"
    )


def build_weekly_pipeline_bridge(lead_history: DataFrame) -> DataFrame:
    """Compute weekly budget inflows, outflows and balances for open deals.

    A deal that closes with a new budget counts as a repricing, then an outflow at the new budget.
    """
    is_open = F.expr(f"(status_id IN ({WON}, {LOST})) IS NOT TRUE")
    budget = money_or_zero("budget")
    changes = lead_history.select(
        F.trunc(truncate_to_date("valid_from"), "week").alias("week"),
        "status_id",
        budget.alias("budget"),
        is_open.alias("is_open"),
        F.lag(is_open).over(version_window()).alias("was_open"),
        F.lag(budget).over(version_window()).alias("old_budget"),
    )
    flows = {
        "new_budget": "IF(was_open IS NULL AND is_open, budget, NULL)",
        "reopened_budget": "IF(NOT was_open AND is_open, budget, NULL)",
        "repriced_budget": "IF(was_open, budget - old_budget, NULL)",
        "won_budget": f"IF(was_open AND status_id = {WON}, budget, NULL)",
        "lost_budget": f"IF(was_open AND status_id = {LOST}, budget, NULL)",
    }
    weekly_totals = changes.groupBy("week").agg(
        *(sum_money(F.expr(flow)).alias(name) for name, flow in flows.items()),
        F.expr("count_if(is_open) - count_if(was_open) AS opened"),
    )
    # Carry each week's totals forward to every later week, which also fills weeks with no activity.
    last_load_date = scalar_aggregate(
        lead_history, truncate_to_date(F.max("valid_from"))
    )
    carried_forward = weekly_totals.withColumn("last_day", last_load_date).withColumn(
        "week_start", F.expr("explode(sequence(week, last_day, INTERVAL 7 DAYS))")
    )
    is_same_week = F.col("week") == F.col("week_start")
    net_change = F.expr(
        "new_budget + reopened_budget + repriced_budget - won_budget - lost_budget"
    )
    return carried_forward.groupBy("week_start").agg(
        sum_money(F.when(~is_same_week, net_change)).alias("opening_budget"),
        *(sum_money(F.when(is_same_week, F.col(name))).alias(name) for name in flows),
        sum_money(net_change).alias("closing_budget"),
        F.sum("opened").alias("open_leads"),
    )


def status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous period (spell) a lead spent in a status, ignoring other field changes.

    One row per lead and spell; a lead's last spell is open-ended.
    """
    return spells(Inputs(spark, data_dir).history(LEAD))


def status_stock_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report end-of-day sales pipeline snapshots with the lead count and budget in each status.

    One row per date and status with at least one lead.
    """
    return compute_daily_status_totals(Inputs(spark, data_dir).history(LEAD))


def status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lead drop-off at each stage of the rental funnel.

    One row per creation month and stage, with the conversion rate from the previous stage.
    """
    inputs = Inputs(spark, data_dir)
    return build_cohort_funnel(inputs.history(LEAD), inputs.statuses())


def status_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions to identify bottlenecks and backward moves.

    One row per status pair, with its share of outgoing transitions and mean and median dwell time.
    """
    inputs = Inputs(spark, data_dir)
    return build_transition_matrix(
        status_changes(inputs.history(LEAD)), inputs.statuses()
    )


def status_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed variants of the sales process.

    One row per distinct sequence of statuses; `has_loop` marks paths that revisit a status.
    """
    return aggregate_status_paths(status_spells(spark, data_dir))


def stalled_leads(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """List open leads for follow-up when their time in status exceeds the p90 of completed spells.

    One row per lead, with its wait time and the p90 for its status. If `as_of` is given, only data
    loaded by then is used; otherwise all history is used and waits are measured to `PERIOD_CLOSE`.
    """
    history = Inputs(spark, data_dir).history(LEAD)
    history_as_of = loaded_before(history, as_of) if as_of else history
    return find_overdue_leads(spells(history_as_of), as_of or PERIOD_CLOSE)


def open_deals_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly changes in open deal budget into new, reopened, repriced, won and lost.

    One row per week from the first load through the last, with the opening and closing budget.
    """
    return build_weekly_pipeline_bridge(Inputs(spark, data_dir).history(LEAD))

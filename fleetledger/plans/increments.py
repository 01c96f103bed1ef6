"""Change detection for incremental fact loads: find the rows that may need recomputing.

Each table commits its source table versions as watermarks along with its rows. Anything written
after those versions is unprocessed, regardless of the dates in the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.times import truncate_to_date
from fleetledger.operators.joins import skew_safe_join
from fleetledger.operators.periods import add_date_span
from fleetledger.operators.rows import union_by_name
from fleetledger.operators.versions import current_versions
from fleetledger.plans.facts import count_usage
from fleetledger.plans.warehouse import Warehouse
from fleetledger.schema import CAR, CLIENT, LEAD
from fleetledger.sources.scratch import Scratch
from fleetledger.sources.table import Watermarks, Table


def get_source_watermarks(*sources: Table) -> Watermarks:
    """Return watermarks for the current version of each source."""
    return {f"seen {source.name}": str(source.version) for source in sources}


def seen(target: Table, source: Table) -> int:
    """Return the source version last loaded into the target, or 0 if there is none."""
    return int(target.mark(f"seen {source.name}") or 0)


def initial_watermark(source: Table) -> Watermarks:
    """Return a watermark that causes the entire source to be reprocessed."""
    return {f"seen {source.name}": "0"}


def is_behind(target: Table, *sources: Table) -> bool:
    return not get_source_watermarks(*sources).items() <= target.marks.items()


class PendingChanges(NamedTuple):
    """Unprocessed changes, materialized once and shared by all fact tables.

    `edited` holds the lead versions that were opened or closed. `stale` holds, per plate, the date
    range whose usage may have changed: the span of an edited lead's old and new dates, or all
    dates for an edited car. `leads` holds the affected current leads.
    """

    edited: DataFrame
    stale: DataFrame
    leads: DataFrame

    def usage(self, cars: DataFrame) -> DataFrame:
        """Recompute fleet usage for the stale date ranges."""
        rental_spans = add_date_span(self.leads, "rental_start", "rental_end")
        clipped_bounds = {
            "first_day": F.greatest("first_day", "stale_from"),
            "last_day": F.least("last_day", "stale_through"),
        }
        clipped_spans = skew_safe_join(rental_spans, self.stale, ["plate"]).withColumns(
            clipped_bounds
        )
        return count_usage(clipped_spans.filter("first_day <= last_day"), cars)


def collect_pending_changes(
    warehouse: Warehouse, facts: Sequence[Table], scratch: Scratch
) -> PendingChanges:
    """Collect changes since the oldest fact watermark, without reading older closed versions."""

    def read_changes(source: Table) -> DataFrame:
        return source.read(since=min(seen(fact, source) for fact in facts))

    history = warehouse.history(LEAD)
    edited = scratch.hold(
        read_changes(history).select("id", "plate", "rental_start", "rental_end")
    )
    full_range_exprs = (
        "DATE '0001-01-01' AS first_day",
        "DATE '9999-12-31' AS last_day",
        "true AS replated",
    )
    changed_car_plates = read_changes(warehouse.history(CAR)).selectExpr(
        "plate", *full_range_exprs
    )
    stale_ranges = scratch.hold(
        union_by_name(
            [add_date_span(edited, "rental_start", "rental_end"), changed_car_plates]
        )
        .filter("plate IS NOT NULL")
        .groupBy("plate")
        .agg(
            F.min("first_day").alias("stale_from"),
            F.max("last_day").alias("stale_through"),
            F.bool_or("replated").alias("replated"),
        )
    )

    # Find the current leads affected by a plate, license or status change in a single scan.
    licenses = (
        read_changes(warehouse.history(CLIENT))
        .filter("license != ''")
        .select("license")
        .distinct()
    )
    statuses = read_changes(warehouse.dim_status).select("status_id")
    current_leads = skew_safe_join(
        history.read().filter("is_current"), stale_ranges, ["plate"], "left"
    )
    for join_key, changed_keys in {"license": licenses, "status_id": statuses}.items():
        flagged = changed_keys.withColumn(f"new_{join_key}", F.lit(True))
        current_leads = skew_safe_join(current_leads, flagged, [join_key], "left")
    overlaps_stale_range = (
        truncate_to_date("rental_start") <= F.col("stale_through")
    ) & (truncate_to_date("rental_end") >= F.col("stale_from"))
    affected = current_leads.filter(
        F.expr("replated OR new_license OR new_status_id") | overlaps_stale_range
    )
    affected_ids = scratch.hold(affected.select("id").union(edited.select("id")))
    leads = scratch.hold(
        current_versions(history.read_matching(affected_ids, "id", unique=True))
    )
    return PendingChanges(edited, stale_ranges, leads)

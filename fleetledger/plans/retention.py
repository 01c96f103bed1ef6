"""Erase the PII of long-inactive clients from history, which otherwise retains it indefinitely."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.dates import RETENTION_START
from fleetledger.functions.times import timestamp_lit
from fleetledger.operators.joins import skew_safe_join
from fleetledger.operators.rows import union_by_name
from fleetledger.schema import CLIENT, LEAD
from fleetledger.session import run_concurrently
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import Scratch, new_output_path, write_and_read

LEAD_PII_COLUMNS = ("client_name", "license")


def erase_inactive_pii(
    client_history: DataFrame,
    lead_history: DataFrame,
    output_dir: str,
    cutoff: datetime,
) -> list[DataFrame]:
    """Write copies of both histories to `output_dir`, erasing PII that is no longer needed.

    A lead is active if it was updated, or its rental ended, at or after `cutoff`. A client is active
    if they changed since then or ever shared a license with any version of an active lead.
    Inactive clients have all attributes set to null. Inactive leads have name and license set to
    null, unless an active client ever held one of their licenses. Ids and deal measures are
    preserved, and `erased` flags every version of an erased id.
    """
    spark = client_history.sparkSession
    cutoff_ts = timestamp_lit(cutoff)
    with Scratch(spark) as scratch:
        is_active = F.greatest("updated_at", "rental_end") >= cutoff_ts
        retained_lead_ids = scratch.hold(
            lead_history.filter(is_active).select("id").distinct()
        )
        changed_client_ids = client_history.filter(
            F.col("valid_from") >= cutoff_ts
        ).select("id")
        linked_client_ids = _find_ids_sharing_license(
            client_history, lead_history, retained_lead_ids
        )
        retained_client_ids = scratch.hold(
            changed_client_ids.union(linked_client_ids).distinct()
        )
        linked_lead_ids = _find_ids_sharing_license(
            lead_history, client_history, retained_client_ids
        )
        retained_lead_ids = scratch.hold(
            retained_lead_ids.union(linked_lead_ids).distinct()
        )
        redacted = {
            "client_history": _erase_pii(
                client_history, retained_client_ids, CLIENT.attributes
            ),
            "lead_history": _erase_pii(
                lead_history, retained_lead_ids, LEAD_PII_COLUMNS
            ),
        }
        write_tasks = (
            partial(write_and_read, redacted[name], f"{output_dir}/{name}.parquet")
            for name in redacted
        )
        return run_concurrently(spark, *write_tasks)


def _find_ids_sharing_license(
    history: DataFrame, other_history: DataFrame, other_ids: DataFrame
) -> DataFrame:
    """Return the ids in `history` that share a license with `other_ids`, across all versions."""
    licenses = (
        other_history.filter("license != ''")
        .join(other_ids, "id", "left_semi")
        .select("license")
    )
    with_license = history.filter("license != ''")
    return skew_safe_join(
        with_license, licenses.distinct(), ["license"], "left_semi"
    ).select("id")


def _erase_pii(
    history: DataFrame, retained_ids: DataFrame, pii_columns: Iterable[str]
) -> DataFrame:
    flagged = history.join(retained_ids.withColumn("_kept", F.lit(True)), "id", "left")
    redacted = flagged.withColumns(
        {name: F.when(F.col("_kept"), F.col(name)) for name in pii_columns}
    )
    return redacted.withColumn("erased", F.col("_kept").isNull()).drop("_kept")


def client_data_retention(
    spark: SparkSession, data_dir: str, *, as_of: datetime = RETENTION_START
) -> DataFrame:
    """Write client and lead history with the PII of long-inactive clients erased.

    Returns one row per client or lead version, showing the PII columns after erasure.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = new_output_path(spark, "erased-history")
    clients, leads = erase_inactive_pii(
        inputs.history(CLIENT), inputs.history(LEAD), output_dir, as_of
    )
    common_columns = ("id", "valid_from", "erased", *LEAD_PII_COLUMNS)
    return union_by_name(
        [
            clients.selectExpr(
                "'client' AS entity", *common_columns, "phone", "email", "birth_date"
            ),
            leads.selectExpr("'lead' AS entity", *common_columns),
        ]
    )

"""Flatten the CRM's nested sales funnels and statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.crm.bodies import parse_bodies
from fleetledger.crm.extracts import HTTP_OK
from fleetledger.functions.values import try_parse_as
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import materialize

_STATUS_SCHEMA = "struct<id string, name string, sort string, is_archive variant>"
_FUNNEL_SCHEMA = f"struct<id string, name string, _embedded struct<statuses array<{_STATUS_SCHEMA}>>>"
_RESPONSE_SCHEMA = f"_embedded struct<pipelines array<{_FUNNEL_SCHEMA}>>"


def find_rejected_responses(status_responses: DataFrame) -> DataFrame:
    """Return runs whose response is an HTTP error or invalid JSON, with the reason in `problem`."""
    rejection_reason = F.when(F.col("http_status") != HTTP_OK, "http_error").when(
        ~F.col("is_json"), "invalid_json"
    )
    validated = parse_bodies(status_responses, _RESPONSE_SCHEMA).withColumn(
        "problem", rejection_reason
    )
    return validated.filter("problem IS NOT NULL").select(
        "run_ts", "http_status", "problem"
    )


def parse_status_rows(status_responses: DataFrame) -> DataFrame:
    """Return one row per run, funnel and status, keeping null and duplicate status ids."""
    parsed = parse_bodies(
        status_responses.filter(F.col("http_status") == HTTP_OK), _RESPONSE_SCHEMA
    )
    funnels = parsed.select(
        "run_ts", F.explode("content._embedded.pipelines").alias("funnel")
    )
    statuses = funnels.withColumn("status", F.explode("funnel._embedded.statuses"))
    archive_flag = F.col("status.is_archive")
    is_archived = (
        F.schema_of_variant(archive_flag) != "STRING"
    ) & archive_flag.try_cast("boolean")
    return statuses.select(
        "run_ts",
        try_parse_as(F.col("status.id"), "bigint").alias("status_id"),
        try_parse_as(F.col("funnel.id"), "bigint").alias("pipeline_id"),
        F.col("funnel.name").alias("pipeline_name"),
        F.col("status.name").alias("status_name"),
        try_parse_as(F.col("status.sort"), "int").alias("status_sort"),
        is_archived.eqNullSafe(True).alias("is_archive"),
    )


def flatten_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each run's statuses into rows and write rejected responses to a report table."""
    responses = Inputs(spark, data_dir).status_responses()
    materialize(find_rejected_responses(responses), "rejected-status-responses")
    return parse_status_rows(responses)

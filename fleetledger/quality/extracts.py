"""Data quality checks on CRM extracts: outcomes, record validation and field profiling."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.crm.bodies import parse_bodies
from fleetledger.crm.extracts import (
    EXTRACT_KEY,
    HTTP_TOO_MANY_REQUESTS,
    is_end_of_extract,
    has_data,
    is_error,
)
from fleetledger.crm.records import (
    CUSTOM_FIELDS_COLUMN,
    raw_records,
    get_raw_columns,
    record_id,
)
from fleetledger.functions.values import is_number
from fleetledger.operators.joins import skew_safe_join
from fleetledger.schema import ENTITIES, Entity
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import materialize


def summarise_extracts(responses: DataFrame) -> DataFrame:
    """Summarise responses, throttling, pages, invalid bodies, first error and outcome per extract.

    Bodies are reduced to flags as they are scanned, so only a few bytes per page are shuffled.
    """
    flagged = responses.withColumns(
        {"has_data": has_data(), "ends": is_end_of_extract()}
    )
    first_error = F.when(is_error(), F.struct("response_id", "http_status"))
    pages = materialize(
        parse_bodies(flagged, "_page string")
        .groupBy(*EXTRACT_KEY, "page")
        .agg(
            F.min("run_ts").alias("run_ts"),
            F.count("*").alias("responses"),
            F.count_if(F.col("http_status") == HTTP_TOO_MANY_REQUESTS).alias(
                "throttled"
            ),
            F.bool_or("ends").alias("ends"),
            F.bool_or("has_data").alias("has_data"),
            F.count_if(F.col("has_data") & ~F.col("is_json")).alias("invalid_bodies"),
            F.min(first_error).alias("error"),
        ),
        "page-outcomes",
    )
    end_pages = (
        pages.filter("ends").groupBy(*EXTRACT_KEY).agg(F.min("page").alias("end_page"))
    )
    outcome = (
        F.when(F.col("error_status").isNotNull(), "failed")
        .when(F.col("end_page").isNull(), "unfinished")
        .otherwise("complete")
    )
    return (
        skew_safe_join(pages, end_pages, EXTRACT_KEY, "left")
        .groupBy(*EXTRACT_KEY)
        .agg(
            F.min("run_ts").alias("run_ts"),
            F.sum("responses").alias("responses"),
            F.sum("throttled").alias("throttled"),
            F.min("end_page").alias("end_page"),
            F.count_if("has_data").alias("data_pages"),
            F.count_if(F.expr("has_data AND page >= end_page")).alias("stray_pages"),
            F.sum("invalid_bodies").alias("invalid_bodies"),
            F.min("error")["http_status"].alias("error_status"),
        )
        .withColumn("outcome", outcome)
    )


def _get_raw_entity_records(responses: DataFrame) -> DataFrame:
    return raw_records(
        responses.filter(F.col("endpoint").isin(*(e.endpoint for e in ENTITIES)))
    )


def _build_field_checks(entity: Entity) -> Iterator[Column]:
    """Yield a violation struct for each of the entity's field checks, null if the check passes."""

    def build_violation(name: str, problem: str, raw_value: Column) -> Column:
        field = F.lit(name).alias("field")
        problem = F.lit(problem).alias("problem")
        return F.struct(field, problem, raw_value.alias("raw_value"))

    raw_cols = get_raw_columns(entity)
    for name in entity.required:
        yield F.when(
            raw_cols[name].isNull(), build_violation(name, "missing", raw_cols[name])
        )
    for name, dtype in entity.field_map.values():
        if dtype != "string":
            yield F.when(
                ~is_number(raw_cols[name]),
                build_violation(name, "not_numeric", raw_cols[name]),
            )


def find_invalid_fields(responses: DataFrame) -> DataFrame:
    """Return one row per raw record and field with a missing required value or invalid number."""
    field_checks = F.coalesce(
        *(
            F.when(F.col("endpoint") == e.endpoint, F.array(*_build_field_checks(e)))
            for e in ENTITIES
        )
    )
    check_results = _get_raw_entity_records(responses).select(
        "response_id", "pos", "endpoint", "id", F.inline(field_checks)
    )
    return check_results.filter("field IS NOT NULL").select(
        "response_id", "pos", "field", "endpoint", record_id(), "problem", "raw_value"
    )


def profile_custom_fields(responses: DataFrame) -> DataFrame:
    """Return occurrence and fill counts, and the mapped column, per endpoint, run and field id."""
    entries = _get_raw_entity_records(responses).select(
        "endpoint",
        "run_ts",
        F.col(f"{CUSTOM_FIELDS_COLUMN}.field_id").alias("field_ids"),
        F.posexplode(CUSTOM_FIELDS_COLUMN).alias("place", "entry"),
    )
    profile = (
        entries.filter("entry.field_id IS NOT NULL")
        .groupBy("endpoint", "run_ts", F.col("entry.field_id").alias("field_id"))
        .agg(
            F.expr("count(*) AS entries"),
            F.expr(
                "count_if(array_position(field_ids, entry.field_id) = place + 1) AS records"
            ),
            F.expr("count_if(get(entry.values, 0).value IS NULL) AS empty_entries"),
            F.expr("count_if(array_size(entry.values) > 1) AS multi_entries"),
        )
    )
    column_name = F.coalesce(
        *(
            F.expr(
                f"IF(endpoint = '{entity.endpoint}' AND field_id = {field_id}, '{name}', NULL)"
            )
            for entity in ENTITIES
            for field_id, name in entity.custom_fields.items()
        )
    )
    key_cols = profile.columns[:3]
    count_cols = profile.columns[3:]
    return profile.select(*key_cols, column_name.alias("column_name"), *count_cols)


def extract_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the health of the CRM extracts, for alerting.

    One row per endpoint and extract: `complete`, `unfinished` or `failed`, with counts of throttled
    requests, data pages at or after the end page, and invalid bodies.
    """
    return summarise_extracts(Inputs(spark, data_dir).responses())


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the raw records with missing or non-numeric values, for the CRM's owners to fix.

    One row per response, record and invalid field.
    """
    return materialize(
        find_invalid_fields(Inputs(spark, data_dir).responses()), "quarantined-fields"
    )


def custom_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the CRM's custom fields to detect schema drift: added, removed or emptied fields.

    One row per endpoint, run and field id; `column_name` is null for a field that isn't loaded.
    """
    return profile_custom_fields(Inputs(spark, data_dir).responses())

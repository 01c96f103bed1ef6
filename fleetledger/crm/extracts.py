"""Select the responses to load. An extract is one paginated read of a subset of an endpoint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.text import is_blank
from fleetledger.operators.joins import skew_safe_join
from fleetledger.operators.rows import first_per_key
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import materialize

EXTRACT_KEY = ("endpoint", "extract_id")

HTTP_OK = 200
HTTP_NO_CONTENT = 204
HTTP_TOO_MANY_REQUESTS = 429


def has_data() -> Column:
    """Check whether the response is an HTTP 200 with a non-blank body."""
    return (F.col("http_status") == HTTP_OK) & ~is_blank("body")


def is_end_of_extract() -> Column:
    """Check whether the response ends pagination. An error with a blank body does not."""
    status = F.col("http_status")
    return (status == HTTP_NO_CONTENT) | ((status == HTTP_OK) & is_blank("body"))


def is_error() -> Column:
    """Check whether the response fails its entire extract. Rate limiting (HTTP 429) does not."""
    return ~F.col("http_status").isin(HTTP_OK, HTTP_NO_CONTENT, HTTP_TOO_MANY_REQUESTS)


def summarize_landed_extracts(responses: DataFrame) -> DataFrame:
    """Return one row per extract and run, with the extract's `responses` count and `runs` list."""
    extracts = responses.groupBy(*EXTRACT_KEY).agg(
        F.count("*").alias("responses"),
        F.sort_array(F.collect_set("run_ts")).alias("runs"),
    )
    return extracts.withColumn("run_ts", F.explode("runs"))


def find_irregular_extracts(responses: DataFrame) -> DataFrame:
    """Return the few extracts that failed (`error_status`) or have data at or after `end_page`."""
    return (
        responses.groupBy(*EXTRACT_KEY)
        .agg(
            F.min("run_ts").alias("run_ts"),
            F.min_by("http_status", F.when(is_error(), F.col("response_id"))).alias(
                "error_status"
            ),
            F.min(F.when(is_end_of_extract(), F.col("page"))).alias("end_page"),
            F.max(F.when(has_data(), F.col("page"))).alias("last_data_page"),
        )
        .filter("error_status IS NOT NULL OR last_data_page >= end_page")
    )


def filter_valid_pages(pages: DataFrame, irregular_extracts: DataFrame) -> DataFrame:
    """Drop pages that belong to a failed extract or are at or after their extract's `end_page`.

    Materialize `irregular_extracts` first so Spark knows its size and can broadcast it instead of
    shuffling the large response bodies.
    """
    exclusions = irregular_extracts.select(*EXTRACT_KEY, "error_status", "end_page")
    is_excluded = F.expr("error_status IS NOT NULL OR page >= end_page")
    return skew_safe_join(pages, exclusions, EXTRACT_KEY, "left_anti", is_excluded)


def get_first_successful_responses(
    responses: DataFrame, irregular_extracts: DataFrame
) -> DataFrame:
    """Return the earliest successful attempt for each valid page, with its body size in bytes."""
    page_metadata = responses.filter(has_data()).selectExpr(
        *EXTRACT_KEY,
        "page",
        "response_id",
        "run_ts",
        "attempt",
        "bigint(octet_length(body)) body_bytes",
    )
    valid_pages = filter_valid_pages(page_metadata, irregular_extracts)
    return first_per_key(
        valid_pages, [*EXTRACT_KEY, "page"], ["attempt", "response_id"]
    )


def accept_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the landed pages that are valid for loading.

    Returns one row per extract and page. Excludes rate-limited attempts, pages past the end of
    pagination and all pages of extracts with an HTTP error. Failed and overrun extracts are
    written to a report with their status.
    """
    responses = Inputs(spark, data_dir).responses()
    irregular_extracts = materialize(
        find_irregular_extracts(responses), "failed-and-overrun-extracts"
    )
    return get_first_successful_responses(responses, irregular_extracts)

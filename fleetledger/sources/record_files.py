"""Read an extractor's JSON files, whose flat records have no run timestamp or record number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.crm.bodies import parse_bodies
from fleetledger.functions.text import is_blank
from fleetledger.functions.values import try_parse_as
from fleetledger.operators.rows import union_by_name
from fleetledger.schema import TIME, Columns, to_ddl
from fleetledger.sources.files import Folder
from fleetledger.sources.frames import create_empty_df

# Sort keys that define the source order of records, in order of precedence.
POSITION_COLUMNS = {"file": "string", "block": "bigint", "line": "bigint", "pos": "int"}


def read_record_files(
    spark: SparkSession, paths: Sequence[str], columns: Columns
) -> DataFrame:
    """Read typed records and their `POSITION_COLUMNS` from files, or from all files under folders.

    Each file contains either one JSON array or JSON Lines. Files are ordered by a natural sort of
    their paths, so embedded numbers compare numerically. The read fails on a malformed file or a
    value that can't be cast to its column's type.
    """
    files_by_format: dict[bool, list[str]] = {}
    for path in paths:
        for file in Folder(spark, path).files():
            files_by_format.setdefault(file.first_character() == "[", []).append(
                file.path
            )
    if not files_by_format:
        return create_empty_df(spark, columns | POSITION_COLUMNS)

    bodies_df = union_by_name(
        _read_bodies(spark, files, is_array)
        for is_array, files in files_by_format.items()
    )
    body_schema = f"records array<struct<{to_ddl(dict.fromkeys(columns, 'string'))}>>"
    is_valid = F.expr("is_json AND misfit IS NULL AND content.records IS NOT NULL")
    records = F.when(is_valid, F.col("content.records")).otherwise(
        _raise_file_error("is malformed")
    )
    parsed_df = parse_bodies(bodies_df, body_schema, exact_numbers=True)
    exploded_df = parsed_df.select("*", F.posexplode(records).alias("pos", "record"))
    return exploded_df.select(
        *(_typed(name, dtype) for name, dtype in columns.items()), *POSITION_COLUMNS
    )


def _read_bodies(spark: SparkSession, files: list[str], is_array: bool) -> DataFrame:
    """Wrap each array file, or each line of a JSON Lines file, in an object with a `records` array."""
    prefix, suffix = ('{"records":', "}") if is_array else ('{"records":[', "]}")
    path = F.col("_metadata.file_path")
    padded_path = F.regexp_replace(
        F.regexp_replace(path, r"\d+", "0" * 20 + "$0"), r"0*(\d{20})", "$1"
    )
    return (
        spark.read.text(files, wholetext=is_array)
        .filter(~is_blank("value"))
        .select(
            F.concat(F.lit(prefix), "value", F.lit(suffix)).alias("body"),
            path.alias("path"),
            padded_path.alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"),
        )
    )


def _typed(name: str, dtype: str) -> Column:
    raw_value = F.col("record")[name]
    value = (
        raw_value.try_cast(dtype)
        if dtype in (TIME, "date")
        else try_parse_as(raw_value, dtype)
    )
    cast_error = F.when(
        raw_value.isNotNull(), _raise_file_error(f"has an unreadable {name}")
    )
    return F.coalesce(value, cast_error).alias(name)


def _raise_file_error(message: str) -> Column:
    return F.raise_error(F.concat("path", F.lit(f" {message}")))

"""Explode pages into records and decode them into typed columns, without shuffling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.crm.bodies import parse_bodies
from fleetledger.crm.extracts import has_data
from fleetledger.functions.values import try_parse_as
from fleetledger.operators.rows import computed_once
from fleetledger.schema import LEAD, Entity, to_ddl
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import materialize

CUSTOM_FIELDS_COLUMN = "custom_fields_values"

# Read every value as a string so one bad value cannot fail parsing of its record or page.
_RECORD_FIELDS_DDL = to_ddl(
    dict.fromkeys(
        ["id", "name", "status_id", "created_at", "updated_at", "price"], "string"
    )
)
_CUSTOM_FIELD_SCHEMA = "struct<field_id bigint, values array<struct<value string>>>"
_RECORD_LIST_SCHEMA = f"array<struct<{_RECORD_FIELDS_DDL}, {CUSTOM_FIELDS_COLUMN} array<{_CUSTOM_FIELD_SCHEMA}>>>"

_LINEAGE_COLUMNS = ("response_id", "endpoint", "run_ts")


def _page(records_schema: str) -> str:
    return f"_embedded struct<elements {records_schema}, leads {records_schema}>"


def _get_endpoint_records(page: Column) -> Column:
    endpoint = F.col("endpoint")
    embedded = page["_embedded"]
    catalog_records = F.when(endpoint.startswith("catalog_"), embedded["elements"])
    return catalog_records.when(endpoint.startswith("leads_"), embedded["leads"])


def _parse_each_element(
    json_strings: Column, fields_ddl: str, *nested_arrays: tuple[str, str]
) -> Column:
    """Parse each JSON string in an array independently, recursing into nested arrays.

    `nested_arrays` gives a (field name, element DDL) pair for each level of nesting.
    """
    if not nested_arrays:
        return F.transform(json_strings, lambda text: F.from_json(text, fields_ddl))
    (name, nested_ddl), *rest = nested_arrays
    return F.transform(
        _parse_each_element(json_strings, f"{fields_ddl}, {name} array<string>"),
        lambda item: item.withField(
            name, _parse_each_element(item[name], nested_ddl, *rest)
        ),
    )


def _extract_records() -> Column:
    """Return the array of records from a parsed page.

    Spark discards the entire array if one element has the wrong type, so such pages are re-parsed
    element by element. All fields of a mismatched element are then null.
    """
    json_records = _get_endpoint_records(F.from_json("misfit", _page("array<string>")))
    reparsed = _parse_each_element(
        json_records,
        _RECORD_FIELDS_DDL,
        (CUSTOM_FIELDS_COLUMN, "field_id bigint"),
        ("values", "value string"),
    )
    return F.when(
        F.col("misfit").isNull(), _get_endpoint_records(F.col("content"))
    ).otherwise(reparsed)


def raw_records(responses: DataFrame) -> DataFrame:
    """Explode well-formed pages into records, with lineage columns, position `pos` and fields."""
    pages = parse_bodies(
        responses.filter(has_data()), _page(_RECORD_LIST_SCHEMA), exact_numbers=True
    )
    records = pages.select(
        *_LINEAGE_COLUMNS, F.posexplode(_extract_records()).alias("pos", "record")
    )
    return records.select(*_LINEAGE_COLUMNS, "pos", "record.*")


def record_id() -> Column:
    """Parse a raw record's id as a bigint."""
    return try_parse_as(F.col("id"), "bigint").alias("id")


def custom_field(field_id: int, fields_column: str = CUSTOM_FIELDS_COLUMN) -> Column:
    """Return the first value of the last entry matching `field_id` as a string, or null."""
    matching_entries = (
        f"filter({fields_column}, entry -> entry.field_id = {field_id:d})"
    )
    return F.expr(f"get(try_element_at({matching_entries}, -1).values, 0).value")


def pivot_fields(
    records: DataFrame,
    field_map: Mapping[int, tuple[str, str]],
    fields_column: str = CUSTOM_FIELDS_COLUMN,
) -> DataFrame:
    """Add a typed column for each `field_id: (name, type)`. Unparseable values become null."""
    return records.withColumns(
        {
            name: try_parse_as(custom_field(field_id, fields_column), data_type)
            for field_id, (name, data_type) in field_map.items()
        }
    )


def get_raw_columns(entity: Entity) -> dict[str, Column]:
    """Map each entity column to the expression that reads its string value from a raw record."""
    source_fields = {"id": "id", **entity.members}
    raw_columns = {name: F.col(field) for name, field in source_fields.items()}
    return raw_columns | {
        name: custom_field(field_id) for field_id, name in entity.custom_fields.items()
    }


def decode_pages(pages: DataFrame, entity: Entity, strict: bool = True) -> DataFrame:
    """Decode pages into typed entity records, setting `problem` on rows that must be rejected.

    An unparseable page produces one rejected row. A record is rejected if a required column is
    missing or unparseable or, when `strict`, if a custom field cannot be cast to its column type.
    For rejected records, `raw` holds the original values as JSON.
    """
    raw_columns = get_raw_columns(entity)
    page_error = F.when(~F.col("is_json"), "invalid_json").when(
        F.expr("misfit IS NOT NULL AND records IS NULL"), "unexpected_layout"
    )
    records = (
        parse_bodies(pages, _page(_RECORD_LIST_SCHEMA), exact_numbers=True)
        .transform(computed_once, "records", _extract_records())
        .withColumn("problem", page_error)
        .select(
            *_LINEAGE_COLUMNS,
            "problem",
            F.posexplode_outer("records").alias("pos", "record"),
        )
        .filter("pos IS NOT NULL OR problem IS NOT NULL")
    )
    passthrough_columns = ["response_id", "run_ts", "pos", "problem", "record"]
    typed_records = (
        records.select(*passthrough_columns, "record.*")
        .select(
            *passthrough_columns,
            *(column.alias(f"_{name}") for name, column in raw_columns.items()),
        )
        .withColumns(
            {
                name: try_parse_as(F.col(f"_{name}"), data_type)
                for name, data_type in entity.columns.items()
            }
        )
    )

    type_checked_columns = [
        name
        for name, data_type in entity.field_map.values()
        if strict and data_type != "string"
    ]
    error_exprs = [
        f"IF(_{name} IS NULL, 'missing_{name}', NULL)" for name in entity.required
    ] + [
        f"IF(_{name} IS NOT NULL AND `{name}` IS NULL, 'unreadable_{name}', NULL)"
        for name in (*entity.required, *type_checked_columns)
    ]
    validated = typed_records.withColumn(
        "problem", F.expr(f"coalesce(problem, {', '.join(error_exprs)})")
    )
    raw_json = F.when(F.col("problem").isNotNull(), F.to_json("record")).alias("raw")
    return validated.select(
        "response_id", "run_ts", "pos", *entity.columns, "problem", raw_json
    )


def scan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store raw records so they can be decoded again without re-parsing the pages.

    The table is partitioned by endpoint and run. Returns an index of it, with each record's
    lineage and custom field count.
    """
    records = raw_records(Inputs(spark, data_dir).responses())
    materialized = materialize(records, "raw-records", "endpoint", "run_ts")
    field_count = F.coalesce(F.array_size(CUSTOM_FIELDS_COLUMN), F.lit(0)).alias(
        "field_entries"
    )
    return materialized.select(
        "response_id", "pos", "endpoint", "run_ts", record_id(), field_count
    )


def pivot_custom_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the custom fields of landed leads from all funnels into columns.

    Returns one row per response and position. No rows are rejected; unparseable values become null.
    """
    responses = (
        Inputs(spark, data_dir)
        .responses()
        .filter(F.col("endpoint").startswith("leads_"))
    )
    pivoted = pivot_fields(raw_records(responses), LEAD.field_map)
    return pivoted.select(
        "response_id", "pos", record_id(), *LEAD.custom_fields.values()
    )

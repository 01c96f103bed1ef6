"""Parse response bodies once against an explicit schema and detect malformed JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.rows import computed_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unfit",
}

# Captures the end of a JSON key and its value, if that is a number with a fraction or exponent.
_JSON_FLOAT_PATTERN = (
    r'("(?<=\w")\s*+:\s*+)'
    r"(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}])"
)


def parse_bodies(
    responses: DataFrame, fields_ddl: str, exact_numbers: bool = False
) -> DataFrame:
    """Replace `body` with a `content` struct parsed using `fields_ddl`, plus validation columns.

    `is_json` is false for a truncated or otherwise malformed body, whose `content` is null even
    if it could be partially parsed. `misfit` holds the text of a valid JSON body with a schema
    mismatch, and is null otherwise.

    Fractional numbers are converted to strings via double, which can lose precision. With
    `exact_numbers` they are quoted first, which preserves their digits but makes them
    indistinguishable from strings.
    """
    passthrough_columns = [name for name in responses.columns if name != "body"]
    with_hash = responses.withColumn("_seal", F.xxhash64("body").cast("string"))
    schema = f"struct<{fields_ddl}, _seal string>"
    quoted_body = F.regexp_replace("body", _JSON_FLOAT_PATTERN, '$1"$2"')
    typed_parse = _parse_wrapped_body(
        _wrap_with_sentinel(quoted_body if exact_numbers else F.col("body")), schema
    )
    fallback_parse = F.when(
        F.col("_typed._unfit").isNotNull(),
        _parse_wrapped_body(F.col("_typed._unfit"), "string"),
    )
    parsed = computed_once(
        computed_once(with_hash, "_typed", typed_parse), "_raw", fallback_parse
    )
    matches_schema = F.expr("_raw IS NULL AND get(_typed.parts, 1)._seal <=> _seal")
    mismatched_body = F.when(
        F.get("_raw.parts", 1) == _build_sentinel(), F.get("_raw.parts", 0)
    )
    content = F.when(matches_schema, F.get("_typed.parts", 0)).otherwise(
        F.from_json(mismatched_body, schema)
    )
    return parsed.select(
        *passthrough_columns,
        (matches_schema | mismatched_body.isNotNull()).alias("is_json"),
        mismatched_body.alias("misfit"),
        content.alias("content"),
    )


def _wrap_with_sentinel(body: Column) -> Column:
    """Wrap the body in a JSON array, followed by a sentinel containing its hash.

    Spark's parser ignores anything after the first value. The sentinel is parsed as the second
    element only if the body is exactly one complete JSON value.
    """
    return F.concat(
        F.lit('{"parts":['), body, F.lit(","), _build_sentinel(), F.lit("]}")
    )


def _build_sentinel() -> Column:
    return F.concat(F.lit('{"_seal":"'), "_seal", F.lit('"}'))


def _parse_wrapped_body(wrapped_body: Column, element_type: str) -> Column:
    return F.from_json(
        wrapped_body,
        f"parts array<{element_type}>, _unfit string",
        _STRICT_JSON_OPTIONS,
    )

"""CRM response parsing tests. All responses, including the malformed ones, are synthetic."""

import json
from decimal import Decimal

import pytest

from fleetledger.crm.extracts import (
    get_first_successful_responses,
    find_irregular_extracts,
)
from fleetledger.crm.records import decode_pages, pivot_fields, raw_records
from fleetledger.crm.statuses import find_rejected_responses, parse_status_rows
from fleetledger.schema import CAR, LEAD, RESPONSE_SCHEMA, STATUS_RESPONSE_SCHEMA
from tests.pages import DAY_1, DAY_2, DAY_3, page, record, response
from tests.support import get_final_plan, create_df, rows_of


def test_extract_skips_throttled_attempts_and_stops_at_end_page(spark):
    attempts = [
        (1, 1, 429, ""),
        (1, 3, 200, "{}"),
        (1, 2, 200, "é"),
        (3, 1, 204, None),
        (4, 1, 200, "{}"),
    ]
    responses = create_df(
        spark,
        RESPONSE_SCHEMA,
        [
            response(CAR, body, page=n, attempt=attempt, http_status=code)
            for n, attempt, code, body in attempts
        ],
    )
    accepted = get_first_successful_responses(
        responses, find_irregular_extracts(responses)
    )
    assert rows_of(accepted, "page", "attempt", "body_bytes") == [(1, 2, 2)]


def test_http_error_with_empty_body_fails_extract(spark):
    responses = create_df(
        spark,
        RESPONSE_SCHEMA,
        [response(CAR, "{}"), response(CAR, "", page=2, http_status=500)],
    )
    report = find_irregular_extracts(responses)
    assert rows_of(report, "error_status", "end_page") == [(500, None)]
    assert get_first_successful_responses(responses, report).collect() == []


def test_pivot_fields_returns_first_value_of_last_entry_or_null(spark):
    fields = [
        (1, ["A", "B"]),
        (2, [5]),
        (1, ["C", "D"]),
        (2, []),
        (3, [2500]),
        (4, [True]),
        (9, [0]),
    ]
    entries = [
        {"field_id": fid, "values": [{"value": v} for v in values]}
        for fid, values in fields
    ]
    responses = create_df(
        spark, RESPONSE_SCHEMA, [page(CAR, {"custom_fields_values": entries}, {})]
    )
    field_specs = {
        1: ("a", "string"),
        2: ("b", "int"),
        3: ("c", "string"),
        4: ("d", "boolean"),
    }
    assert rows_of(
        pivot_fields(raw_records(responses), field_specs), "pos", *"abcd"
    ) == [
        (0, "C", None, "2500", True),
        (1, None, None, None, None),
    ]


def test_invalid_record_does_not_affect_rest_of_page(spark):
    cars = [
        record(CAR, 1, year="2020.0"),
        record(CAR, 2, year="old"),
        record(CAR, None),
        {"id": "x"},
    ]
    decoded = decode_pages(create_df(spark, RESPONSE_SCHEMA, [page(CAR, *cars)]), CAR)
    assert rows_of(decoded, "pos", "year", "problem") == [
        (0, 2020, None),
        (1, None, "unreadable_year"),
        (2, None, "missing_id"),
        (3, None, "unreadable_id"),
    ]


@pytest.mark.parametrize(
    ("body", "problem"),
    [
        ('{"_embedded":{"elements":[{"id":1},{"id"', "invalid_json"),
        ('{"_embedded":{"elements":[{"id":1}]}', "invalid_json"),
        ('{"_embedded":{"elements":[{"id":1}]}} and more', "invalid_json"),
        ("{'_embedded':{'elements':[{'id':1}]}}", "invalid_json"),
        ('{"_embedded":{"elements":[{"id":1}]}},"x":1', "invalid_json"),
        ('{"_embedded":{"elements":[{"id":1}]}},{}', "invalid_json"),
        ('{"_embedded":{"elements":[{"id":1}]}}],"x":[1', "invalid_json"),
        ('{"_embedded":{"elements":[{"id":01.5}]}}', "invalid_json"),
        ('{"_embedded":{"elements":[{1.5:1}]}}', "invalid_json"),
        ('{"_embedded":{"elements":[5,{"id":1}]}', "invalid_json"),
        ('{"_embedded":{"elements":"none"}}', "unexpected_layout"),
        ("[1.5]", "unexpected_layout"),
    ],
)
def test_malformed_page_yields_no_records(spark, body, problem):
    decoded = decode_pages(
        create_df(spark, RESPONSE_SCHEMA, [response(CAR, body)]), CAR
    )
    assert rows_of(decoded, "id", "problem") == [(None, problem)]


def test_price_retains_full_precision(spark):
    body = '{"_embedded":{"leads":[{"id":1,"price":123456789012345.678901}]}}'
    decoded = decode_pages(
        create_df(spark, RESPONSE_SCHEMA, [response(LEAD, body)]), LEAD
    )
    assert rows_of(decoded, "budget") == [(Decimal("123456789012345.678901"),)]


def test_numeric_literals_are_preserved_and_comma_is_not_a_thousands_separator(spark):
    def build_record_json(price, field_id, value):
        fields = f'[{{"field_id":{field_id},"values":[{{"value":{value}}}]}}]'
        return f'{{"id":1,"name":"a \\" 1.5,","price":{price},"custom_fields_values":{fields}}}'

    records_json = ",".join(
        [
            build_record_json('"2500,50"', 884381, "12345678.5"),
            build_record_json("25e-1", 884381, "0.0005"),
        ]
    )
    leads = create_df(
        spark,
        RESPONSE_SCHEMA,
        [response(LEAD, f'{{"_embedded":{{"leads":[{records_json}]}}}}')],
    )
    assert rows_of(decode_pages(leads, LEAD), "pos", "name", "budget", "dailyrate") == [
        (0, 'a " 1.5,', None, "12345678.5"),
        (1, 'a " 1.5,', Decimal("2.5"), "0.0005"),
    ]
    records_json = ",".join(
        build_record_json(0, 883393, rate)
        for rate in ('".5"', '"+2021"', "99999999999.999999")
    )
    cars = create_df(
        spark,
        RESPONSE_SCHEMA,
        [response(CAR, f'{{"_embedded":{{"elements":[{records_json},5]}}}}')],
    )
    rates = [Decimal("0.5"), 2021, Decimal("99999999999.999999"), None]
    assert rows_of(decode_pages(cars, CAR), "pos", "dailyrate") == list(
        enumerate(rates)
    )


def test_malformed_array_element_does_not_affect_other_elements(spark):
    mixed_record = record(CAR, 2, color="red", plate="P2")
    mixed_record["custom_fields_values"][0]["values"].append("odd")
    mixed_record["custom_fields_values"].insert(1, 7)
    scalar_fields_record = {"id": 3, "custom_fields_values": 1}
    malformed_page = page(
        CAR, record(CAR, 1, color="blue"), 5, mixed_record, [], scalar_fields_record
    )
    malformed_page["body"] = malformed_page["body"].replace(
        '{"id": 1,', '{"id": 0, "id": 1,'
    )
    decoded = decode_pages(create_df(spark, RESPONSE_SCHEMA, [malformed_page]), CAR)
    assert rows_of(decoded, "pos", "id", "color", "plate", "problem") == [
        (0, 1, "blue", None, None),
        (1, None, None, None, "missing_id"),
        (2, 2, "red", "P2", None),
        (3, None, None, None, "missing_id"),
        (4, 3, None, None, None),
    ]


def test_decoding_parses_each_body_once_and_does_not_shuffle(awkward_inputs):
    plan = get_final_plan(
        decode_pages(awkward_inputs.responses(), LEAD).filter("problem IS NULL")
    )
    # The other from_json calls in the plan only parse pages that don't match the expected schema.
    body_parse_lines = [
        line for line in plan.splitlines() if "from_json" in line and "body#" in line
    ]
    assert [line.count("from_json") for line in body_parse_lines] == [1]
    assert "Exchange" not in plan and "Python" not in plan


def test_statuses_inherit_pipeline_id_but_not_archive_flag(spark):
    statuses = [{"id": 1}, {"id": 2, "is_archive": 1}, {"id": 3, "is_archive": "true"}]
    pipelines = [
        {"id": 7, "is_archive": True, "_embedded": {"statuses": statuses}},
        {"id": 8},
    ]
    body = json.dumps({"_embedded": {"pipelines": pipelines}})
    responses = create_df(
        spark,
        STATUS_RESPONSE_SCHEMA,
        [(DAY_1, 200, body), (DAY_2, 503, body), (DAY_3, 200, body[:-1])],
    )
    assert rows_of(
        parse_status_rows(responses), "status_id", "pipeline_id", "is_archive"
    ) == [
        (1, 7, False),
        (2, 7, True),
        (3, 7, False),
    ]
    assert rows_of(find_rejected_responses(responses)) == [
        (DAY_2, 503, "http_error"),
        (DAY_3, 200, "invalid_json"),
    ]

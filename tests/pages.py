"""Builders for synthetic CRM API responses."""

import json
from itertools import count

from fleetledger.schema import LEAD
from tests.support import at

DAY_1, DAY_2, DAY_3 = (at(f"2025-09-0{day} 04:00") for day in (1, 2, 3))

_response_ids = count()


def record(entity, key, **values):
    """Build a raw record, storing values as custom fields where the entity defines them."""
    custom_fields = [
        {"field_id": field_id, "values": [{"value": values.pop(name)}]}
        for field_id, name in entity.custom_fields.items()
        if name in values
    ]
    timestamps = {"created_at": 0, "updated_at": 0} if entity is LEAD else {}
    return {"id": key, **timestamps, **values, "custom_fields_values": custom_fields}


def response(entity, body, **columns):
    defaults = {
        "extract_id": 1,
        "run_ts": DAY_1,
        "page": 1,
        "attempt": 1,
        "http_status": 200,
    }
    return (
        {"response_id": next(_response_ids), "endpoint": entity.endpoint, "body": body}
        | defaults
        | columns
    )


def page(entity, *records, **columns):
    embedded = {"leads" if entity is LEAD else "elements": records}
    return response(entity, json.dumps({"_embedded": embedded}), **columns)

"""The data model: CRM entity definitions and the schemas of the tables derived from them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

Columns = Mapping[str, str]
"""Column names mapped to their Spark SQL types, in table order."""

MONEY = "decimal(38,6)"
TIME = "timestamp_ntz"

# CRM ids of the rental sales pipeline and its two terminal statuses.
RENTAL_PIPELINE_ID = 9877710
WON = 901
LOST = 902

LOAD_COLUMNS = {"load_date": TIME}
VALIDITY_COLUMNS = {"valid_from": TIME, "valid_to": TIME, "is_current": "boolean"}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class Entity:
    """A CRM record type and the mapping between its raw JSON and its attributes.

    `custom_fields` maps the CRM's field ids to attributes, and `members` maps attributes to the
    record's top-level JSON keys. A record that lacks one of the `required` columns can't be loaded.
    """

    name: str
    endpoint: str
    attributes: Columns
    custom_fields: Mapping[int, str]
    members: Mapping[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ("id",)

    @property
    def columns(self) -> dict[str, str]:
        return {"id": "bigint", **self.attributes}

    @property
    def snapshot_columns(self) -> dict[str, str]:
        return {"record_no": "bigint", "run_ts": TIME} | self.columns

    @property
    def history_columns(self) -> dict[str, str]:
        return self.columns | VALIDITY_COLUMNS | LOAD_COLUMNS

    @property
    def field_map(self) -> dict[int, tuple[str, str]]:
        """Mapping from custom field id to column name and type."""
        return {
            field_id: (name, self.attributes[name])
            for field_id, name in self.custom_fields.items()
        }


# Entity definitions. Endpoints and custom field ids are specific to the CRM account.
CAR = Entity(
    name="car",
    endpoint="catalog_8525",
    attributes={
        "model": "string",
        "color": "string",
        "year": "int",
        "plate": "string",
        "vin": "string",
        "dailyrate": MONEY,
    },
    custom_fields={
        883383: "model",
        883385: "color",
        883387: "year",
        883389: "plate",
        883391: "vin",
        883393: "dailyrate",
    },
)

CLIENT = Entity(
    name="client",
    endpoint="catalog_8527",
    attributes={
        "gender": "string",
        "phone": "string",
        "email": "string",
        "nationality": "string",
        "birth_date": "date",
        "license": "string",
        "client_name": "string",
    },
    custom_fields={
        883521: "gender",
        883523: "phone",
        883525: "email",
        883527: "nationality",
        883529: "birth_date",
        883531: "license",
        883533: "client_name",
    },
)

LEAD = Entity(
    name="lead",
    endpoint=f"leads_{RENTAL_PIPELINE_ID}",
    attributes={
        "name": "string",
        "status_id": "bigint",
        "created_at": TIME,
        "updated_at": TIME,
        "model": "string",
        "plate": "string",
        "dailyrate": "string",
        "client_name": "string",
        "license": "string",
        "rental_start": TIME,
        "rental_end": TIME,
        "budget": MONEY,
    },
    custom_fields={
        884377: "model",
        884379: "plate",
        884381: "dailyrate",
        884383: "client_name",
        884385: "license",
        883843: "rental_start",
        883845: "rental_end",
    },
    members={
        "name": "name",
        "status_id": "status_id",
        "created_at": "created_at",
        "updated_at": "updated_at",
        "budget": "price",
    },
    required=("id", "created_at", "updated_at"),
)

ENTITIES = (CAR, CLIENT, LEAD)

RESPONSE_SCHEMA = {
    "response_id": "bigint",
    "extract_id": "bigint",
    "run_ts": TIME,
    "endpoint": "string",
    "page": "int",
    "attempt": "int",
    "http_status": "int",
    "body": "string",
}

STATUS_RESPONSE_SCHEMA = {"run_ts": TIME, "http_status": "int", "body": "string"}

STATUS_SCHEMA = {
    "status_id": "bigint",
    "pipeline_id": "bigint",
    "pipeline_name": "string",
    "status_name": "string",
    "status_sort": "int",
    "is_archive": "boolean",
}

RENTAL_SCHEMA = {
    "lead_id": "bigint",
    "car_id": "bigint",
    "client_id": "bigint",
    "status_id": "bigint",
    "status_name": "string",
    "created_at": TIME,
    "updated_at": TIME,
    "rental_start": TIME,
    "rental_end": TIME,
    "budget": MONEY,
    "dailyrate_text": "string",
}

STATUS_CHANGE_SCHEMA = {
    "lead_id": "bigint",
    "change_ts": TIME,
    "from_status_id": "bigint",
    "to_status_id": "bigint",
    "dwell_seconds": "bigint",
}

FLEET_USAGE_SCHEMA = {
    "usage_date": "date",
    "car_id": "bigint",
    "plate": "string",
    "rentals_cnt": "bigint",
    "is_rented": "boolean",
}

QUARANTINE_SCHEMA = {"run_ts": TIME, "reason": "string", "record": "string"}

"""Test the field-level change log on synthetic leads."""

from decimal import Decimal

from fleetledger.analytics.timeline import extract_field_changes, lead_change_log
from fleetledger.schema import LEAD, MONEY, TIME
from tests.support import at, create_df, sort_rows, get_executed_plan, rows_of

JUNE, JULY, AUGUST = (at(f"2025-{month:02}-01") for month in range(6, 9))


def get_plan_node_columns(df, node_name):
    """Return the sorted output columns of the topmost matching node. Assumes a linear plan."""
    node = df._jdf.queryExecution().executedPlan().initialPlan()
    while node.nodeName() != node_name:
        node = node.children().head()
    return sorted(node.schema().fieldNames())


def test_tracked_columns_are_shuffled_and_sorted_once(spark, awkward_dir):
    change_log = lead_change_log(spark, awkward_dir)
    assert get_executed_plan(change_log).count("Exchange") == 1
    assert get_plan_node_columns(change_log, "Exchange") == sorted(
        {*LEAD.columns, "valid_from"} - {"updated_at"}
    )
    assert get_plan_node_columns(change_log, "Sort") == ["_new", "id", "valid_from"]


def test_handles_nulls_duplicates_and_subsecond_changes(spark):
    tracked_columns = {"name": "string", "rental_start": TIME, "budget": MONEY}
    versions = [
        (1, JUNE, None, None, None),
        (1, JULY, "", None, Decimal(0)),
        (1, JULY, "", None, Decimal(0)),
        (1, AUGUST, None, None, Decimal(0)),
        (2, JUNE, "alone", JUNE, None),
        (3, None, "a", JUNE, None),
        (3, JUNE, "a", JUNE.replace(microsecond=1), None),
        (None, JUNE, "a", None, None),
        (None, JULY, "A ", None, None),
    ]
    history = create_df(
        spark, {"id": "bigint", "valid_from": TIME} | tracked_columns, versions
    )
    assert rows_of(extract_field_changes(history, tracked_columns)) == sort_rows(
        [
            (1, JULY, "name", None, ""),
            (1, JULY, "budget", None, "0.000000"),
            (1, AUGUST, "name", "", None),
            (3, JUNE, "rental_start", "2025-06-01 00:00:00", "2025-06-01 00:00:00"),
            (None, JULY, "name", "a", "A "),
        ]
    )

"""Daily load of one run's responses through the staging, history, dimension and fact layers.

Incremental loads don't select data by date. The warehouse tracks applied extracts and each table
tracks the source versions it has processed, so late-arriving data takes effect when it lands.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.crm.extracts import (
    EXTRACT_KEY,
    find_irregular_extracts,
    summarize_landed_extracts,
)
from fleetledger.functions.times import timestamp_lit
from fleetledger.operators.history import merge_history
from fleetledger.operators.versions import current_versions, status_changes
from fleetledger.plans.dictionary import refresh_dictionary
from fleetledger.plans.facts import load_rentals, resolve_rentals
from fleetledger.plans.increments import (
    collect_pending_changes,
    is_behind,
    seen,
    get_source_watermarks,
)
from fleetledger.plans.layers import facts, load_all_facts
from fleetledger.plans.loads import (
    to_quarantine_entries,
    get_last_run,
    filter_by_runs,
    run_watermark,
    write_to_quarantine,
    upsert,
)
from fleetledger.plans.report import Written, report
from fleetledger.plans.staging import (
    KeepPolicy,
    decode_responses,
    stage_late_records,
    stage_records,
)
from fleetledger.plans.warehouse import Warehouse
from fleetledger.schema import CAR, CLIENT, ENTITIES, LEAD, Entity
from fleetledger.session import run_concurrently
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import Scratch
from fleetledger.sources.table import Table

_StageFn = Callable[[Entity], Written]


def refresh(
    warehouse: Warehouse,
    responses: DataFrame,
    status_responses: DataFrame,
    run_ts: datetime,
    keep: KeepPolicy = KeepPolicy.FIRST,
) -> list[Written]:
    """Refresh every table from one run's responses and report the rows written to each.

    The three entities and the statuses are independent and load concurrently, as do the facts once
    all four finish. Runs must be loaded in order, and the last one may be rerun. Use
    `load_pending_extracts` for late-arriving runs.
    """
    latest_load_ts = _reached(warehouse)
    if run_ts < latest_load_ts and run_ts != get_last_run(warehouse.applied_extracts):
        raise ValueError(
            f"can't load run {run_ts}: the warehouse has reached {latest_load_ts}"
        )
    with Scratch(warehouse.spark) as scratch:
        extracts = filter_by_runs(summarize_landed_extracts(responses), run_ts)
        backlog = _Backlog(
            warehouse, responses, status_responses, keep, extracts, scratch
        )
        return backlog.load(run_ts, max(run_ts, latest_load_ts))


def load_pending_extracts(
    warehouse: Warehouse, inputs: Inputs, keep: KeepPolicy = KeepPolicy.FIRST
) -> None:
    """Load all unapplied extracts, along with any records staged by other jobs.

    On-time runs are loaded with their own timestamp. History can't be backdated, so late-arriving
    runs are loaded one microsecond after the latest load.
    """
    responses = inputs.responses()
    status_responses = inputs.status_responses()
    with Scratch(warehouse.spark) as scratch:
        extracts = _find_unapplied_extracts(
            warehouse, summarize_landed_extracts(responses)
        )
        backlog = _Backlog(
            warehouse, responses, status_responses, keep, extracts, scratch
        )
        latest_load_ts = _reached(warehouse)
        last_completed_run = get_last_run(warehouse.applied_extracts)
        on_time_runs = [
            run
            for run in backlog.runs
            if run >= latest_load_ts and run != last_completed_run
        ]
        for run_ts in on_time_runs:
            backlog.load(run_ts, run_ts)
        for run_ts in sorted({*backlog.runs} - {*on_time_runs}):
            backlog.load(run_ts, _next_load_ts(warehouse))
    if _has_pending_work(warehouse):
        _load(warehouse, None, status_responses, _next_load_ts(warehouse))


class _Backlog:
    """Extracts from `summarize_landed_extracts`, validated and decoded once, then loaded per run.

    Response bodies are read only for the runs that these extracts span.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        responses: DataFrame,
        status_responses: DataFrame,
        keep: KeepPolicy,
        extracts: DataFrame,
        scratch: Scratch,
    ):
        self._warehouse = warehouse
        self._status_responses = status_responses
        self._keep = keep
        run_sets_expr = F.array(
            F.collect_set("run_ts"), F.flatten(F.collect_set("runs"))
        )
        self._extracts, run_sets = scratch.hold_and_measure(extracts, run_sets_expr)
        self.runs, spanned_runs = (
            sorted(map(datetime.fromisoformat, set(times))) for times in run_sets
        )
        irregular = scratch.hold(
            find_irregular_extracts(filter_by_runs(responses, *spanned_runs))
        )
        self._responses = filter_by_runs(responses, *self.runs)
        decode_tasks = {
            entity.name: partial(
                decode_responses,
                warehouse,
                entity,
                self._responses,
                irregular,
                self.runs,
                scratch,
            )
            for entity in (ENTITIES if self.runs else ())
        }
        self._decoded = dict(
            zip(decode_tasks, run_concurrently(warehouse.spark, *decode_tasks.values()))
        )

    def load(self, run_ts: datetime, load_ts: datetime) -> list[Written]:
        applied_extracts, extracts = self._warehouse.applied_extracts, filter_by_runs(
            self._extracts, run_ts
        )
        latest_run = max(run_ts, get_last_run(applied_extracts) or run_ts)

        def stage_entity(entity: Entity) -> Written:
            records, extracted_counts = self._decoded[entity.name]
            table = self._warehouse.staging(entity)
            records = filter_by_runs(records, run_ts)
            if run_ts == latest_run:
                count = stage_records(table, records, self._keep)
            else:
                unapplied = self._responses.join(
                    extracts, list(EXTRACT_KEY), "left_semi"
                )
                records = records.join(unapplied, "response_id", "left_semi")
                quarantine = self._warehouse.quarantine(table)
                count = stage_late_records(table, quarantine, records, self._keep)
            return Written(table.name, count, extracted_counts.get(run_ts, 0))

        results = _load(
            self._warehouse,
            stage_entity if self.runs else None,
            self._status_responses,
            load_ts,
        )
        if run_ts == get_last_run(applied_extracts):
            extracts = _find_unapplied_extracts(self._warehouse, extracts)
        applied_extracts.append(
            extracts.withColumn("load_date", timestamp_lit(load_ts)),
            run_watermark(latest_run),
        )
        return results


def _find_unapplied_extracts(warehouse: Warehouse, extracts: DataFrame) -> DataFrame:
    """Return extracts that are new or have received more responses since they were applied."""
    join_keys = [*EXTRACT_KEY, "run_ts", "responses"]
    return extracts.join(warehouse.applied_extracts.read(), join_keys, "left_anti")


def _has_pending_work(warehouse: Warehouse) -> bool:
    """Return whether staging or history has changes that the next layer hasn't processed."""
    staged_entities = [
        entity for entity in ENTITIES if warehouse.staging(entity).version
    ]
    loaded_sources = [
        source for source in _fact_sources(warehouse) if get_last_run(source)
    ]
    has_unmerged = any(
        is_behind(warehouse.history(e), warehouse.staging(e)) for e in staged_entities
    )
    return has_unmerged or any(
        is_behind(fact, *loaded_sources) for fact in facts(warehouse)
    )


def _fact_sources(warehouse: Warehouse) -> list[Table]:
    return [*map(warehouse.history, ENTITIES), warehouse.dim_status]


def _reached(warehouse: Warehouse) -> datetime:
    """Return the timestamp of the latest load, whether or not it completed."""
    tables = [
        *map(warehouse.history, ENTITIES),
        warehouse.fact_rentals,
        warehouse.applied_extracts,
    ]
    return max(get_last_run(table) or datetime.min for table in tables)


def _next_load_ts(warehouse: Warehouse) -> datetime:
    """Return the latest load time plus a microsecond, or the latest unmerged staged run if later."""
    pending_load_dates = [
        staging.read(since=seen(warehouse.history(entity), staging))
        .agg(F.max("load_date"))
        .first()
        for entity in ENTITIES
        if is_behind(warehouse.history(entity), staging := warehouse.staging(entity))
    ]
    return max(
        [
            _reached(warehouse) + timedelta(microseconds=1),
            *(ts for (ts,) in pending_load_dates if ts),
        ]
    )


def _load(
    warehouse: Warehouse,
    stage: _StageFn | None,
    status_responses: DataFrame,
    load_ts: datetime,
) -> list[Written]:
    source_results = run_concurrently(
        warehouse.spark,
        *(
            partial(_load_entity, warehouse, entity, stage, load_ts)
            for entity in ENTITIES
        ),
        partial(_load_statuses, warehouse, status_responses, load_ts),
    )
    results = [*chain.from_iterable(source_results), *_load_facts(warehouse, load_ts)]
    report(warehouse, load_ts, results)
    return results


def _load_entity(
    warehouse: Warehouse, entity: Entity, stage: _StageFn | None, load_ts: datetime
) -> list[Written]:
    results = [stage(entity)] if stage else []
    history = warehouse.history(entity)
    results.append(Written(history.name, _load_history(warehouse, entity, load_ts)))
    if entity is not LEAD:
        results.append(_upsert_dimension(warehouse.dimension(entity), history, load_ts))
    return results


def _load_history(warehouse: Warehouse, entity: Entity, load_ts: datetime) -> int:
    history = warehouse.history(entity)
    staging = warehouse.staging(entity)
    if not is_behind(history, staging):
        return 0
    # A rerun can't revise its own versions, so leave the watermarks for the next load to advance.
    watermarks = (
        {}
        if get_last_run(history) == load_ts
        else get_source_watermarks(staging) | run_watermark(load_ts)
    )
    staged = staging.read(since=seen(history, staging))
    records = staged.select(*entity.columns, timestamp_lit(load_ts).alias("run_ts"))
    existing = history.read_matching(staged, "id", unique=True)
    merge_result = merge_history(existing, records, entity.attributes)
    # Only an imported history can contain versions later than the load timestamp.
    if history.version and not get_last_run(history):
        late_rejects = to_quarantine_entries(
            merge_result.too_old, "run_too_old", *entity.columns
        )
        write_to_quarantine(warehouse.quarantine(history), late_rejects, load_ts)
    return history.put(merge_result.versions, watermarks)


def _upsert_dimension(dimension: Table, history: Table, load_ts: datetime) -> Written:
    """Upsert the current versions written since the dimension's watermark."""
    if not is_behind(dimension, history):
        return Written(dimension.name, 0)
    watermarks = get_source_watermarks(history)
    changes = history.read(since=seen(dimension, history))
    existing = dimension.read_matching(changes.filter("is_current"), unique=True)
    count = upsert(dimension, current_versions(changes), load_ts, existing, watermarks)
    return Written(dimension.name, count)


def _load_statuses(
    warehouse: Warehouse, status_responses: DataFrame, load_ts: datetime
) -> list[Written]:
    dictionary_result = refresh_dictionary(warehouse, status_responses, until=load_ts)
    source = warehouse.status_dict
    dimension = warehouse.dim_status
    count = 0
    if is_behind(dimension, source):
        count = upsert(
            dimension, source.read(), load_ts, marks=get_source_watermarks(source)
        )
    return [dictionary_result, Written(dimension.name, count)]


def _load_facts(warehouse: Warehouse, load_ts: datetime) -> list[Written]:
    tables = _, status_change_fact, usage_fact = facts(warehouse)
    history = warehouse.history(LEAD)
    sources = _fact_sources(warehouse)
    watermarks = get_source_watermarks(*sources)
    if not any(is_behind(table, *sources) for table in tables):
        return [Written(table.name, 0) for table in tables]
    if not all(seen(table, history) for table in tables):
        return load_all_facts(warehouse, load_ts, watermarks)

    cars, clients = (warehouse.dimension(entity).read() for entity in (CAR, CLIENT))
    with Scratch(warehouse.spark) as scratch:
        changes = collect_pending_changes(warehouse, tables, scratch)

        def upsert_rentals() -> int:
            resolved = resolve_rentals(
                changes.leads, cars, clients, warehouse.dim_status.read()
            )
            return load_rentals(
                warehouse, resolved, load_ts, few=True, marks=watermarks
            )

        def upsert_status_changes() -> int:
            updates = status_changes(
                history.read_matching(changes.edited, "id", unique=True)
            )
            edited = changes.edited.withColumnRenamed("id", "lead_id")
            existing = status_change_fact.read_matching(edited, "lead_id", unique=True)
            return upsert(status_change_fact, updates, load_ts, existing, watermarks)

        def upsert_usage() -> int:
            updates = scratch.hold(changes.usage(cars))
            return upsert(
                usage_fact,
                updates,
                load_ts,
                usage_fact.read_matching(updates, unique=True),
                watermarks,
            )

        counts = run_concurrently(
            warehouse.spark, upsert_rentals, upsert_status_changes, upsert_usage
        )
    return [
        Written(table.name, count) for table, count in zip(tables, counts, strict=True)
    ]


def _build_warehouse(spark: SparkSession, data_dir: str, keep: KeepPolicy) -> Warehouse:
    warehouse = Warehouse.empty(spark)
    inputs = Inputs(spark, data_dir)
    warehouse.status_dict.start_from(inputs.path("status_dict"))
    load_pending_extracts(warehouse, inputs, keep)
    return warehouse


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed runs into a new warehouse, and return its rentals fact."""
    return _build_warehouse(spark, data_dir, KeepPolicy.FIRST).fact_rentals.read()


def daily_refresh_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed runs with `KeepPolicy.LATEST`, and return the status-change fact."""
    return _build_warehouse(
        spark, data_dir, KeepPolicy.LATEST
    ).fact_status_change.read()

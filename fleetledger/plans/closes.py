"""Run cutoffs for loading from stored history at the previous and current period closes."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from fleetledger.dates import PERIOD_CLOSE, PREVIOUS_PERIOD_CLOSE
from fleetledger.operators.versions import current_versions, versions_at


class RunCutoff(NamedTuple):
    """A run timestamp and a function that selects the history rows visible to that run."""

    run_ts: datetime
    sees: Callable[[DataFrame], DataFrame]


def build_run_cutoffs(
    previous_close: datetime = PREVIOUS_PERIOD_CLOSE,
    current_close: datetime = PERIOD_CLOSE,
) -> list[RunCutoff]:
    return [
        RunCutoff(previous_close, partial(versions_at, moment=previous_close)),
        RunCutoff(current_close, current_versions),
    ]

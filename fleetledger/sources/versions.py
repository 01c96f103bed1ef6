"""A commit log that tracks which data folders make up a dataset."""

from __future__ import annotations

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from fleetledger.sources.files import Folder


def _file_name(version: int) -> str:
    return f"{version:010d}.json"


class VersionLog:
    """Versioned JSON manifests in `<root>/_versions`, the latest of which defines the dataset.

    Spark writes data to a new folder, which becomes visible once a manifest references it. Writes
    are therefore atomic, and no file is overwritten while a query is reading it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Folder(spark, f"{root}/_versions")

    def exists(self) -> bool:
        return self._folder.exists()

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its manifest, or `(0, {})` before the first write.

        Versions are contiguous, so exponential search needs few lookups even after many batches.
        """
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )
        return version, (
            json.loads(self._folder.read_text(_file_name(version))) if version else {}
        )

    def add(self, version: int, manifest: dict[str, Any]) -> None:
        """Commit a manifest. Fails if a concurrent writer has already committed this version."""
        self._folder.create_text(_file_name(version), json.dumps(manifest, indent=1))

    def _is_free(self, version: int) -> bool:
        return not self._folder.contains(_file_name(version))

"""A versioned Parquet table with atomic commits."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetledger.operators.rows import first_per_key, union_by_name
from fleetledger.schema import Columns, to_ddl
from fleetledger.sources.files import Folder, RemovableFolder
from fleetledger.sources.frames import conform_to_schema, create_empty_df
from fleetledger.sources.versions import VersionLog

Watermarks = Mapping[str, str]

# Commit version and tombstone flag, stored on each row alongside the table's columns.
_METADATA_COLUMNS = {"_version": "bigint", "_removed": "boolean"}


@dataclass
class _Layout:
    """A table's data folders: `base` rows, `changes` that override them, and immutable `settled` rows."""

    base: list[str]
    changes: list[str]
    settled: list[str]
    marks: dict[str, str]


def _is_external(folder: str) -> bool:
    return "/" in folder


def _get_latest_version(folder: str) -> int:
    return 1 if _is_external(folder) else int(folder.split("-")[1])


class Table:
    """A single-writer, merge-on-read table that is empty until first written.

    Write cost is proportional to the changed rows, which go to a new folder and override older rows
    at read time. Once there are more than `max_folders` of one kind, the small ones are compacted.

    Every write can include watermarks (`marks`), such as the last run applied. They are committed
    atomically with the rows, so a restarted job can tell exactly what has been processed.

    If only some rows are ever updated, `mutable` names the non-null boolean column that flags them,
    and the table is partitioned by it. The other rows are immutable (`settled`): they are
    append-only, and pruned from queries that filter for mutable rows. `before_commit` is called
    after the files are written but before they are committed, and may raise to abort the write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: Columns,
        key: Sequence[str] = (),
        *,
        mutable: str | None = None,
        max_folders: int = 16,
        before_commit: Callable[[Table], None] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = self.root.rpartition("/")[2]
        self.columns = dict(columns)
        self.key = list(key)
        self._mutable = mutable
        self._max_folders = max_folders
        self._before_commit = before_commit
        self._log = VersionLog(spark, self.root)

    @property
    def version(self) -> int:
        """The number of committed writes, or 0 if the table doesn't exist yet."""
        return self._load()[0]

    @property
    def marks(self) -> Watermarks:
        """The latest committed value of each watermark."""
        return self._load()[1].marks

    def mark(self, name: str) -> str | None:
        return self.marks.get(name)

    def read(self, since: int = 0) -> DataFrame:
        """Read the current table, or only its rows written after version `since`.

        Later writes don't affect the returned DataFrame.
        """
        layout = self._load()[1]
        df = self._changeable(layout, since)
        if layout.settled:
            df = df.unionByName(self._scan(layout.settled, False, since))
        return df.select(*self.columns)

    def read_matching(
        self, batch_df: DataFrame, *join_keys: str, unique: bool = False
    ) -> DataFrame:
        """Read the rows that match the batch on the table key, or on its subset `join_keys`.

        Null keys never match. The semi join is applied directly to the scans. Spark broadcasts the
        keys of a batch it knows to be small, so merging one into a large table doesn't shuffle the
        unmatched rows. Set `unique` to skip deduplication if no key has more than a few batch rows.
        """
        layout = self._load()[1]
        keys_df = batch_df.select(*(join_keys or self.key))
        keys_df = keys_df if unique else keys_df.distinct()
        df = self._scan(layout.base + layout.changes).join(
            keys_df, keys_df.columns, "left_semi"
        )
        df = self._surviving(df) if layout.changes else df
        if layout.settled:
            immutable_df = self._scan(layout.settled, False)
            df = df.unionByName(
                immutable_df.join(keys_df, keys_df.columns, "left_semi")
            )
        return df.select(*self.columns)

    def replace(self, df: DataFrame, watermarks: Watermarks | None = None) -> int:
        """Overwrite the whole table and return the number of rows written."""
        version, old_layout = self._load()
        layout = _Layout([], [], [], old_layout.marks)
        row_count = self._write(
            self._stamped(df, version), version + 1, layout.base, layout.settled
        )
        self._commit(version, layout, watermarks)
        return row_count

    def append(self, df: DataFrame, watermarks: Watermarks | None = None) -> int:
        """Append rows and return the number written. Their keys must not already be in the table."""
        version, layout = self._load()
        target_folders = layout.changes or layout.base
        return self._add(
            self._stamped(df, version), version, layout, target_folders, watermarks
        )

    def put(
        self,
        df: DataFrame,
        watermarks: Watermarks | None = None,
        remove: Column | bool = False,
    ) -> int:
        """Upsert rows and return the number written. `df` must have at most one row per key.

        Rows for which `remove` is true delete their key from the table instead.
        """
        if not self.key:
            raise ValueError(f"{self.name} has no key to overwrite rows by")
        version, layout = self._load()
        df = self._stamped(df, version, remove)
        if layout.base:
            return self._add(df, version, layout, layout.changes, watermarks)
        return self._add(
            df.filter("NOT _removed"), version, layout, layout.base, watermarks
        )

    def clear(self) -> None:
        """Truncate the table."""
        version, layout = self._load()
        if layout.base or layout.settled:
            self._commit(version, _Layout([], [], [], layout.marks))

    def start_from(self, path: str) -> None:
        """Register existing Parquet data as the first version, without copying or ever modifying it.

        Does nothing if the table already exists.
        """
        if self.version:
            return
        source = Folder(self.spark, path)
        if not source.exists():
            raise FileNotFoundError(path)
        external_folders = [source.absolute()]
        self._commit(
            0,
            _Layout(
                external_folders, [], external_folders if self._mutable else [], {}
            ),
        )

    def compact(self) -> None:
        """Compact the mutable rows into a single folder."""
        version, layout = self._load()
        self._fold_changes(layout)
        self._commit(version, layout)

    def unused_folders(self) -> list[str]:
        """List folders left by superseded versions and aborted writes, for retention cleanup."""
        _, layout = self._load()
        referenced = {*layout.base, *layout.changes, *layout.settled}
        return [
            f"{self.root}/{n}"
            for n in Folder(self.spark, self.root).names()
            if n not in referenced
        ]

    def _load(self) -> tuple[int, _Layout]:
        version, manifest = self._log.latest()
        if version and "settled" not in manifest:
            raise ValueError(
                f"{self.root} has the layout of version 0.1; export it and adopt it"
            )
        return version, _Layout(**manifest) if version else _Layout([], [], [], {})

    def _path(self, folder: str) -> str:
        return folder if _is_external(folder) else f"{self.root}/{folder}"

    def _partition(self, mutable: bool) -> str:
        return f"{self._mutable}={str(mutable).lower()}"

    def _scan(
        self, folders: list[str], mutable: bool = True, since: int = 0
    ) -> DataFrame:
        """Scan the mutable or immutable rows written after version `since`, with metadata columns."""
        columns = self.columns | _METADATA_COLUMNS
        path_groups = {}
        for folder in folders:
            if _get_latest_version(folder) > since:
                path_groups.setdefault(_is_external(folder), []).append(
                    self._path(folder)
                )
        if not path_groups:
            return create_empty_df(self.spark, columns)
        # Each folder is a separate root for partition discovery.
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "ignoreInvalidPartitionPaths", True
        )
        df = union_by_name(reader.parquet(*paths) for paths in path_groups.values())
        if flag_col := self._mutable:
            # Make the flag a literal so that a later filter on it can prune this whole scan.
            df = df.filter(F.col(flag_col) == mutable).withColumn(
                flag_col, F.lit(mutable)
            )
        if since:
            df = df.filter(F.col("_version") > since)
        return df

    def _surviving(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.key, [F.desc("_version")]).filter(
            "_removed IS NOT TRUE"
        )

    def _changeable(self, layout: _Layout, since: int = 0) -> DataFrame:
        """Return the unchanged base rows plus the latest row of each changed key, unless deleted."""
        change_folders = [
            folder for folder in layout.changes if _get_latest_version(folder) > since
        ]
        if not change_folders:
            return self._scan(layout.base, since=since)
        base_df, changes_df = (
            self._scan(folders, since=since)
            for folders in (layout.base, change_folders)
        )
        latest_df = (
            self._surviving(changes_df)
            if len(change_folders) > 1
            else changes_df.filter("NOT _removed")
        )
        keys_match = F.expr(
            " AND ".join(f"old.`{name}` <=> new.`{name}`" for name in self.key)
        )
        return union_by_name(
            [
                base_df.alias("old").join(
                    changes_df.alias("new"), keys_match, "left_anti"
                ),
                latest_df,
            ]
        )

    def _stamped(
        self, df: DataFrame, version: int, remove: Column | bool = False
    ) -> DataFrame:
        metadata = {
            "_version": F.lit(version + 1),
            "_removed": F.lit(remove).eqNullSafe(True),
        }
        return conform_to_schema(
            df.withColumns(metadata), self.columns | _METADATA_COLUMNS
        )

    def _write(
        self,
        df: DataFrame,
        version: int,
        target_folders: list[str],
        immutable_folders: list[str],
        is_upsert: bool = False,
    ) -> int:
        """Write a new folder, add it to each folder list it has rows for, and return the row count.

        A folder is deleted only if its files confirm it is empty; the metric alone isn't trusted.
        """
        folder = RemovableFolder(self.spark, self.root, f"rows-{version}")
        observation = Observation()
        df = df.observe(observation, F.expr("count(*) AS rows"))
        if flag_col := self._mutable:
            if is_upsert:
                # A row that becomes immutable also needs a tombstone in the mutable partition.
                partitions = F.expr(
                    f"IF(`{flag_col}` OR _removed, array(true), array(true, false))"
                )
                overrides = {
                    "_removed": F.expr(f"_removed OR _side > `{flag_col}`"),
                    flag_col: F.col("_side"),
                }
                df = (
                    df.withColumn("_side", F.explode(partitions))
                    .withColumns(overrides)
                    .drop("_side")
                )
            df.write.partitionBy(flag_col).parquet(folder.path)
            non_empty = [
                folder.contains(self._partition(mutable)) for mutable in (True, False)
            ]
        else:
            df.write.parquet(folder.path)
            reader = self.spark.read.schema(to_ddl(_METADATA_COLUMNS))
            non_empty = [
                observation.get["rows"] or not reader.parquet(folder.path).isEmpty(),
                False,
            ]
        for folders, has_rows in zip((target_folders, immutable_folders), non_empty):
            if has_rows:
                folders.append(folder.name)
        if not any(non_empty):
            folder.remove()
        return observation.get["rows"]

    def _add(
        self,
        df: DataFrame,
        version: int,
        layout: _Layout,
        target_folders: list[str],
        watermarks: Watermarks | None,
    ) -> int:
        """Add a folder to the layout and compact if needed. A no-op write creates no new version."""
        row_count = self._write(
            df,
            version + 1,
            target_folders,
            layout.settled,
            target_folders is layout.changes,
        )
        for kind in ("changes", "base", "settled"):
            if len(getattr(layout, kind)) > self._max_folders:
                self._merge_small(layout, kind)
        if (
            row_count
            or version == 0
            or not (watermarks or {}).items() <= layout.marks.items()
        ):
            self._commit(version, layout, watermarks)
        return row_count

    def _fold_changes(self, layout: _Layout) -> None:
        latest_version = max(
            map(_get_latest_version, layout.base + layout.changes), default=1
        )
        df, layout.base, layout.changes = self._changeable(layout), [], []
        self._write(df, latest_version, layout.base, layout.settled)

    def _merge_small(self, layout: _Layout, kind: str) -> None:
        """Compact the folders of one kind, except those larger than all smaller ones combined.

        Each row is therefore rewritten a logarithmic number of times. Changes are merged into the
        base once they reach a quarter of its size.
        """
        folders = getattr(layout, kind)
        mutable = kind != "settled"

        def get_size(folder: str) -> int:
            partition = (
                self._partition(mutable)
                if self._mutable and not _is_external(folder)
                else ""
            )
            return Folder(self.spark, f"{self._path(folder)}/{partition}").size()

        sizes, sorted_folders = zip(
            *sorted((get_size(folder), folder) for folder in folders)
        )
        if kind == "changes" and 4 * sum(sizes) >= sum(map(get_size, layout.base)):
            self._fold_changes(layout)
            return
        is_small = [
            size <= smaller_total
            for size, smaller_total in zip(sizes[1:], accumulate(sizes))
        ]
        to_compact = list(
            sorted_folders[
                : max((n for n, small in enumerate(is_small, 2) if small), default=2)
            ]
        )
        df = self._scan(to_compact, mutable)
        if kind == "changes":
            df = first_per_key(df, self.key, [F.desc("_version")])
        else:
            df = df.hint("rebalance")
        folders[:] = [folder for folder in folders if folder not in to_compact]
        self._write(df, max(map(_get_latest_version, to_compact)), folders, folders)

    def _commit(
        self, version: int, layout: _Layout, watermarks: Watermarks | None = None
    ) -> None:
        if self._before_commit:
            self._before_commit(self)
        layout.marks.update(watermarks or {})
        self._log.add(version + 1, asdict(layout))

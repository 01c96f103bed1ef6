"""Flat JSON snapshots, the interchange format between extract and load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.operators.joins import skew_safe_join
from fleetledger.operators.rows import deduplicate_records
from fleetledger.schema import LEAD, Columns, to_ddl
from fleetledger.sources.files import Folder, unique_name
from fleetledger.sources.frames import conform_to_schema, create_empty_df
from fleetledger.sources.inputs import Inputs
from fleetledger.sources.scratch import new_output_path
from fleetledger.sources.versions import VersionLog

WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_READ_OPTIONS = {"mode": "FAILFAST", "allowSingleQuotes": "false"}


def _run_label() -> Column:
    """Format `run_ts` as a partition value that needs no escaping, e.g. `20250901T041347.806819`."""
    return F.translate(F.col("run_ts").cast("string"), " -:", "T")


class SnapshotStore:
    """Lossless snapshot storage in UTF-8 JSON Lines, partitioned by run.

    Timestamps are ISO-8601 without a time zone, nulls are explicit, and non-ASCII text is unescaped.
    """

    def __init__(self, spark: SparkSession, root: str, columns: Columns):
        self._spark = spark
        self._root = root
        self._columns = columns
        self._log = VersionLog(spark, root)

    def write(self, df: DataFrame) -> None:
        """Overwrite the snapshot of every run in `df`, leaving other runs unchanged.

        The new partitions are committed only once all are complete, so a failed write loses no data.
        """
        version, folders = self._log.latest()
        batch_dir = unique_name("written")
        labelled_df = conform_to_schema(df, self._columns).withColumn(
            "run", _run_label()
        )
        labelled_df.write.options(**WRITE_OPTIONS).partitionBy("run").json(
            f"{self._root}/{batch_dir}"
        )
        runs = Folder(self._spark, f"{self._root}/{batch_dir}").names()
        self._log.add(
            version + 1, folders | {run: f"{batch_dir}/{run}" for run in runs}
        )

    def folders(self) -> list[str]:
        """Return the path of each run's latest snapshot."""
        _, folders = self._log.latest()
        return [f"{self._root}/{folders[run]}" for run in sorted(folders)]

    def read(self) -> DataFrame:
        folders = self.folders()
        if not folders:
            return create_empty_df(self._spark, self._columns)
        return (
            self._spark.read.schema(to_ddl(self._columns))
            .options(**_READ_OPTIONS)
            .json(folders)
        )


def write_array_files(df: DataFrame, path: str, rows_per_file: int = 5_000) -> None:
    """Write records to a new folder in the extractors' format: one JSON array per file.

    An array can't be split across tasks, so each run is hash-partitioned into enough files to keep
    each near `rows_per_file` rows. `record_no` must be unique.
    """
    file_counts_df = df.groupBy("run_ts").agg(
        F.ceil(F.count("*") / rows_per_file).alias("files")
    )
    bucketed_df = skew_safe_join(df, file_counts_df, ["run_ts"]).select(
        "run_ts",
        F.pmod(F.xxhash64("record_no"), "files").alias("file"),
        F.to_json(F.struct(*df.columns), WRITE_OPTIONS).alias("record"),
    )
    array_body = F.array_join(F.collect_list("record"), ",\n")
    arrays_df = bucketed_df.groupBy("run_ts", "file").agg(
        F.concat(F.lit("["), array_body, F.lit("]"))
    )
    arrays_df.drop("run_ts", "file").write.option("maxRecordsPerFile", 1).text(path)


def read_array_files(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read typed rows from files that each contain one JSON array. A malformed file fails the read."""
    return (
        spark.read.schema(to_ddl(columns))
        .options(multiLine="true", **_READ_OPTIONS)
        .json(path)
    )


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated lead records as JSON snapshots and read them back."""
    store = SnapshotStore(
        spark, new_output_path(spark, "lead-snapshots"), LEAD.snapshot_columns
    )
    store.write(deduplicate_records(Inputs(spark, data_dir).snapshots(LEAD)))
    return store.read()

"""JDBC access to relational database tables with primary keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import pairwise
from threading import Lock
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.schema import MONEY, TIME, Columns
from fleetledger.sources.files import unique_name
from fleetledger.sources.frames import conform_to_schema
from fleetledger.sources.scratch import Scratch, new_output_path, is_local

URL_SETTING = "spark.fleetledger.jdbc.url"

# Spark-to-database type mappings, where they differ. Derby's maximum decimal precision is 31.
_POSTGRESQL_TYPES = {"string": "TEXT", TIME: "TIMESTAMP"}
_DERBY_TYPES = {"string": "CLOB", TIME: "TIMESTAMP", MONEY: "DECIMAL(31,6)"}

_PROGRESS_TABLE = "published_versions"


def _format_column_list(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


def _build_join_condition(left: str, right: str, join_keys: Iterable[str]) -> str:
    return " AND ".join(f'{left}."{name}" = {right}."{name}"' for name in join_keys)


def _hash_literal(text: str) -> str:
    """Return the SHA-256 digest of the text as a fixed-length SQL literal."""
    return f"'{sha256(text.encode()).hexdigest()}'"


def _get_partition_column(columns: Columns, key: Sequence[str]) -> str:
    return next(name for name in key if columns[name] == "bigint")


@dataclass(frozen=True)
class Database:
    """A Derby or PostgreSQL 15+ database. `connections` caps concurrent connections per table."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_transaction: int = 1_000_000
    _catalog_lock: Lock = field(
        default_factory=Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def configured(cls, spark: SparkSession) -> Database:
        """Return the database configured in `spark.fleetledger.jdbc.url`.

        If it is unset, a local session gets a new embedded Derby database. Such a database is
        visible only to the process that opened it, so a cluster must configure an external one.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        if not is_local(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that every executor can reach"
            )
        db_path = urlparse(new_output_path(spark, "reporting-database")).path
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{db_path}.log"
        )
        return cls(spark, f"jdbc:derby:{db_path};create=true")

    def ensure_table(self, table: str, columns: Columns, key: Sequence[str]) -> None:
        """Create the table with its primary key if it doesn't exist."""
        with self._catalog_lock, self._transaction() as statement:
            connection = statement.getConnection()
            metadata = connection.getMetaData()
            schema = connection.getSchema()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            if not metadata.getTables(None, schema, stored_name, None).next():
                ddl = f"{self._layout(columns, key)}, PRIMARY KEY ({_format_column_list(key)})"
                statement.executeUpdate(f"CREATE TABLE {table} ({ddl})")

    def execute(self, *commands: str) -> None:
        """Execute the SQL commands in a single transaction."""
        with self._transaction() as statement:
            for command in commands:
                statement.executeUpdate(command)

    def one_row(self, query: str) -> list[str | None]:
        """Run an aggregate query and return its single row as strings."""
        with self._transaction() as statement, closing(
            statement.executeQuery(query)
        ) as result:
            result.next()
            return [
                result.getString(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def progress(self, subject: str) -> int:
        """Return the last version recorded for the subject in the progress table, or 0 if none."""
        self.ensure_table(
            _PROGRESS_TABLE, {"subject": "CHAR(64)", "version": "bigint"}, ["subject"]
        )
        query = f"""SELECT MAX("version") FROM {_PROGRESS_TABLE} WHERE "subject" = {_hash_literal(subject)}"""
        with self._catalog_lock:
            return int(self.one_row(query)[0] or 0)

    def record_progress(self, subject: str, version: int) -> None:
        with self._catalog_lock:
            self.execute(
                f"""DELETE FROM {_PROGRESS_TABLE} WHERE "subject" = {_hash_literal(subject)}""",
                f"INSERT INTO {_PROGRESS_TABLE} VALUES ({_hash_literal(subject)}, {version:d})",
            )

    def read(self, table: str, columns: Columns, key: Sequence[str]) -> DataFrame:
        """Read the table in parallel, partitioned by key range."""
        partition_col = _get_partition_column(columns, key)
        low, high = self.one_row(
            f'SELECT MIN("{partition_col}"), MAX("{partition_col}") FROM {table}'
        )
        partition_options = {
            "partitionColumn": partition_col,
            "lowerBound": low or "0",
            "upperBound": high or "0",
        }
        reader = self.spark.read.format("jdbc").options(
            **self._options(table), **partition_options
        )
        return conform_to_schema(reader.load(), columns)

    def upsert(
        self, table: str, df: DataFrame, columns: Columns, key: Sequence[str]
    ) -> int:
        """Upsert the rows, which must be unique by key, and return the row count.

        Each key range is written in one idempotent transaction. A value that overflows its
        database type is rejected before anything is written.
        """
        column_list = _format_column_list(columns)
        partition_col = _get_partition_column(columns, key)
        updates = ", ".join(f'"{c}" = sent."{c}"' for c in columns if c not in key)
        values = ", ".join(f'sent."{column}"' for column in columns)

        def build_upsert_sql(staging_table: str, low: int, high: int) -> str:
            min_key_query = f'SELECT MIN("{partition_col}") FROM {table} WHERE "{partition_col}" BETWEEN {low} AND {high}'
            if self.one_row(min_key_query) == [None]:
                return f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}"
            return (
                f"MERGE INTO {table} held USING {staging_table} sent ON {_build_join_condition('held', 'sent', key)} "
                f"WHEN MATCHED THEN UPDATE SET {updates} "
                f"WHEN NOT MATCHED THEN INSERT ({column_list}) VALUES ({values})"
            )

        return self._send(df, columns, key, build_upsert_sql)

    def delete(self, table: str, df: DataFrame, key: Columns) -> int:
        """Delete rows matching the keys in `df`, one key range at a time; return the key count."""

        def build_delete_sql(staging_table: str, *_: int) -> str:
            condition = _build_join_condition("held", "sent", key)
            return f"MERGE INTO {table} held USING {staging_table} sent ON {condition} WHEN MATCHED THEN DELETE"

        return self._send(df, key, list(key), build_delete_sql)

    def _send(
        self,
        df: DataFrame,
        columns: Columns,
        key: Sequence[str],
        build_sql: Callable[..., str],
    ) -> int:
        """For each key range, load a staging table in parallel and run the SQL from `build_sql`."""
        partition_col = _get_partition_column(columns, key)
        total_rows = 0
        with Scratch(self.spark) as scratch:
            key_stats = F.array(
                F.count("*"), F.min(partition_col), F.max(partition_col)
            )
            df, (count, low, high) = scratch.hold_and_measure(
                self._fitted(df, columns), key_stats
            )
            if not count:
                return 0
            n_ranges = -(-count // self.rows_per_transaction)
            boundaries = {low, high + 1}
            if n_ranges > 1:
                df = scratch.hold(df.repartitionByRange(n_ranges, partition_col))
                percentiles = [i / n_ranges for i in range(1, n_ranges)]
                boundaries.update(
                    df.agg(
                        F.percentile_approx(partition_col, percentiles, 100 * n_ranges)
                    ).first()[0]
                )
            for start, stop in pairwise(sorted(boundaries)):
                batch_df = df.filter(F.col(partition_col).between(start, stop - 1))
                with self._transit(batch_df, columns, key) as (staging_table, n_rows):
                    self.execute(build_sql(staging_table, start, stop - 1))
                total_rows += n_rows
        return total_rows

    def _fitted(self, df: DataFrame, columns: Columns) -> DataFrame:
        """Conform `df` to the schema; on Derby, a decimal overflow raises when it is evaluated."""
        df = conform_to_schema(df, columns)
        for name, dtype in columns.items():
            if dtype == MONEY and self._types is _DERBY_TYPES:
                amount = F.col(name)
                error_suffix = f" in {name} doesn't fit {_DERBY_TYPES[MONEY]}"
                overflow_error = F.raise_error(
                    F.concat(amount.cast("string"), F.lit(error_suffix))
                )
                in_range = (
                    amount.isNull() | amount.try_cast(_DERBY_TYPES[MONEY]).isNotNull()
                )
                df = df.withColumn(
                    name, F.when(in_range, amount).otherwise(overflow_error)
                )
        return df

    @contextmanager
    def _transit(
        self, df: DataFrame, columns: Columns, key: Sequence[str]
    ) -> Iterator[tuple[str, int]]:
        """Load a deduplicated staging table, yield its name and row count, and drop it on exit."""
        staging_table = unique_name("transit").replace("-", "_")
        # A task lost after its commit is retried, writing duplicates that differ only in `_attempt`.
        dedup_cols = {
            "_digest": F.xxhash64(F.to_json(F.struct(*columns))),
            "_attempt": F.expr("xxhash64(reflect('java.util.UUID', 'randomUUID'))"),
        }
        ddl = self._layout({**columns, **dict.fromkeys(dedup_cols, "bigint")}, key)
        with self._catalog_lock:
            self.execute(f"CREATE TABLE {staging_table} ({ddl})")
        try:
            partitioned_df = df.repartition(self.connections, *key).withColumns(
                dedup_cols
            )
            partitioned_df.write.format("jdbc").options(
                **self._options(staging_table)
            ).mode("append").save()
            key_counts_query = f"SELECT COUNT(*) AS copies FROM {staging_table} GROUP BY {_format_column_list(key)}"
            n_keys, max_per_key = self.one_row(
                f"SELECT COUNT(*), MAX(copies) FROM ({key_counts_query}) per_key"
            )
            if int(max_per_key or 0) > 1:
                self._drop_copies(staging_table, key)
            yield staging_table, int(n_keys)
        finally:
            with self._catalog_lock:
                self.execute(f"DROP TABLE {staging_table}")

    def _drop_copies(self, staging_table: str, key: Sequence[str]) -> None:
        """Deduplicate identical rows in the staging table. Fail if different rows share a key."""
        condition = _build_join_condition("other", staging_table, [*key, "_digest"])
        duplicates_clause = f'{staging_table} other WHERE {condition} AND other."_attempt" < {staging_table}."_attempt"'
        with self._catalog_lock:
            self.execute(
                f"CREATE INDEX {staging_table}_copy ON {staging_table} ({_format_column_list([*key, '_digest'])})",
                f"DELETE FROM {staging_table} WHERE EXISTS (SELECT 1 FROM {duplicates_clause})",
                f"CREATE UNIQUE INDEX {staging_table}_key ON {staging_table} ({_format_column_list(key)})",
            )

    @property
    def _types(self) -> Mapping[str, str]:
        return _DERBY_TYPES if self.url.startswith("jdbc:derby:") else _POSTGRESQL_TYPES

    def _layout(self, columns: Columns, key: Sequence[str]) -> str:
        return ", ".join(
            f'"{name}" {self._types.get(dtype, dtype)}{" NOT NULL" if name in key else ""}'
            for name, dtype in columns.items()
        )

    def _options(self, table: str) -> dict[str, str]:
        return {
            "url": self.url,
            "dbtable": table,
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        jvm = self.spark._jvm
        jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
        # Use Spark's own connection factory so that drivers supplied with --jars are also found.
        options = jdbc.JDBCOptions(jvm.PythonUtils.toScalaMap(self._options("unused")))
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    yield statement
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

"""Heavy-hitter detection using fixed-size sketches, without shuffling the raw values."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMMARY_SCHEMA = "key_name string, key_value string, rows bigint"


def frequent_values(df: DataFrame, columns: Sequence[str], one_in: int) -> DataFrame:
    """Find values that occur at least N / `one_in` times in a string column's N non-null rows.

    Each task builds a Misra-Gries summary of `4 * one_in` counters per column, and these are merged
    by summing (Agarwal et al., "Mergeable Summaries", 2012). `estimated_rows` never overestimates,
    and underestimates by less than N / (4 * one_in). There are no false negatives, and values below
    75% of the frequency threshold are never reported.
    """
    max_counters = 4 * one_in

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield each column's counters, plus its non-null count in a row with null `key_value`."""
        counter_schema = pa.schema([("key_value", pa.string()), ("rows", pa.int64())])
        sketches = {name: counter_schema.empty_table() for name in columns}
        non_null_counts = dict.fromkeys(columns, 0)
        for batch in batches:
            for name in columns:
                values = batch[name].drop_null().cast(pa.string())
                non_null_counts[name] += len(values)
                batch_counts = pa.table(
                    pc.value_counts(values).flatten(), schema=counter_schema
                )
                combined = pa.concat_tables([sketches[name], batch_counts])
                merged = combined.group_by("key_value", use_threads=False).aggregate(
                    [("rows", "sum")]
                )
                counts = merged["rows_sum"].to_numpy()
                if len(counts) > max_counters:
                    counts = (
                        counts
                        - np.partition(counts, -max_counters - 1)[-max_counters - 1]
                    )
                decremented = pa.table(
                    [merged["key_value"], counts], schema=counter_schema
                )
                sketches[name] = decremented.filter(pa.array(counts > 0))
        for name in columns:
            summary = pa.concat_tables(
                [
                    sketches[name],
                    pa.table([[None], [non_null_counts[name]]], schema=counter_schema),
                ]
            )
            yield from summary.add_column(
                0, "key_name", pa.repeat(name, len(summary))
            ).to_batches()

    estimates = (
        df.select(*columns)
        .mapInArrow(summarise_partition, _SUMMARY_SCHEMA)
        .groupBy("key_name", "key_value")
        .agg(F.sum("rows").alias("estimated_rows"))
    )
    column_totals = estimates.groupBy("key_name").agg(
        F.sum(F.when(F.col("key_value").isNull(), F.col("estimated_rows"))).alias(
            "all_rows"
        )
    )
    is_frequent = F.expr(
        f"IF(key_value IS NULL, false, estimated_rows * {max_counters} >= all_rows * 3)"
    )
    # `column_totals` has one row per requested column, so it is safe to broadcast.
    return (
        estimates.join(F.broadcast(column_totals), "key_name")
        .filter(is_frequent)
        .drop("all_rows")
    )

"""Run vectorized functions in Spark tasks, slicing batches to keep memory usage bounded."""

from __future__ import annotations

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetledger.llm.arrays import sizes_to_offsets, list_sizes
from fleetledger.sources.files import unique_name

T = TypeVar("T")
ComputedColumns = Mapping[str, Sequence | np.ndarray | pa.Array]

SLICE_BYTES = 1 << 19
MAX_BROADCAST_BYTES = 256 << 20


def iter_slices(
    columns: Sequence[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield slices with at most `max_bytes` in the first column. An oversized row gets its own slice."""
    first_column = columns[0]
    if pa.types.is_list(first_column.type):
        sizes = 8 * list_sizes(first_column)
    else:
        sizes = pc.binary_length(first_column).fill_null(0).to_numpy()
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(first_column):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield [column[start:end] for column in columns]
        start = end


def with_computed_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[..., ComputedColumns],
    *input_cols: Column | str,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to slices of the input columns.

    Only `input_cols` are sent to Python. Existing columns are kept unless a new one has the same name.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(compute(*column_slices), arrow_schema)
            for column_slices in iter_slices(columns)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Mark the UDF as nondeterministic so the optimizer doesn't duplicate it in downstream filters.
    compute_udf = F.arrow_udf(compute_batch, spark_schema).asNondeterministic()
    struct_col = unique_name("computed")
    output_cols = {name: F.col(struct_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(struct_col, compute_udf(*input_cols))
        .withColumns(output_cols)
        .drop(struct_col)
    )


def map_slices(
    df: DataFrame, schema: str, compute: Callable[..., ComputedColumns]
) -> DataFrame:
    """Apply `compute` to each slice of `df`. Each call may return any number of rows."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for column_slices in iter_slices(batch.columns):
                yield pa.record_batch(compute(*column_slices), arrow_schema)
        release_memory()

    return df.mapInArrow(compute_partition, schema)


def release_memory() -> None:
    """Release this Python worker's unused memory to the operating system.

    Spark reuses workers, which would otherwise retain their peak memory usage in later stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def share(spark: SparkSession, model: T, description: str) -> Broadcast[T]:
    """Broadcast a model after checking its size. Each Python worker deserializes it only once."""
    serialized = cloudpickle.dumps(model)
    if len(serialized) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"{description} takes {len(serialized)} bytes; the limit is {MAX_BROADCAST_BYTES}"
        )
    return spark.sparkContext.broadcast(_SerializedModel(serialized))


class _SerializedModel:
    """A wrapper that unpickles as the model, since plain broadcasts can't serialize a model's code."""

    def __init__(self, serialized: bytes):
        self._packed = serialized

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._packed,)

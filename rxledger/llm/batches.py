"""Apply Python functions to Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, unless the session already sets a limit.

    The default batch is sixteen times as large, and both the JVM and the Python worker hold several
    copies of it outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, CHUNK_BYTES * 7 // 8)


def iter_chunks(
    values: pa.Array | pa.RecordBatch, max_bytes: int = CHUNK_BYTES
) -> Iterator:
    """Yield consecutive slices of `values`, each holding at most `max_bytes` or a single row."""
    if len(values) <= 1 or values.nbytes <= max_bytes:
        yield values
    else:
        yield from iter_chunks(values.slice(0, len(values) // 2), max_bytes)
        yield from iter_chunks(values.slice(len(values) // 2), max_bytes)


def make_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to each chunk of a column."""
    use_small_batches(SparkSession.active())

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_chunks(values)])

    return F.arrow_udf(apply, return_type)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Map each chunk of `df` to the output columns that `func` returns for it."""
    use_small_batches(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch):
                yield pa.record_batch(list(func(chunk)), schema=output_schema)

    return df.mapInArrow(process_batches, schema)


def map_rows(df: DataFrame, func: Callable[..., tuple], schema: str) -> DataFrame:
    """Map each row of `df` to the tuple that `func` returns for its values."""

    def process_chunk(chunk: pa.RecordBatch) -> Sequence:
        results = map(func, *(column.to_pylist() for column in chunk.columns))
        return [list(column) for column in zip(*results)]

    return map_chunks(df, process_chunk, schema)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def numpy_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each numeric list."""
    values = lists.values.to_numpy()
    offsets = lists.offsets.to_numpy().tolist()
    return [values[start:stop] for start, stop in zip(offsets, offsets[1:])]

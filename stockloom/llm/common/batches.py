"""Apply vectorized kernels to a DataFrame in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockloom.llm.kernels.arrays import find_run_boundaries, slice_by_size

TEXT_BYTES_PER_BATCH = 2 << 20
ROWS_PER_BATCH = 8192

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 6 << 20

# Maps an input batch to zero or more output batches, each a sequence of columns in schema order.
Kernel = Callable[[pa.RecordBatch], Iterable[Sequence]]
Batches = Iterator[pa.RecordBatch]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless a limit is already configured.

    Spark's default is 64 MB, and every task holds several copies off-heap. The setting is not
    restored, because plans are evaluated lazily, after the operator that built them has returned.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def map_text_batches(
    df: DataFrame, kernel: Kernel, schema: str, column: str = "text"
) -> DataFrame:
    """Apply a kernel to batches with a few megabytes in ``column``, or a single larger text."""

    def rebatch_by_size(batches: Batches) -> Batches:
        for batch in batches:
            yield from (
                batch[row_slice]
                for row_slice in slice_by_size(
                    _text_byte_sizes(batch[column]), TEXT_BYTES_PER_BATCH
                )
            )

    limit_arrow_batch_size(df.sparkSession)
    return _apply_kernel(df, rebatch_by_size, kernel, schema)


def map_cell_batches(
    df: DataFrame, kernel: Kernel, schema: str, order: Sequence[str] = ()
) -> DataFrame:
    """Apply a kernel to batches of complete cells, sorted by ``cell`` and then by ``order``.

    A cell is the group of rows with the same ``cell`` id; the caller must bound its size. Unlike a
    grouped map, this passes thousands of small groups to the kernel in one call.
    """
    partitioned = df.repartition("cell").sortWithinPartitions("cell", *order)
    return _apply_kernel(partitioned, _rebatch_by_cell, kernel, schema)


def _text_byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the size in bytes of each text, given as a string or a list of tokens."""
    if pa.types.is_list(texts.type):
        return (
            texts.value_lengths().fill_null(0).to_numpy()
            * texts.type.value_type.byte_width
        )
    return pc.binary_length(texts).fill_null(0).to_numpy()


def _rebatch_by_cell(batches: Batches) -> Batches:
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        cell_starts = find_run_boundaries(combined["cell"].to_numpy())[:-1]
        for cell_slice in slice_by_size(np.diff(cell_starts), ROWS_PER_BATCH):
            yield combined[cell_starts[cell_slice.start] : cell_starts[cell_slice.stop]]
        pending = [combined[start:] for start in cell_starts[-1:]]
    yield from pending


def _apply_kernel(
    df: DataFrame, rebatch: Callable[[Batches], Batches], kernel: Kernel, schema: str
) -> DataFrame:
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(batches: Batches) -> Batches:
        for batch in rebatch(batches):
            for columns in kernel(batch):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, output_schema)

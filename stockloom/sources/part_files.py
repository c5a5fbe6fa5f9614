"""Read and write many small CSV files on a mounted file system, directly from executor tasks.

Spark's built-in writer and reader rename, list and track every file on the driver, and Hadoop may
fork a process per file just to set permissions. A manifest makes this unnecessary: it records the
file locations, and no file is visible until it is committed. Here, only tasks do file I/O.
"""

import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_BYTES_PER_BATCH = 4 << 20


def write_part_files(records_df: DataFrame) -> None:
    """Write one part file per ``folder``, with each ``record`` as a line.

    A folder's rows must be contiguous within a single partition, and partitioning must be
    deterministic across task retries. Files are renamed into place only once complete, so retries
    are idempotent.
    """

    def concat_by_folder(
        folders: pa.Array, records: pa.Array
    ) -> Iterator[tuple[str, bytes]]:
        """Return ``(folder, newline-joined records)`` for each run of rows with the same folder."""
        runs = pc.run_end_encode(folders)
        grouped_records = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], records
        )
        contents = pc.binary_join(grouped_records, pa.scalar(b"\n", records.type))
        return zip(runs.values.to_pylist(), contents.to_pylist(), strict=True)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        file_name = f"part-{task_context.partitionId():05}.csv"
        chunks = (
            chunk for batch in batches for chunk in concat_by_folder(*batch.columns)
        )
        for folder, folder_chunks in groupby(chunks, itemgetter(0)):
            os.makedirs(folder, exist_ok=True)
            temp_path = Path(folder, f".attempt-{task_context.taskAttemptId()}")
            with temp_path.open("wb") as file:
                file.writelines(content + b"\n" for _, content in folder_chunks)
            temp_path.replace(temp_path.with_name(file_name))
        yield from ()

    write_df = records_df.selectExpr("folder", "binary(record)").mapInArrow(
        write_partition, "folder string"
    )
    write_df.write.format("noop").mode("append").save()


def read_part_files(parts_df: DataFrame) -> DataFrame:
    """Replace ``folder`` with the ``text`` of its CSV file. Fails unless there is exactly one."""
    passthrough_schema = parts_df.drop("folder").schema

    def read_file(folder: str) -> bytes:
        names = [name for name in os.listdir(folder) if name.endswith(".csv")]
        if len(names) != 1:
            raise FileNotFoundError(f"{folder} should hold one CSV file; found {names}")
        return Path(folder, names[0]).read_bytes()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, folder in enumerate(batch["folder"].to_pylist(), 1):
                contents.append(read_file(folder))
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or files_read == len(batch):
                    rows = batch[files_read - len(contents) : files_read].drop_columns(
                        "folder"
                    )
                    yield rows.append_column("text", pa.array(contents, pa.binary()))
                    contents, buffered_bytes = [], 0

    files_df = parts_df.mapInArrow(
        read_partition, StructType(list(passthrough_schema)).add("text", "binary")
    )
    return files_df.withColumn("text", files_df["text"].cast("string"))

"""Read input tables as streams and process their micro-batches with ``foreachBatch``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.functions.text import quoted
from stockloom.session import STATE_SETTINGS, changed_settings
from stockloom.sources.folders import Folder
from stockloom.sources.inputs import SCHEMAS, InputTables

DEFAULT_SIZES = ("xs", "s", "m", "l", "xl", "xxl")

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamConfig:
    """Trigger and rate limit settings for a stream.

    Without ``poll_seconds``, a job processes all available files and returns. With it, the job
    polls at that interval until stopped. ``files_per_batch`` limits the files per micro-batch.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None


DEFAULT_STREAM_CONFIG = StreamConfig()


def read_stream(
    inputs: InputTables,
    name: str,
    stream_config: StreamConfig,
    schema: str | None = None,
) -> DataFrame:
    """Read an input table as a Parquet file stream with an explicit schema."""
    reader = inputs.spark.readStream.schema(schema or SCHEMAS[name])
    if stream_config.files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", stream_config.files_per_batch)
    location = inputs.location(name)
    if location.is_file():
        # The file source requires a directory or a glob, so match a single file with a glob.
        location = Folder(inputs.spark, inputs.data_dir) / f"{{{location.name}}}"
    return reader.parquet(location.uri)


def read_stock_lines(
    inputs: InputTables, stream_config: StreamConfig, sizes: Sequence[str]
) -> DataFrame:
    """Read the stock history as a stream with the given size columns."""
    cell_schema = ", ".join(
        f"{quoted(name)} string" for name in ["style_no", "size_f", *sizes, "total"]
    )
    metadata_schema = "row_ord long, feed_id long, counted_at timestamp_ntz, received_at timestamp_ntz"
    return read_stream(
        inputs, "stock_history", stream_config, f"{metadata_schema}, {cell_schema}"
    )


def get_max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return the maximum timestamp in ``column``, or ``None`` if the DataFrame is empty."""
    return df.agg(F.max(column)).first()[0]


def run_stream(
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    folder: Folder,
    name: str,
    stream_config: StreamConfig,
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` with each micro-batch and a label that is stable across replays.

    Uses the RocksDB state store unless the session already configures a provider.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        query_id = session.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Spark disables adaptive query execution for stateful streams. The streaming plan is fixed
        # by now, so re-enable it for the handler's joins, which need it to handle skewed keys.
        with changed_settings(session, {"spark.sql.adaptive.enabled": "true"}):
            batch_handler(batch_df, f"{query_id}-{batch_id}")

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (folder / "checkpoints" / name).uri)
        .foreachBatch(process_batch)
    )
    if stream_config.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{stream_config.poll_seconds} seconds")
    spark = stream_df.sparkSession
    missing_settings = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    with changed_settings(spark, missing_settings):
        query = writer.start()
    query.awaitTermination()

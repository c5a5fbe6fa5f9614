"""Ingest delivered CSV files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.operators.deliveries import (
    STATUS_ACCEPTED,
    TAB_KEY,
    deduplicate_files,
    files_in_force,
    is_known_tab,
    filter_rejected,
    to_records,
    with_validation_status,
)
from stockloom.operators.key_sets import KeySet
from stockloom.plans.intake import FILE_KEY, get_quarantine_table
from stockloom.sources.folders import Folder
from stockloom.sources.inputs import InputTables
from stockloom.sources.scratch import cached, output_folder
from stockloom.sources.stored_table import StoredTable
from stockloom.streaming.runner import (
    DEFAULT_STREAM_CONFIG,
    StreamConfig,
    read_stream,
    run_stream,
)

_FILE_SCHEMA = "file_id long, feed_id long, tab_name string"
_SEEN_SCHEMA = f"{_FILE_SCHEMA}, received_at timestamp_ntz, status string"
_RECORD_SCHEMA = (
    f"{_FILE_SCHEMA}, header array<string>, row_ord long, cells array<string>"
)


class FileIntake:
    """Track processed files, quarantined files, and each tab's latest accepted file and records."""

    def __init__(self, folder: Folder) -> None:
        self.seen = StoredTable(
            folder / "seen_files", _SEEN_SCHEMA, FILE_KEY, clustered=True
        )
        self.in_force = StoredTable(
            folder / "files_in_force", _SEEN_SCHEMA, TAB_KEY, clustered=True
        )
        self.quarantine = get_quarantine_table(folder)
        self.records = StoredTable(folder / "current_records", _RECORD_SCHEMA, TAB_KEY)

    def take_in(self, deliveries: DataFrame, label: str) -> None:
        """Validate new files and load those that become the latest accepted file for their tab."""
        with cached(
            with_validation_status(self.seen.not_stored(deduplicate_files(deliveries)))
        ) as new_files:
            self.quarantine.append(
                self.quarantine.not_stored(filter_rejected(new_files)), label
            )
            stored_files = self.in_force.read(KeySet.of(new_files))
            latest_files = files_in_force(
                stored_files.unionByName(new_files.select(*stored_files.columns))
            )
            with cached(
                new_files.join(latest_files, "file_id", "left_semi")
            ) as files_to_load:
                self.records.replace(files_to_load, to_records(files_to_load), label)
                self.in_force.upsert(files_to_load, label)
            self.seen.append(new_files, label)

    def summary(self) -> DataFrame:
        """Return file and rejection counts, current file and its record count per feed and tab."""
        seen_files = self.seen.read().where(is_known_tab())
        file_counts = seen_files.groupBy(*TAB_KEY).agg(
            F.expr("count(*) AS file_count"),
            F.expr(f"count_if(status != '{STATUS_ACCEPTED}') AS rejected_files"),
        )
        record_counts = (
            self.records.read()
            .groupBy("file_id")
            .agg(F.expr("count(*) AS record_count"))
        )
        current_files = (
            files_in_force(seen_files)
            .join(record_counts, "file_id", "left")
            .fillna({"record_count": 0})
            .withColumnRenamed("file_id", "current_file_id")
        )
        return file_counts.join(current_files, list(TAB_KEY), "left")


def stream_file_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Validate CSV files as they arrive and load the latest valid file for each feed and tab."""
    folder = output_folder(spark, output_dir)
    intake = FileIntake(folder)
    deliveries = read_stream(InputTables(spark, data_dir), "tab_files", pace)
    run_stream(deliveries, intake.take_in, folder, "file_intake", pace)
    return intake.summary()

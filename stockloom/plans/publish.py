"""Publish the export and the missing report as CSV files for shops to consume."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators.reports import export_order, report_order, to_export
from stockloom.plans.export import computed_report, reconciled_rows
from stockloom.sources.documents import (
    DEFAULT_LOCATION,
    CsvDocumentStore,
    get_export_documents,
    get_missing_report_documents,
    publish_dump,
    read_dump,
)
from stockloom.sources.inputs import InputTables
from stockloom.sources.scratch import materialize, output_folder, staged


def publish_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each feed's export as CSV, sorted by ascending quantity, and read it back."""
    export_df = to_export(reconciled_rows(spark, data_dir))
    document_store = get_export_documents(output_folder(spark, output_dir))
    return _publish_and_read_back(
        document_store, export_df, InputTables(spark, data_dir)
    )


def publish_missing_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each feed's missing report as CSV, sorted by parent SKU, and read it back."""
    inputs = InputTables(spark, data_dir)
    document_store = get_missing_report_documents(output_folder(spark, output_dir))
    with computed_report(inputs) as report_df:
        return _publish_and_read_back(document_store, report_df, inputs)


def sink_export_overwrite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    location: str = DEFAULT_LOCATION,
) -> DataFrame:
    """Overwrite the CSV dump of all exports, for one stock location, and read it back."""
    export_df = to_export(reconciled_rows(spark, data_dir))
    folder = output_folder(spark, output_dir) / "export_dump"
    publish_dump(folder, materialize(export_df), export_order(), location)
    return read_dump(folder)


def sink_missing_overwrite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    location: str = DEFAULT_LOCATION,
) -> DataFrame:
    """Overwrite the CSV dump of all missing reports and read it back."""
    folder = output_folder(spark, output_dir) / "missing_dump"
    with computed_report(InputTables(spark, data_dir)) as report_df:
        publish_dump(folder, materialize(report_df), report_order(), location)
    return read_dump(folder)


def _publish_and_read_back(
    document_store: CsvDocumentStore, df: DataFrame, inputs: InputTables
) -> DataFrame:
    with staged(df) as staged_df:
        document_store.publish(staged_df, inputs.table("feeds"))
    return document_store.read().select("feed_id", "record_no", "record")

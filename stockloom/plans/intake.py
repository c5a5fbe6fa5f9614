"""Ingest the stock and catalog CSV files that feeds deliver."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.operators.catalog import to_variants
from stockloom.operators.chosen_columns import build_custom_export
from stockloom.operators.deliveries import (
    STATUS_ACCEPTED,
    CATALOG_TAB,
    STOCK_TAB,
    filter_accepted,
    deduplicate_files,
    named_cell,
    get_latest_files,
    records_to_catalog_lines,
    records_to_long_stock,
    filter_rejected,
    to_records,
    with_validation_status,
)
from stockloom.operators.key_sets import KeySet
from stockloom.operators.matching import reconcile
from stockloom.sources.folders import Folder
from stockloom.sources.inputs import (
    CATALOG_CELL_SCHEMA,
    SCHEMAS,
    InputTables,
    repartition_if_small,
)
from stockloom.sources.outputs import store_chosen_export, store_outputs
from stockloom.sources.scratch import cached, materialize, output_folder
from stockloom.sources.stored_table import StoredTable

FILE_KEY = ("file_id",)
WAREHOUSE_COLUMNS = ("SKU", "Title", "Bin", "Option2 Value", "Vendor", "quantity")

_RECORD_SCHEMA = "file_id long, feed_id long, record_no long"
_STATUS_SCHEMA = (
    "file_id long, feed_id long, tab_name string, received_at timestamp_ntz, status string, "
    "record_count long"
)
_STOCK_SCHEMA = (
    f"{_RECORD_SCHEMA}, size_label string, sku string, cell string, quantity double"
)
_CATALOG_SCHEMA = f"{_RECORD_SCHEMA}, {CATALOG_CELL_SCHEMA}"


def get_quarantine_table(folder: Folder) -> StoredTable:
    """Return the table of rejected files, with their full contents and validation status."""
    schema = f"{SCHEMAS['tab_files']}, status string"
    return StoredTable(folder / "quarantined_files", schema, FILE_KEY)


def get_rescued_table(folder: Folder) -> StoredTable:
    """Return the table of rejected files that have been repaired, keyed by original file ID."""
    return StoredTable(folder / "rescued_files", SCHEMAS["tab_files"], FILE_KEY)


def validate_tab_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every delivered file against its tab's schema and quarantine the invalid ones."""
    statuses = _update_file_statuses(
        InputTables(spark, data_dir), output_folder(spark, output_dir)
    )
    return statuses.select("file_id", "feed_id", "status", "record_count")


def load_stock_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new stock files, whose size columns may vary, to a long-format table and return it."""
    folder = output_folder(spark, output_dir)
    table = StoredTable(folder / "file_stock", _STOCK_SCHEMA, FILE_KEY)
    return _load_new_files(
        InputTables(spark, data_dir), folder, STOCK_TAB, records_to_long_stock, table
    )


def load_catalog_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new catalog files, whose columns may vary, to the catalog table and return it."""
    folder = output_folder(spark, output_dir)
    table = StoredTable(folder / "file_catalog", _CATALOG_SCHEMA, FILE_KEY)
    return _load_new_files(
        InputTables(spark, data_dir),
        folder,
        CATALOG_TAB,
        records_to_catalog_lines,
        table,
    )


def export_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    columns: Sequence[str] = (),
    use_rescued: bool = False,
) -> DataFrame:
    """Run the main job on each feed's latest valid stock and catalog files and return the export.

    Feeds missing either file are excluded from both outputs. With ``use_rescued``, repaired files
    in ``output_dir`` count as valid. If ``columns`` is given, an export with only those columns is
    written to ``chosen_export`` instead of the two default outputs; any catalog header is allowed.
    """
    inputs = InputTables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    rescued = (
        get_rescued_table(folder).read()
        if use_rescued
        else get_rescued_table(folder).no_rows()
    )
    valid_files = filter_accepted(_update_file_statuses(inputs, folder)).unionByName(
        rescued, allowMissingColumns=True
    )
    tab_count_expr = "count(*) OVER (PARTITION BY feed_id) AS tabs"
    paired_ids = KeySet.of(
        get_latest_files(valid_files)
        .selectExpr("file_id", tab_count_expr)
        .where("tabs = 2"),
        "file_id",
    )
    originals = paired_ids.pick(inputs.table("tab_files")).join(
        rescued, "file_id", "left_anti"
    )
    files = deduplicate_files(originals).unionByName(paired_ids.pick(rescued))
    records = materialize(to_records(files))
    stock, catalog = (
        records.where(F.col("tab_name") == tab) for tab in (STOCK_TAB, CATALOG_TAB)
    )
    variants = to_variants(records_to_catalog_lines(catalog).drop("file_id"))
    reconciled = reconcile(records_to_long_stock(stock), variants)
    if not columns:
        return store_outputs(reconciled, folder).export
    return store_chosen_export(
        build_custom_export(reconciled, catalog, columns, named_cell), folder
    )


def export_chosen_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    columns: Sequence[str] = WAREHOUSE_COLUMNS,
) -> DataFrame:
    """Export the given columns from the delivered files, defaulting to ``WAREHOUSE_COLUMNS``.

    Any catalog column can be passed through, and is null for feeds whose file lacks it. An empty
    ``columns`` produces the default export.
    """
    return export_from_files(spark, data_dir, output_dir, columns=columns)


def _update_file_statuses(inputs: InputTables, folder: Folder) -> DataFrame:
    """Validate only new files, quarantine rejected ones and return every delivered file's status."""
    deliveries = inputs.table("tab_files")
    quarantine = get_quarantine_table(folder)
    status_table = StoredTable(folder / "file_status", _STATUS_SCHEMA, FILE_KEY)

    def validate_and_store(files: DataFrame) -> DataFrame:
        # Validating the few duplicates is cheaper than shuffling all CSV text to deduplicate first.
        validated = with_validation_status(repartition_if_small(files, "file_id"))
        text_if_rejected = F.when(F.col("status") != STATUS_ACCEPTED, F.col("csv_text"))
        with cached(
            deduplicate_files(validated.withColumn("csv_text", text_if_rejected))
        ) as statuses:
            quarantine.append(quarantine.not_stored(filter_rejected(statuses)))
            return status_table.append(statuses)

    if not status_table.exists():
        return validate_and_store(deliveries)
    validate_and_store(
        KeySet.of(
            status_table.not_stored(deliveries.select("file_id")), "file_id"
        ).pick(deliveries)
    )
    return status_table.read().join(deliveries, "file_id", "left_semi")


def _load_new_files(
    inputs: InputTables,
    folder: Folder,
    tab: str,
    transform: Callable[[DataFrame], DataFrame],
    table: StoredTable,
) -> DataFrame:
    new_ids = KeySet.of(
        table.not_stored(filter_accepted(_update_file_statuses(inputs, folder), tab)),
        "file_id",
    )
    rows = transform(
        to_records(deduplicate_files(new_ids.pick(inputs.table("tab_files"))))
    )
    table.append(rows.withColumnRenamed("row_ord", "record_no"))
    return table.read()

"""Read the input tables, each a ``<name>.parquet`` file or folder in the data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockloom.functions.text import as_column
from stockloom.layout import (
    CATALOG_COLUMNS,
    LINE_METADATA_COLUMNS,
    LINE_KEY,
    LayoutError,
    validate_catalog_columns,
    size_columns,
)
from stockloom.sources.folders import Folder

CATALOG_CELL_SCHEMA = ", ".join(f"{name} string" for name in CATALOG_COLUMNS)

# Tables with a fixed schema. Stock sheet and catalog schemas are inferred and then validated.
SCHEMAS = {
    "feeds": "feed_id long, shop_name string, wholesaler_id long, location_name string",
    "tab_files": (
        "file_id long, feed_id long, tab_name string, received_at timestamp_ntz, csv_text string"
    ),
    "shop_levels": (
        "level_id long, feed_id long, sku string, available int, updated_at timestamp_ntz"
    ),
    "catalog_edits": (
        "edit_id long, feed_id long, row_ord long, is_delete boolean, edited_at timestamp_ntz, "
        f"received_at timestamp_ntz, {CATALOG_CELL_SCHEMA}"
    ),
    "refresh_requests": (
        "request_id long, feed_id long, flag string, set_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "run_log": (
        "row_ord long, feed_id long, job_key long, start_time string, end_time string, "
        "message string"
    ),
    "match_reviews": (
        "review_id long, feed_id long, stock_sku string, catalog_sku string, "
        "proposed_at timestamp_ntz, same_item boolean"
    ),
}


@dataclass(frozen=True)
class InputTables:
    """Readers for the tables in ``data_dir``. File listings are not cached between calls."""

    spark: SparkSession
    data_dir: str

    def location(self, name: str) -> Folder:
        """Return the path of the named table."""
        return Folder(self.spark, self.data_dir) / f"{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table using its schema from :data:`SCHEMAS`."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name).uri)

    def optional_table(self, name: str) -> DataFrame:
        """Like :meth:`table`, but return an empty DataFrame if the table does not exist."""
        if self.location(name).exists():
            return self.table(name)
        return self.spark.createDataFrame([], SCHEMAS[name]).limit(0)

    def stock_sheet(self) -> DataFrame:
        """Read the current stock sheet of every feed."""
        return validate_stock_sheet(
            self.spark.read.parquet(self.location("stock_sheet").uri)
        )

    def stock_history(self) -> DataFrame:
        """Read historical stock sheet lines, including duplicate deliveries."""
        return validate_stock_sheet(
            self.spark.read.parquet(self.location("stock_history").uri)
        )

    def shop_catalog(self) -> DataFrame:
        """Read the catalog of every feed, preserving raw cell values and nulls."""
        return validate_catalog(
            self.spark.read.parquet(self.location("shop_catalog").uri)
        )


def repartition_if_small(df: DataFrame, key: str = "row_ord") -> DataFrame:
    """Repartition a scan that has too few splits to use all cores, before expensive parsing.

    Large tables are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def validate_stock_sheet(sheet: DataFrame) -> DataFrame:
    """Validate stock sheet columns and cast cells to string. Raises ``LayoutError`` if invalid."""
    size_columns(sheet.columns)
    return _cast_cells_to_string(sheet)


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """Validate catalog columns and cast cells to string. Raises ``LayoutError`` if invalid."""
    validate_catalog_columns(catalog.columns)
    return _cast_cells_to_string(catalog)


def _cast_cells_to_string(sheet: DataFrame) -> DataFrame:
    if not set(LINE_KEY) <= set(sheet.columns):
        raise LayoutError(
            f"a sheet needs the columns {list(LINE_KEY)}; found {sheet.columns}"
        )
    casts = {
        name: as_column(name).cast("string")
        for name, dtype in sheet.dtypes
        if name not in LINE_METADATA_COLUMNS and dtype != "string"
    }
    # Filter up front: joins would infer this filter on only some plan branches, preventing reuse.
    lines = sheet.where("feed_id IS NOT NULL")
    return lines.withColumns(casts) if casts else lines

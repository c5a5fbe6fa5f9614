"""Read bulk CSV dumps: folders of files that contain the sheets of many feeds.

All files in a folder share one header: ``feed_id``, followed by the sheet's own columns. Rows are
ordered by file name, then by position within the file. A record with more cells than the header, or
without a feed ID, fails the job: its quantities would otherwise be assigned to the wrong sizes or
dropped.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.functions.csv_text import count_cells, strip_byte_order_mark
from stockloom.functions.text import quoted
from stockloom.layout import CATALOG_HEADERS, STOCK_HEADERS, LayoutError
from stockloom.sources.inputs import validate_catalog, validate_stock_sheet
from stockloom.sources.scratch import materialize

# RFC 4180 options for Spark's CSV reader and writer, with whitespace trimming disabled. lineSep is
# explicit because auto-detecting CRLF line endings would also rewrite them inside quoted cells.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_stock_dump(
    spark: SparkSession, folder: str, multiline: bool = True
) -> DataFrame:
    """Read stock sheets from a folder of CSV files, taking the size columns from the header.

    ``multiline`` allows line breaks in cells, but stops Spark from splitting a file across tasks.
    """
    header, records = _read_records(spark, folder, multiline)
    if header[1:3] + header[-1:] != list(STOCK_HEADERS.values()):
        raise LayoutError(f"{header} in {folder} is not the header of a stock sheet")
    column_mapping = {label: label for label in header[1:]} | _invert_header_map(
        STOCK_HEADERS
    )
    return validate_stock_sheet(_select_named_columns(records, header, column_mapping))


def read_catalog_dump(
    spark: SparkSession, folder: str, multiline: bool = True
) -> DataFrame:
    """Read catalogs from a folder of CSV files, dropping columns outside the catalog schema."""
    header, records = _read_records(spark, folder, multiline)
    return validate_catalog(
        _select_named_columns(records, header, _invert_header_map(CATALOG_HEADERS))
    )


def _invert_header_map(headers: Mapping[str, str]) -> dict[str, str]:
    return {label: name for name, label in headers.items()}


def _read_records(
    spark: SparkSession, folder: str, multiline: bool
) -> tuple[list[str], DataFrame]:
    """Return the shared header and the data records, with their ``cells`` and ``row_ord``."""
    reader = spark.read.options(**CSV_OPTIONS, multiLine=multiline)
    header = [label.removesuffix("\r") for label in reader.csv(folder).columns]
    if header[:1] != ["feed_id"]:
        raise LayoutError(
            f"the header in {folder} must start with feed_id; found {header}"
        )

    # The corrupt record column holds the raw text of records whose cell count differs from the
    # header's.
    columns = [f"cell_{index}" for index in range(len(header))]
    schema = ", ".join(f"{name} string" for name in [*columns, "misfit"])
    raw_df = reader.csv(
        folder, schema, header=False, columnNameOfCorruptRecord="misfit"
    )
    last_cell = F.regexp_replace(columns[-1], r"\r\z", "")
    cells = F.array(strip_byte_order_mark(columns[0]), *columns[1:-1], last_cell).alias(
        "cells"
    )
    has_extra_cells = F.coalesce(
        count_cells("misfit") > len(header), F.lit(False)
    ).alias("is_long")
    sort_key = F.struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("record"),
    )
    # Materialize so that the files are parsed once and all downstream reads see the same order.
    records = materialize(
        raw_df.select(sort_key.alias("row_ord"), cells, has_extra_cells)
    )
    _validate_headers(records, header)
    data_records = records.where(
        r"cells[0] != 'feed_id' AND array_join(cells, '') NOT IN ('', '\r')"
    )
    if invalid_row := data_records.where(
        "is_long OR try_cast(cells[0] AS long) IS NULL"
    ).first():
        reason = "more cells than the header" if invalid_row.is_long else "no feed_id"
        raise LayoutError(
            f"a record of {invalid_row.row_ord.file_name} has {reason}: {invalid_row.cells}"
        )
    return header, data_records


def _validate_headers(records: DataFrame, header: Sequence[str]) -> None:
    is_header = F.col("cells").eqNullSafe(F.lit(header)) & ~F.col("is_long")
    first_is_header = F.min_by(is_header, "row_ord.record")
    records_by_file = records.where("row_ord.file_block_start = 0").groupBy(
        "row_ord.file_name"
    )
    invalid_file = (
        records_by_file.agg(first_is_header.alias("good")).where("NOT good").first()
    )
    if invalid_file:
        raise LayoutError(
            f"{invalid_file.file_name} does not start with the header {list(header)}"
        )


def _select_named_columns(
    records: DataFrame, header: Sequence[str], column_mapping: Mapping[str, str]
) -> DataFrame:
    cell_exprs = (
        f"cells[{index}] AS {quoted(column_mapping[label])}"
        for index, label in enumerate(header)
        if label in column_mapping
    )
    return records.selectExpr("row_ord", "bigint(cells[0]) AS feed_id", *cell_exprs)

"""Validate and parse delivered CSV files, each stored in full in the ``csv_text`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.functions.csv_text import (
    count_cells,
    is_well_formed,
    split_cells,
    split_records,
    strip_byte_order_mark,
)
from stockloom.functions.quantities import parse_quantity
from stockloom.functions.skus import append_size, strip_annotation
from stockloom.functions.text import prevent_filter_pushdown, sql_string_literal
from stockloom.layout import (
    CATALOG_HEADERS,
    ONE_SIZE_HEADER,
    REQUIRED_CATALOG_COLUMNS,
    STYLE_HEADER,
    TOTAL_HEADER,
)
from stockloom.operators.groups import last_per_group

STOCK_TAB = "stock"
CATALOG_TAB = "catalog"
STATUS_ACCEPTED = "ok"

TAB_KEY = ("feed_id", "tab_name")
RECORD_KEY = ("file_id", "feed_id", "row_ord")

# Records from files above this size are repartitioned before being split into cells.
LARGE_FILE_BYTES = 2**20


def deduplicate_files(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by ``file_id``."""
    return deliveries.dropDuplicates(["file_id"])


def with_validation_status(files: DataFrame) -> DataFrame:
    """Add a validation ``status`` and, for accepted files, a ``record_count`` excluding the header.

    The status is the first match among ``unknown_tab``, ``empty``, ``bad_csv`` (malformed
    quoting), ``bad_header``, ``long_record`` (more cells than the header) and ``ok``.
    """
    max_cell_count = F.array_max(
        F.transform("records", lambda record: count_cells(record))
    )
    status = (
        F.when(~F.coalesce(is_known_tab(), F.lit(False)), "unknown_tab")
        .when(F.size("records") == 0, "empty")
        .when(~F.forall("records", lambda record: is_well_formed(record)), "bad_csv")
        .when(~_has_valid_header(), "bad_header")
        .when(max_cell_count > F.size("header"), "long_record")
        .otherwise(STATUS_ACCEPTED)
    )
    validated = _with_header(files).withColumn(
        "status", prevent_filter_pushdown(status)
    )
    count_expr = f"if(status = '{STATUS_ACCEPTED}', bigint(size(records)) - 1, NULL) AS record_count"
    return validated.selectExpr(*files.columns, "status", count_expr)


def is_known_tab() -> Column:
    """Return whether a file was delivered as a stock sheet or a catalog."""
    return F.col("tab_name").isin(STOCK_TAB, CATALOG_TAB)


def filter_accepted(files: DataFrame, tab: str | None = None) -> DataFrame:
    """Return the files that passed validation, optionally restricted to one tab."""
    accepted = files.where(f"status = '{STATUS_ACCEPTED}'")
    return accepted if tab is None else accepted.where(F.col("tab_name") == tab)


def filter_rejected(files: DataFrame) -> DataFrame:
    """Return the files that failed validation."""
    return files.where(f"status != '{STATUS_ACCEPTED}'")


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the ``file_id`` of the latest file for each feed and tab."""
    file_metadata = files.select(*TAB_KEY, "received_at", "file_id")
    return last_per_group(file_metadata, TAB_KEY, ["received_at", "file_id"]).drop(
        "received_at"
    )


def files_in_force(files: DataFrame) -> DataFrame:
    """Return the ``file_id`` of the latest accepted file for each feed and tab."""
    return get_latest_files(filter_accepted(files))


def to_records(files: DataFrame) -> DataFrame:
    """Explode accepted files into records with ``header``, ``cells`` and a 1-based ``row_ord``."""
    is_large = F.octet_length("csv_text") > LARGE_FILE_BYTES
    large_file_records = _explode_records(files.where(is_large)).repartition(
        "file_id", "row_ord"
    )
    records = _explode_records(files.where(~is_large)).unionByName(large_file_records)
    return records.withColumn(
        "cells", prevent_filter_pushdown(split_cells("record"))
    ).drop("record")


def records_to_long_stock(records: DataFrame) -> DataFrame:
    """Unpivot stock file records to long format, using the sizes in each file's own header."""
    # If the one-size cell is populated, read only that cell. Otherwise read all before the total.
    width_expr = "if(get(cells, 1) != '', 1, size(header) - 2)"
    pairs_expr = (
        f"arrays_zip(slice(header, 2, {width_expr}), slice(cells, 2, {width_expr}))"
    )
    is_one_size = F.col("size_label") == ONE_SIZE_HEADER
    sku = F.when(is_one_size, F.col("style")).otherwise(
        append_size("bare_style", "size_label")
    )
    return (
        records.selectExpr("*", "cells[0] AS style")
        .where("style != ''")
        .withColumn("bare_style", strip_annotation("style"))
        .selectExpr(
            *RECORD_KEY,
            "style",
            "bare_style",
            f"inline({pairs_expr}) AS (size_label, cell)",
        )
        .withColumns({"sku": sku, "one_size": is_one_size})
        .withColumn("cell", F.expr("if(cell != '', cell, '0')"))
        .withColumn("quantity", parse_quantity("cell"))
        .drop("style", "bare_style")
    )


def records_to_catalog_lines(records: DataFrame) -> DataFrame:
    """Convert catalog file records to catalog lines, resolving columns by header name."""
    catalog_columns = (
        named_cell(header).alias(name) for name, header in CATALOG_HEADERS.items()
    )
    return records.select(*RECORD_KEY, *catalog_columns)


def named_cell(name: str) -> Column:
    """Look up a cell by header name: an empty string if blank, null if the column is missing."""
    position_expr = f"int(array_position(header, {sql_string_literal(name)}))"
    return F.expr(
        f"if({position_expr} > 0, coalesce(get(cells, {position_expr} - 1), ''), NULL)"
    )


def _with_header(files: DataFrame) -> DataFrame:
    records = files.withColumn(
        "records", split_records(strip_byte_order_mark("csv_text"))
    )
    return records.withColumn("header", split_cells(F.get("records", 0)))


def _explode_records(files: DataFrame) -> DataFrame:
    records = _with_header(files).selectExpr(
        "file_id", *TAB_KEY, "header", "posexplode_outer(records) AS (row_ord, record)"
    )
    return records.where("row_ord > 0").withColumn("row_ord", F.expr("bigint(row_ord)"))


def _has_valid_header() -> Column:
    required_headers = ", ".join(
        f"'{CATALOG_HEADERS[name]}'" for name in REQUIRED_CATALOG_COLUMNS
    )
    return F.expr(f"""
        NOT array_contains(header, '') AND size(array_distinct(header)) = size(header)
        AND if(
            tab_name = '{STOCK_TAB}',
            slice(header, 1, 2) = array('{STYLE_HEADER}', '{ONE_SIZE_HEADER}')
                AND element_at(header, -1) = '{TOTAL_HEADER}',
            size(array_except(array({required_headers}), header)) = 0
        )
        """)

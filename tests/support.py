"""Helpers for building small input tables and comparing results with expected rows or SQL."""

import importlib.util
import math
import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockloom.layout import CATALOG_COLUMNS

SIZES = ("xs", "s", "m", "l", "xl", "xxl")

# Plan small tables like large ones: no automatic broadcast joins or partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SHEET_CELLS = ["style_no", "size_f", *SIZES, "total"]
_EDIT_COLUMNS = [
    "edit_id",
    "feed_id",
    "row_ord",
    "is_delete",
    "edited_at",
    "received_at",
]
COLUMNS = {
    "feeds": ["feed_id", "shop_name", "wholesaler_id", "location_name"],
    "stock_sheet": ["row_ord", "feed_id", *_SHEET_CELLS],
    "shop_catalog": ["row_ord", "feed_id", *CATALOG_COLUMNS],
    "stock_history": ["row_ord", "feed_id", "counted_at", "received_at", *_SHEET_CELLS],
    "tab_files": ["file_id", "feed_id", "tab_name", "received_at", "csv_text"],
    "shop_levels": ["level_id", "feed_id", "sku", "available", "updated_at"],
    "catalog_edits": [*_EDIT_COLUMNS, *CATALOG_COLUMNS],
    "refresh_requests": ["request_id", "feed_id", "flag", "set_at", "received_at"],
    "run_log": ["row_ord", "feed_id", "job_key", "start_time", "end_time", "message"],
    "match_reviews": "review_id feed_id stock_sku catalog_sku proposed_at same_item".split(),
}

_SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def at(days=0, **offset):
    """Return the timestamp at the given offset from 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(days=days, **offset)


def _column_type(name):
    if name.endswith(("_id", "_ord", "_key")):
        return pa.int64()
    if name.endswith("_at"):
        return pa.timestamp("us")
    type_overrides = {
        "available": pa.int32(),
        "is_delete": pa.bool_(),
        "same_item": pa.bool_(),
    }
    return type_overrides.get(name, pa.string())


class DataFolder:
    """A directory of initially empty input tables. ``add`` writes one new file per given table."""

    def __init__(self, folder):
        self.path = str(folder)
        self._files = 0
        self._rows = 0
        self._start = time.time()
        self.add(**{name: [] for name in COLUMNS})

    def add(self, **tables):
        """Append dict rows. By default the first column auto-increments and ``feed_id`` is 1."""
        for name, rows in tables.items():
            schema = pa.schema(
                [(column, _column_type(column)) for column in COLUMNS[name]]
            )
            rows_with_defaults = [
                {"feed_id": 1, COLUMNS[name][0]: row_id} | row
                for row_id, row in enumerate(rows, self._rows + 1)
            ]
            self._rows += len(rows)
            self._files += 1
            file_path = Path(
                self.path, f"{name}.parquet", f"part-{self._files:04}.parquet"
            )
            file_path.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(pa.Table.from_pylist(rows_with_defaults, schema), file_path)
            # The streaming file source processes files in modification time order.
            os.utime(file_path, (self._start + self._files,) * 2)
        return self


def line(style_no, **cells):
    """Build a stock line, converting its sheet cell values to strings."""
    string_cells = {
        name: str(cell) for name, cell in cells.items() if name in _SHEET_CELLS
    }
    return {"style_no": style_no} | cells | string_cells


def variant(sku, handle="product", **cells):
    """Build a catalog line whose option value defaults to its SKU to avoid duplicate variants."""
    return {"sku": sku, "handle": handle, "option1_value": sku} | cells


def _sort_key(row):
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def run_sql(query, data_dir):
    """Run a DuckDB query against the tables in a data directory."""
    connection = duckdb.connect()
    for name in COLUMNS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection.execute(query)


def fetch_sorted_sql_rows(query, data_dir):
    """Return a query's rows in the same order as ``collect_sorted_rows``."""
    return sorted(run_sql(query, data_dir).fetchall(), key=_sort_key)


def get_reference_sql(job):
    """Return a job's reference SQL query, or None if its result has no SQL equivalent."""
    if importlib.util.find_spec(f"{job.__module__}_sql") is None:
        return None
    module = importlib.import_module(f"{job.__module__}_sql")
    return getattr(module, f"{job.__name__.upper()}_SQL", None)


def assert_matches_sql(df, query, data_dir):
    """Assert that column names, types and rows match the query, within floating-point tolerance."""
    result = run_sql(query, data_dir)
    expected_schema = [(name, str(dtype)) for name, dtype, *_ in result.description]
    assert [
        (name, _SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ] == expected_schema
    actual = collect_sorted_rows(df)
    expected = sorted(result.fetchall(), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _close(ours, theirs):
    both_floats = isinstance(ours, float) and isinstance(theirs, float)
    return math.isclose(ours, theirs, abs_tol=1e-9) if both_floats else ours == theirs

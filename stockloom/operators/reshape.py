"""Unpivot the wide style-by-size stock sheet to long format, one row per line and size.

Long-format stock has the columns that identify the line, followed by ``size_label``, ``sku``,
``cell``, ``one_size`` and ``quantity``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.functions.quantities import cell_quantity, kept_quantity, parse_quantity
from stockloom.functions.skus import append_size, strip_annotation, normalize_style_code
from stockloom.functions.text import (
    prevent_filter_pushdown,
    is_blank,
    quoted,
    sql_string_literal,
)
from stockloom.layout import (
    ONE_SIZE_HEADER,
    get_line_metadata_columns,
    get_quantity_columns,
    size_columns,
    size_label,
)


def to_long_stock(sheet: DataFrame) -> DataFrame:
    """Unpivot a stock sheet.

    Every line with a style yields a one-size row, even if the cell is blank: that row matches the
    product in the catalog when none of its sizes do. Only lines with a blank one-size cell also
    yield a row per size.
    """
    lines = sheet.where("style_no != ''")
    sized = unpivot_sizes(
        select_size_columns(fill_blank_cells(filter_sized_styles(lines)))
    )
    return union_stock_rows(sized, unpivot_one_size(fill_blank_cells(lines)))


def fill_blank_cells(sheet: DataFrame) -> DataFrame:
    """Fill blank quantity cells with 0 so that sold-out sizes are included in the export."""
    quantity_columns = set(map(quoted, get_quantity_columns(sheet.columns)))
    return sheet.selectExpr(
        *(
            (
                f"if({name} != '', {name}, '0') AS {name}"
                if name in quantity_columns
                else name
            )
            for name in map(quoted, sheet.columns)
        )
    )


def filter_sized_styles(sheet: DataFrame) -> DataFrame:
    """Return the sized lines, whose one-size cell is blank. An explicit 0 is not blank."""
    return sheet.where("size_f IS NULL OR size_f = ''")


def select_size_columns(sheet: DataFrame) -> DataFrame:
    """Select the line metadata, the style (renamed to ``wholesaler_sku``) and the size columns."""
    sizes = map(quoted, size_columns(sheet.columns))
    return sheet.selectExpr(
        *get_line_metadata_columns(sheet.columns), "style_no AS wholesaler_sku", *sizes
    )


def unpivot_sizes(wide_df: DataFrame) -> DataFrame:
    """Unpivot :func:`select_size_columns` output to one row per line and size, with its SKU."""
    metadata_columns = get_line_metadata_columns(wide_df.columns)
    sizes = [
        name
        for name in wide_df.columns
        if name not in (*metadata_columns, "wholesaler_sku")
    ]
    # Strip the annotation before unpivoting so it runs once per line, not once per size.
    stripped = wide_df.withColumn("wholesaler_sku", strip_annotation("wholesaler_sku"))
    cells = stripped.selectExpr(
        *metadata_columns,
        "wholesaler_sku",
        _build_unpivot_expr(sizes),
        "false AS one_size",
    )
    sku = append_size("wholesaler_sku", "size_label")
    return cells.withColumn("sku", sku).drop("wholesaler_sku")


def unpivot_one_size(sheet: DataFrame) -> DataFrame:
    """Return one row per line for its one-size cell, using the raw style as the SKU."""
    return sheet.selectExpr(
        *get_line_metadata_columns(sheet.columns),
        f"{sql_string_literal(ONE_SIZE_HEADER)} AS size_label",
        "size_f AS cell",
        "true AS one_size",
        "style_no AS sku",
    )


def union_stock_rows(sized: DataFrame, one_size: DataFrame) -> DataFrame:
    """Union sized and one-size rows and parse each cell into ``quantity``."""
    return sized.unionByName(one_size).withColumn("quantity", parse_quantity("cell"))


def unpivot_non_blank_cells(sheet: DataFrame) -> DataFrame:
    """Unpivot all non-blank quantity cells, including those that :func:`to_long_stock` skips.

    ``skipped`` holds the reason: ``no_style``, or ``hidden`` for a size on a line with a populated
    one-size cell. It is null for all other cells.
    """
    cells = sheet.selectExpr(
        *get_line_metadata_columns(sheet.columns),
        "style_no",
        "size_f",
        _build_unpivot_expr(get_quantity_columns(sheet.columns)),
    )
    is_hidden = (F.col("size_label") != ONE_SIZE_HEADER) & ~is_blank("size_f")
    skip_reason = F.when(is_blank("style_no"), "no_style").when(is_hidden, "hidden")
    return (
        cells.where("cell != ''")
        .withColumn("quantity", prevent_filter_pushdown(parse_quantity("cell")))
        .withColumn("skipped", skip_reason)
        .drop("size_f")
    )


def with_line_totals(sheet: DataFrame) -> DataFrame:
    """Add per-line totals over all quantity cells, whether or not the one-size cell is populated.

    ``cell_sum`` sums all numeric values, ``units`` sums the positive ones, and ``unreadable_cells``
    counts the cells that are neither blank nor numeric.
    """
    quantity_columns = get_quantity_columns(sheet.columns)
    quantities = prevent_filter_pushdown(F.array(*map(cell_quantity, quantity_columns)))

    def build_sum_expr(template: str) -> str:
        return " + ".join(
            template.format(f"counts[{index}]")
            for index in range(len(quantity_columns))
        )

    totals = sheet.withColumn("counts", quantities).selectExpr(
        "*",
        build_sum_expr("coalesce({}, 0)") + " AS cell_sum",
        build_sum_expr("greatest({}, 0)") + " AS units",
        build_sum_expr("int({} IS NULL)") + " AS unreadable_cells",
    )
    return totals.drop("counts")


def with_style(sheet: DataFrame) -> DataFrame:
    """Add the normalized ``style`` key and drop lines without a style."""
    return sheet.withColumn(
        "style", prevent_filter_pushdown(normalize_style_code("style_no"))
    ).where("style != ''")


def to_clean_sheet(sheet: DataFrame) -> DataFrame:
    """Aggregate to one numeric row per feed and style, with the quantities the main job keeps."""
    is_sized = is_blank("size_f")
    sizes = size_columns(sheet.columns)
    grouped = with_style(sheet).groupBy("feed_id", "style")
    aggregated = grouped.agg(
        F.count("*").alias("line_count"),
        F.bool_or(is_sized).alias("sized"),
        kept_quantity(cell_quantity("size_f")).alias("size_f"),
        *(
            kept_quantity(cell_quantity(size), among=is_sized).alias(size)
            for size in sizes
        ),
    )
    total_expr = " + ".join(
        f"coalesce({quoted(name)}, 0)" for name in ["size_f", *sizes]
    )
    return aggregated.selectExpr("*", f"{total_expr} AS total")


def _build_unpivot_expr(columns: Sequence[str]) -> str:
    """Build SQL that unpivots ``columns``, which may be empty, into ``size_label`` and ``cell``."""
    if not columns:
        return (
            "inline(CAST(array() AS array<struct<size_label: string, cell: string>>))"
        )
    stack_args = ", ".join(
        f"{sql_string_literal(size_label(name))}, {quoted(name)}" for name in columns
    )
    return f"stack({len(columns)}, {stack_args}) AS (size_label, cell)"

"""Analyze the distribution of stock across sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.functions.quantities import sum_units
from stockloom.functions.text import quoted
from stockloom.layout import size_columns, size_label
from stockloom.operators.joins import with_wholesaler
from stockloom.operators.matching import is_matched
from stockloom.operators.reshape import to_clean_sheet
from stockloom.plans.export import reconciled_rows
from stockloom.sources.inputs import InputTables


def clean_stock_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned stock sheet, with one row of numeric quantities per feed and style."""
    return to_clean_sheet(InputTables(spark, data_dir).stock_sheet())


def size_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock by wholesaler and size, including units not listed in the shop catalogs."""
    sized_df = reconciled_rows(spark, data_dir).where("NOT one_size")
    feed_totals_df = sized_df.groupBy("feed_id", "size_label").agg(
        F.expr("count(*) AS sku_count"),
        F.expr("count_if(quantity > 0) AS in_stock_skus"),
        F.expr("count_if(quantity IS NULL) AS unreadable_skus"),
        sum_units("quantity").alias("units"),
        sum_units(F.when(~is_matched(), F.col("quantity"))).alias("unlisted_units"),
    )
    unit_share_expr = (
        "try_divide(units, sum(units) OVER (PARTITION BY wholesaler_id)) AS unit_share"
    )
    return (
        with_wholesaler(feed_totals_df, InputTables(spark, data_dir).table("feeds"))
        .groupBy("wholesaler_id", "size_label")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in feed_totals_df.columns[2:]))
        .selectExpr("*", unit_share_expr)
    )


def broken_size_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return styles that are sold out in a middle size while smaller and larger sizes are in stock.

    Sizes follow the sheet's column order. An unparseable quantity does not count as a gap.
    """
    sheet_df = InputTables(spark, data_dir).stock_sheet()
    size_cols = size_columns(sheet_df.columns)
    size_runs_df = to_clean_sheet(sheet_df).select(
        "feed_id",
        "style",
        F.array(*map(quoted, size_cols)).cast("array<double>").alias("counts"),
        F.lit([size_label(name) for name in size_cols])
        .cast("array<string>")
        .alias("labels"),
    )
    in_stock_indexes_expr = "array_compact(transform(counts, (count, i) -> if(count > 0, i, NULL))) AS stocked"
    is_gap_expr = "counts[i] <= 0 AND i > array_min(stocked) AND i < array_max(stocked)"
    return (
        size_runs_df.selectExpr("*", in_stock_indexes_expr)
        .selectExpr(
            "feed_id",
            "style",
            "labels[array_min(stocked)] AS smallest_size",
            "labels[array_max(stocked)] AS largest_size",
            f"filter(labels, (label, i) -> {is_gap_expr}) AS gaps",
            "aggregate(counts, 0D, (units, count) -> units + greatest(count, 0)) AS units",
        )
        .where("size(gaps) > 0")
    )

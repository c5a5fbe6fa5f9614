"""Profile the full stock history, using sketches where exact aggregation is too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.operators.joins import with_wholesaler
from stockloom.operators.reshape import unpivot_non_blank_cells, with_style
from stockloom.sources.inputs import InputTables, repartition_if_small
from stockloom.sources.scratch import materialize

# 2^14 registers give the distinct counts a standard error below 1%.
HLL_PRECISION = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 5000


def approx_distinct_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct styles per wholesaler, weekly and all-time (null ``week_start``).

    The history is scanned once. The all-time estimate is the union of the weekly HLL sketches.
    """
    inputs = InputTables(spark, data_dir)
    week_start_expr = (
        "date_sub(date(counted_at), weekday(date(counted_at))) AS week_start"
    )
    styles_df = with_style(inputs.stock_history()).selectExpr(
        "feed_id", week_start_expr, "style"
    )
    weekly_key = ["wholesaler_id", "week_start"]
    return (
        with_wholesaler(styles_df, inputs.table("feeds"))
        .groupBy(*weekly_key)
        .agg(F.hll_sketch_agg("style", HLL_PRECISION).alias("sketch"))
        .groupingSets([weekly_key, ["wholesaler_id"]], *weekly_key)
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS style_estimate"))
    )


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 quantities per wholesaler and size, to sanity-check new sheets."""
    inputs = InputTables(spark, data_dir)
    distinct_rows_df = (
        repartition_if_small(inputs.stock_history())
        .drop("counted_at", "received_at")
        .distinct()
    )
    cells_df = unpivot_non_blank_cells(distinct_rows_df).where(
        "skipped IS NULL AND quantity > 0"
    )
    quantiles = F.percentile_approx("quantity", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        with_wholesaler(cells_df, inputs.table("feeds"))
        .groupBy("wholesaler_id", "size_label")
        .agg(F.expr("count(*) AS cell_count"), quantiles.alias("at"))
        .selectExpr("* EXCEPT (at)", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99")
    )


def approx_frequent_bad_cells(
    spark: SparkSession, data_dir: str, *, least_percent: float = 1
) -> DataFrame:
    """Return the most frequent unparseable values that wholesalers enter as quantities.

    Unparseable cells are rare and are selected before the first shuffle, so an exact count
    costs no more than a sketch would.
    """
    invalid_cells_df = unpivot_non_blank_cells(
        InputTables(spark, data_dir).stock_history()
    ).where("quantity IS NULL")
    distinct_cells_df = invalid_cells_df.select(
        "row_ord", "size_label", "cell"
    ).distinct()
    value_counts_df = materialize(
        distinct_cells_df.groupBy("cell").agg(F.expr("count(*) AS count_estimate"))
    )
    total_count = value_counts_df.agg(F.sum("count_estimate")).scalar()
    return value_counts_df.where(
        F.col("count_estimate") * 100 >= total_count * least_percent
    )

"""Time series analysis of SKU stock levels from archived stock sheet snapshots."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.functions.times import timestamp_ntz_literal, seconds_between
from stockloom.layout import SKU_KEY, SNAPSHOT_KEY
from stockloom.operators.joins import lookup
from stockloom.operators.levels import (
    SERIES_KEY,
    to_dated_levels,
    build_snapshot_calendar,
    to_levels,
)
from stockloom.operators.reports import to_missing_report
from stockloom.operators.snapshots import (
    compare_consecutive_snapshots,
    compute_level_changes,
    get_adjacent_level,
    find_stockout_periods,
    compute_stock_streaks,
)
from stockloom.plans.export import reconciled_rows
from stockloom.sources.inputs import InputTables, repartition_if_small
from stockloom.sources.scratch import materialize, output_folder
from stockloom.sources.stored_table import StoredTable

_SECONDS_PER_DAY = timedelta(days=1).total_seconds()
_SNAPSHOT_SCHEMA = "feed_id long, counted_at timestamp_ntz"
_LEVEL_SCHEMA = f"{_SNAPSHOT_SCHEMA}, sku string, quantity double, count_date date"


def snapshot_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write SKU stock levels per snapshot, partitioned by count date, and return the full table.

    Zero levels are omitted. Reloading a snapshot replaces only that snapshot's rows. Snapshots are
    numbered at read time, so late-arriving ones are ordered correctly.
    """
    history = InputTables(spark, data_dir).stock_history()
    folder = output_folder(spark, output_dir)
    snapshots = StoredTable(folder / "snapshots", _SNAPSHOT_SCHEMA, SNAPSHOT_KEY)
    levels = StoredTable(
        folder / "snapshot_levels", _LEVEL_SCHEMA, SNAPSHOT_KEY, ["count_date"]
    )

    loaded_snapshots = snapshots.upsert(history.select(*SNAPSHOT_KEY).distinct())
    new_levels = to_levels(repartition_if_small(history)).selectExpr(
        "*", "date(counted_at) AS count_date"
    )
    levels.replace(loaded_snapshots, new_levels)
    numbered_levels = lookup(
        levels.read(), build_snapshot_calendar(snapshots.read()), SNAPSHOT_KEY
    )
    return numbered_levels.select(*SNAPSHOT_KEY, "snapshot_no", "sku", "quantity")


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each SKU's quantity changes between consecutive snapshots of a feed."""
    change_expr = """
        CASE
            WHEN old_quantity IS NULL OR new_quantity IS NULL THEN 'unreadable'
            WHEN old_quantity > 0 AND new_quantity <= 0 THEN 'sold_out'
            WHEN new_quantity > 0 AND old_quantity <= 0 THEN 'in_stock'
            WHEN new_quantity > old_quantity THEN 'up'
            ELSE 'down'
        END AS change
    """
    return compute_level_changes(_read_levels(spark, data_dir)).selectExpr(
        *SNAPSHOT_KEY, "sku", "previous_at", "old_quantity", "new_quantity", change_expr
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's stockout periods with their start and restock times."""
    return find_stockout_periods(_read_levels(spark, data_dir))


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many days each SKU's latest stock will last at its historical depletion rate.

    The rate uses only consecutive snapshots where both quantities are valid and stock did not rise.
    """
    intervals = _read_levels(spark, data_dir).withColumns(
        {
            "after": get_adjacent_level(1),
            "seconds": seconds_between("counted_at", "next_at"),
        }
    )
    is_depleting = (
        "next_at IS NOT NULL AND quantity > 0 AND after >= 0 AND after <= quantity"
    )
    sku_totals = intervals.groupBy(*SERIES_KEY).agg(
        F.expr("max(quantity) FILTER (WHERE next_at IS NULL) AS quantity"),
        F.expr(f"sum(if({is_depleting}, quantity - after, 0)) AS units_gone"),
        F.expr(
            f"sum(if({is_depleting}, seconds, 0)) / {_SECONDS_PER_DAY} AS observed_days"
        ),
    )
    cover_days_expr = "try_divide(quantity * observed_days, units_gone) AS cover_days"
    return sku_totals.where("quantity > 0").selectExpr(
        "* EXCEPT (stem)", cover_days_expr
    )


def suspect_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that duplicate the previous one or have fewer than half as many lines."""
    problem_expr = """
        CASE
            WHEN 2 * line_count < previous_line_count THEN 'cut_short'
            WHEN unchanged THEN 'unchanged'
        END AS problem
    """
    snapshots = compare_consecutive_snapshots(
        InputTables(spark, data_dir).stock_history()
    ).selectExpr("*", problem_expr)
    return snapshots.where("problem IS NOT NULL").drop("unchanged")


def overdue_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    overdue_factor: float = 1.5,
    default_days: float = 7.0,
    as_of: datetime | None = None,
) -> DataFrame:
    """Find feeds whose next stock sheet is overdue, meaning their exports use stale counts.

    A feed is overdue when the time since its last sheet exceeds ``overdue_factor`` times its median
    interval between sheets (``default_days`` if it has only one). ``as_of`` defaults to the latest
    arrival time of any line. A count time later than the sheet's arrival is capped at that arrival.
    """
    arrivals = materialize(
        InputTables(spark, data_dir)
        .stock_history()
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )
    now = timestamp_ntz_literal(
        as_of or arrivals.agg(F.max("last_at")).first()[0] or datetime.min
    )
    sheets = arrivals.where(F.col("first_at") <= now)
    calendar = build_snapshot_calendar(
        sheets.withColumn("counted_at", F.least("counted_at", "first_at"))
    )
    median_interval = F.median(seconds_between("previous_at", "counted_at"))
    feed_stats = calendar.groupBy("feed_id").agg(
        F.expr("max(counted_at) AS last_counted_at"),
        F.coalesce(median_interval, F.lit(default_days * _SECONDS_PER_DAY)).alias(
            "usual"
        ),
    )
    return (
        feed_stats.withColumn("waited", seconds_between("last_counted_at", now))
        .where(F.col("waited") > overdue_factor * F.col("usual"))
        .selectExpr(
            "feed_id",
            "last_counted_at",
            f"usual / {_SECONDS_PER_DAY} AS usual_days",
            f"waited / {_SECONDS_PER_DAY} AS waited_days",
        )
    )


def quantity_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    min_observations: int = 5,
    min_quantity: float = 100,
    min_factor: float = 20,
) -> DataFrame:
    """Find outliers far above their SKU's median quantity: likely typos that would be exported."""
    in_stock = _read_levels(spark, data_dir).where("quantity > 0")
    sku_window = f"OVER (PARTITION BY {', '.join(SERIES_KEY)})"
    # Few SKUs ever reach min_quantity, so filter on the peak before computing medians.
    with_peak = in_stock.selectExpr("*", f"max(quantity) {sku_window} AS peak")
    candidates = with_peak.where(F.col("peak") >= min_quantity).selectExpr(
        *SKU_KEY,
        "counted_at",
        "quantity",
        f"median(quantity) {sku_window} AS median_quantity",
        f"int(count(*) {sku_window}) AS observations",
    )
    threshold = F.greatest(F.col("median_quantity") * min_factor, F.lit(min_quantity))
    is_spike = (F.col("observations") >= min_observations) & (
        F.col("quantity") >= threshold
    )
    return candidates.where(is_spike)


def missing_item_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long each item in the current missing report has been in wholesaler stock."""
    report = to_missing_report(reconciled_rows(spark, data_dir))
    items = report.select(*SKU_KEY, "missing_type", "quantity")
    with_streaks = items.join(
        compute_stock_streaks(_read_levels(spark, data_dir)), list(SKU_KEY), "left"
    )
    return with_streaks.fillna(0, ["snapshots_in_stock", "streak_length"])


def _read_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_dated_levels(
        repartition_if_small(InputTables(spark, data_dir).stock_history())
    )

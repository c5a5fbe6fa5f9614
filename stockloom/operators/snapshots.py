"""Track each SKU's :mod:`stock levels <stockloom.operators.levels>` across its feed's snapshots.

Snapshots in which a SKU has no row are inferred from gaps in ``snapshot_no``, which avoids a cross
join of SKUs and snapshots. Every window runs over data already aggregated to one row per snapshot,
so window partitions grow with the length of the history but not with the size of a feed.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stockloom.functions.fingerprints import multiset_fingerprint, row_fingerprint
from stockloom.functions.text import or_empty
from stockloom.layout import SKU_KEY, SNAPSHOT_KEY, get_quantity_columns
from stockloom.operators.levels import FEED_WINDOW_SQL, SERIES_KEY


def sku_window() -> WindowSpec:
    """Return a window over dated stock levels, partitioned by SKU and ordered oldest first."""
    return Window.partitionBy(*SERIES_KEY).orderBy("snapshot_no")


def get_adjacent_level(offset: int) -> Column:
    """Return the SKU's level in the feed's previous (``offset=-1``) or next (``1``) snapshot."""
    window = sku_window()
    is_adjacent = (
        F.lead("snapshot_no", offset).over(window) == F.col("snapshot_no") + offset
    )
    return F.when(is_adjacent, F.lead("quantity", offset).over(window)).otherwise(0.0)


def compute_level_changes(levels: DataFrame) -> DataFrame:
    """Return one row per SKU and pair of consecutive snapshots in which its level changed."""
    # Each row emits the transition into its snapshot. It also emits the transition out of it
    # when the next snapshot has no row to do so.
    transitions_sql = """
        stack(
            2,
            previous_at, counted_at, before, quantity,
            counted_at, if(after = 0, next_at, NULL), quantity, after
        ) AS (previous_at, counted_at, old_quantity, new_quantity)
    """
    return (
        levels.withColumns(
            {"before": get_adjacent_level(-1), "after": get_adjacent_level(1)}
        )
        .selectExpr(*SKU_KEY, transitions_sql)
        .dropna(subset=["previous_at", "counted_at"])
        .where("old_quantity IS DISTINCT FROM new_quantity")
    )


def find_stockout_periods(levels: DataFrame) -> DataFrame:
    """Return one row per period in which a previously in-stock SKU had a level of 0 or less.

    Snapshots with an unparseable (null) level are skipped. Once negative rows are dropped, a
    stockout consists of the gaps after an in-stock row and after any null rows that follow it.
    """
    window = sku_window()
    last_in_stock = F.expr("if(quantity > 0, struct(snapshot_no, quantity), NULL)")
    annotated_levels = levels.where("quantity > 0 OR quantity IS NULL").withColumns(
        {
            "origin": F.last(last_in_stock, ignorenulls=True).over(window),
            "following": F.lead(F.struct("snapshot_no", "counted_at")).over(window),
        }
    )
    gap_sql = "coalesce(following.snapshot_no, snapshot_count + 1) - snapshot_no - 1"
    # Most rows are in stock with no gap after them. Filter them out before aggregating, since
    # each would form a group that is not a stockout.
    stockouts = (
        annotated_levels.where(
            f"origin IS NOT NULL AND ({gap_sql} > 0 OR quantity IS NULL)"
        )
        .groupBy(*SERIES_KEY, "origin")
        .agg(
            F.expr(f"min(next_at) FILTER (WHERE {gap_sql} > 0) AS started_at"),
            F.expr("max_by(following.counted_at, snapshot_no) AS ended_at"),
            F.expr("origin.quantity AS quantity_before"),
            F.expr(f"int(sum({gap_sql})) AS snapshots_out"),
        )
    )
    return stockouts.where("snapshots_out > 0").drop("stem", "origin")


def compute_stock_streaks(levels: DataFrame) -> DataFrame:
    """Return each SKU's in-stock snapshot count, first in-stock time and current streak.

    SKUs that were never in stock are omitted.
    """
    recency_rank_sql = (
        "row_number() OVER (PARTITION BY feed_id, stem, sku ORDER BY snapshot_no DESC)"
    )
    in_stock = levels.where("quantity > 0").selectExpr(
        "*", f"snapshot_no + {recency_rank_sql} = snapshot_count + 1 AS in_streak"
    )
    streaks = in_stock.groupBy(*SERIES_KEY).agg(
        F.expr("int(count(*)) AS snapshots_in_stock"),
        F.expr("min(counted_at) AS first_in_stock_at"),
        F.expr("int(count_if(in_streak)) AS streak_length"),
        F.expr("min(if(in_streak, counted_at, NULL)) AS streak_since"),
    )
    return streaks.drop("stem")


def compare_consecutive_snapshots(history: DataFrame) -> DataFrame:
    """Return each snapshot's current and previous ``line_count`` and an ``unchanged`` flag."""
    content_cols = map(or_empty, ["style_no", *get_quantity_columns(history.columns)])
    lines = history.select(
        *SNAPSHOT_KEY, "row_ord", row_fingerprint(*content_cols).alias("cells")
    )
    snapshots = (
        lines.distinct()
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.expr("count(*) AS line_count"),
            multiset_fingerprint("cells").alias("content"),
        )
    )
    return snapshots.selectExpr(
        *SNAPSHOT_KEY,
        f"lag(counted_at) {FEED_WINDOW_SQL} AS previous_at",
        "line_count",
        f"lag(line_count) {FEED_WINDOW_SQL} AS previous_line_count",
        f"content = lag(content) {FEED_WINDOW_SQL} AS unchanged",
    )

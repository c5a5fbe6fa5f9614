"""Derive refresh requests from the writes to each feed's refresh flag."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions.times import seconds_between, time_bucket
from stockloom.layout import FEED_KEY, SNAPSHOT_KEY
from stockloom.operators.groups import last_per_group
from stockloom.operators.joins import lookup
from stockloom.operators.ordered import (
    max_before,
    first_non_null_after,
    with_running_aggregates,
)

# Exact flag values that request a refresh and clear the request.
FLAG_SET = "TRUE"
FLAG_CLEARED = "FALSE"

# Refresh job schedule: the pause between runs and the timeout for each run.
PAUSE_BETWEEN_RUNS = timedelta(seconds=120)
RUN_TIMEOUT = timedelta(seconds=90)

WRITE_ORDER = ("set_at", "request_id")


def is_request() -> Column:
    """Return whether a flag write requests a refresh. Never null."""
    return F.expr(f"flag <=> '{FLAG_SET}'")


def is_clearing() -> Column:
    """Return whether a flag write marks a refresh as complete. Never null."""
    return F.expr(f"flag <=> '{FLAG_CLEARED}'")


def deduplicate_requests(writes: DataFrame) -> DataFrame:
    """Return one row per refresh request, dropping duplicate deliveries."""
    return (
        writes.where(is_request()).select("request_id", "feed_id", "set_at").distinct()
    )


def get_pending_requests(writes: DataFrame) -> DataFrame:
    """Return the latest write for each feed whose flag is currently set."""
    latest = last_per_group(writes.drop("received_at"), FEED_KEY, WRITE_ORDER)
    return latest.where(is_request()).select("feed_id", "request_id", "set_at")


def compute_wait_periods(
    writes: DataFrame, clear_events: DataFrame | None = None
) -> DataFrame:
    """Group consecutive requests into periods, with the wait until a non-request write ended each.

    Each row in ``clear_events`` also ends a period, immediately after the request it references.
    """
    events = writes.select(
        "feed_id", *WRITE_ORDER, is_request().alias("asks")
    ).distinct()
    events = events.selectExpr("*", "CAST(NULL AS timestamp_ntz) AS cleared_at")
    if clear_events is not None:
        events = events.unionByName(clear_events.withColumn("asks", F.lit(False)))
    order = [*WRITE_ORDER, "cleared_at"]
    ends_period = ~F.col("asks")
    requests = with_running_aggregates(
        events,
        FEED_KEY,
        order,
        ending=first_non_null_after(F.when(ends_period, F.struct(*order))),
        overwritten_at=first_non_null_after(
            F.when(ends_period & F.isnull("cleared_at"), F.col("set_at"))
        ),
    ).where("asks")
    wait_periods = requests.groupBy("feed_id", "ending", "overwritten_at").agg(
        F.min(F.struct(*WRITE_ORDER)).alias("first"), F.count("*").alias("click_count")
    )
    return wait_periods.selectExpr(
        "feed_id",
        "first.request_id",
        "first.set_at AS requested_at",
        "click_count",
        "least(ending.cleared_at, overwritten_at) AS cleared_at",
    ).withColumn("wait_seconds", seconds_between("requested_at", "cleared_at"))


def with_latest_available_snapshot(
    requests: DataFrame, history: DataFrame
) -> DataFrame:
    """Add the ``counted_at`` of the latest snapshot fully received at the time of each request.

    This as-of join avoids pairing rows: arrivals and requests are unioned into one timeline per
    feed, and the maximum ``counted_at`` is carried forward.
    """
    arrivals = history.groupBy(*SNAPSHOT_KEY).agg(F.max("received_at").alias("set_at"))
    timeline = requests.unionByName(arrivals, allowMissingColumns=True)
    # Arrivals have a null request_id, so they sort before requests with the same timestamp.
    order = [*WRITE_ORDER, "counted_at"]
    forward_filled = with_running_aggregates(
        timeline, FEED_KEY, order, at_hand=max_before("counted_at")
    )
    request_rows = forward_filled.where("request_id IS NOT NULL")
    return request_rows.selectExpr(*requests.columns, "at_hand AS counted_at")


def sessionize_requests(
    requests: DataFrame, existing_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge requests into ``existing_sessions``, combining any that are at most ``gap`` apart.

    Requests in the same ``gap``-sized time bucket always share a session and are pre-aggregated.
    The window therefore sees one row per feed and bucket, regardless of request volume.
    """
    single_request_sessions = requests.selectExpr(
        "feed_id",
        "set_at AS started_at",
        "set_at AS ended_at",
        "request_id AS first_request_id",
        "1 AS request_count",
    )
    sessions = _merge_sessions(
        single_request_sessions, time_bucket("started_at", gap)
    ).unionByName(existing_sessions)
    window = Window.partitionBy("feed_id").orderBy("started_at", "first_request_id")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn(
        "is_start", F.col("started_at") > max_previous_end + F.lit(gap)
    )
    return _merge_sessions(flagged, F.count_if("is_start").over(window))


def filter_unanswered_requests(
    requests: DataFrame, clear_events: DataFrame, timeout: timedelta
) -> DataFrame:
    """Return the requests whose feed has no clear event within ``timeout`` after their ``set_at``.

    With ``timeout``-sized time buckets, only two clear events can matter to a request: the last in
    its own bucket and the first in the next. Each request therefore joins to at most one row.
    """
    bucket = time_bucket("set_at", timeout)
    candidates = clear_events.withColumn("slot", bucket).selectExpr(
        "feed_id",
        "stack(2, slot, set_at, NULL, slot - 1, NULL, set_at) AS (slot, own, next)",
    )
    bucket_clear_times = candidates.groupBy("feed_id", "slot").agg(
        F.max("own").alias("last_in_slot"), F.min("next").alias("first_in_next")
    )
    set_at = F.col("set_at")
    is_answered = (F.col("last_in_slot") >= set_at) | (
        F.col("first_in_next") <= set_at + F.lit(timeout)
    )
    joined = lookup(
        requests.withColumn("slot", bucket), bucket_clear_times, ["feed_id", "slot"]
    )
    return joined.where(~is_answered.eqNullSafe(True)).select(*requests.columns)


def _merge_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    merged = (
        sessions.withColumn("part", group_key)
        .groupBy("feed_id", "part")
        .agg(
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr(
                "min_by(first_request_id, (started_at, first_request_id)) AS first_request_id"
            ),
            F.expr("sum(request_count) AS request_count"),
        )
    )
    return merged.drop("part")

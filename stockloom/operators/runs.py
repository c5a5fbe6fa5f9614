"""Query the run log and build new entries. Each feed's entries are ordered by ``row_ord``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.functions.times import (
    format_run_timestamp,
    timestamp_ntz_literal,
    parse_run_timestamp,
    seconds_between,
)
from stockloom.layout import FEED_KEY
from stockloom.operators.groups import last_per_group
from stockloom.operators.joins import lookup
from stockloom.operators.ordered import (
    first_non_null_after,
    position,
    with_running_aggregates,
)

# Log messages of a complete run, in order.
RUN_STARTED = "Started app"
TRANSFORM_STARTED = "Started transform"
TRANSFORM_FINISHED = "Finished transform"
EXPORT_STARTED = "Started export"
RUN_FINISHED = "Finished app"
STAGES = (
    RUN_STARTED,
    TRANSFORM_STARTED,
    TRANSFORM_FINISHED,
    EXPORT_STARTED,
    RUN_FINISHED,
)

# A run that would reach this job key clears its feed's log and resets the key to 1.
JOB_KEY_LIMIT = 10

_RUN_KEY = ("feed_id", "job_key", "start_time")


def get_last_log_positions(log: DataFrame) -> DataFrame:
    """Return each feed's ``last_row_ord`` and ``last_key``, which may not be the largest key."""
    return log.groupBy("feed_id").agg(
        F.expr("max(row_ord) AS last_row_ord"),
        F.expr(
            "max_by(job_key, row_ord) FILTER (WHERE job_key IS NOT NULL) AS last_key"
        ),
    )


def with_next_job_key(last_positions: DataFrame) -> DataFrame:
    """Add the ``job_key`` that follows ``last_key`` and the ``clears_log`` flag for that run."""
    return last_positions.selectExpr(
        "*",
        f"coalesce(last_key >= {JOB_KEY_LIMIT - 1}, false) AS clears_log",
        f"if(last_key < {JOB_KEY_LIMIT - 1}, last_key + 1, 1) AS job_key",
    )


def get_next_runs(feeds: DataFrame, log: DataFrame) -> DataFrame:
    """Return the ``job_key``, ``clears_log`` and first ``row_ord`` of each feed's next run."""
    last_positions = feeds.select("feed_id").join(
        get_last_log_positions(log), "feed_id", "left"
    )
    next_row_ord_expr = "coalesce(last_row_ord, 0) + 1 AS row_ord"
    return with_next_job_key(last_positions).selectExpr(
        "feed_id", "job_key", "clears_log", next_row_ord_expr
    )


def log_time(moment: datetime) -> Column:
    """Format a datetime as a run log timestamp string."""
    return format_run_timestamp(timestamp_ntz_literal(moment))


def build_stage_entries(
    runs: DataFrame, stage_times: Sequence[datetime], first_stage: int = 0
) -> DataFrame:
    """Build log entries from ``first_stage`` onward for runs that began at their ``start_time``.

    ``stage_times`` holds the time of each subsequent stage that was reached. A "Finished" entry
    uses the time of its "Started" entry as its start time.
    """
    time_by_stage = dict(
        zip(STAGES, [F.col("start_time"), *map(log_time, stage_times)], strict=False)
    )
    entries = [
        F.struct(
            (F.col("row_ord") + index).alias("row_ord"),
            time_by_stage[stage.replace("Finished", "Started")].alias("start_time"),
            end_time.alias("end_time"),
            F.lit(stage).alias("message"),
        )
        for index, (stage, end_time) in enumerate(time_by_stage.items())
        if index >= first_stage
    ]
    return runs.select("feed_id", "job_key", F.inline(F.array(*entries)))


def with_entry_numbers(log: DataFrame) -> DataFrame:
    """Number each feed's log entries from 1, as ``entry_no``."""
    numbered = with_running_aggregates(log, FEED_KEY, ["row_ord"], entry_no=position())
    return numbered.select(
        "feed_id", "entry_no", "job_key", "start_time", "end_time", "message"
    )


def find_unfinished_last_runs(log: DataFrame) -> DataFrame:
    """Return the start entry of each feed's latest run, if no later entry marks it as finished."""
    latest_starts = last_per_group(
        _filter_by_message(log, RUN_STARTED), FEED_KEY, ["row_ord"]
    )
    finishes = (
        _filter_by_message(log, RUN_FINISHED)
        .groupBy(*_RUN_KEY)
        .agg(F.expr("max(row_ord) AS finish"))
    )
    runs = lookup(latest_starts, finishes, _RUN_KEY)
    return runs.where("finish IS NULL OR finish < row_ord").select(
        "feed_id", "row_ord", "job_key"
    )


def summarize_runs(log: DataFrame) -> DataFrame:
    """Return one row per run with its outcome, duration and whether the next run overlapped it."""
    first_start = F.expr("min(row_ord) AS start_row_ord")
    starts = _filter_by_message(log, RUN_STARTED).groupBy(*_RUN_KEY).agg(first_start)
    finishes = (
        lookup(_filter_by_message(log, RUN_FINISHED), starts, _RUN_KEY, "inner")
        .where("row_ord > start_row_ord")
        .groupBy("feed_id", "start_row_ord")
        .agg(F.expr("min(struct(row_ord, end_time)) AS finish"))
    )
    runs = with_running_aggregates(
        starts.join(finishes, ["feed_id", "start_row_ord"], "left"),
        FEED_KEY,
        ["start_row_ord"],
        next_start=first_non_null_after("start_row_ord"),
    )
    started_at = parse_run_timestamp("start_time")
    finished_at = parse_run_timestamp(F.col("finish.end_time"))
    return runs.select(
        "feed_id",
        "start_row_ord",
        "job_key",
        F.expr("finish IS NOT NULL AS finished"),
        started_at.alias("started_at"),
        finished_at.alias("finished_at"),
        seconds_between(started_at, finished_at).cast("long").alias("duration_seconds"),
        F.expr("coalesce(next_start < finish.row_ord, false) AS overlapped"),
    )


def _filter_by_message(log: DataFrame, message: str) -> DataFrame:
    return log.where(F.col("message") == message).drop("message")

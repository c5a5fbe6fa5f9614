"""Operational queries over the refresh flags and the run log."""

from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from stockloom.functions.times import seconds_between
from stockloom.layout import FEED_KEY
from stockloom.operators.joins import lookup
from stockloom.operators.key_sets import KeySet
from stockloom.operators.requests import (
    deduplicate_requests,
    get_pending_requests,
    compute_wait_periods,
    with_latest_available_snapshot,
)
from stockloom.operators.runs import (
    RUN_FINISHED,
    get_last_log_positions,
    with_entry_numbers,
    summarize_runs,
    with_next_job_key,
)
from stockloom.sources.flags import RefreshFlagStore
from stockloom.sources.folders import Folder
from stockloom.sources.inputs import InputTables
from stockloom.sources.run_log import RunLog
from stockloom.sources.scratch import output_folder

# A fixed start time keeps manually logged runs deterministic.
DEFAULT_RUN_START = datetime(2024, 4, 1)


def pending_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the feeds whose refresh flag is currently set, with the request that set it.

    Requests already processed by a refresh in ``output_dir`` are treated as cleared.
    """
    flag_updates_df = InputTables(spark, data_dir).table("refresh_requests")
    if output_dir is None:
        return get_pending_requests(flag_updates_df)
    return RefreshFlagStore(Folder(spark, output_dir)).pending(flag_updates_df)


def request_waits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return how long users waited, and how often they clicked, until their flag was cleared.

    A refresh recorded in ``output_dir`` also ends a wait period.
    """
    clear_events_df = (
        RefreshFlagStore(Folder(spark, output_dir)).clearings() if output_dir else None
    )
    return compute_wait_periods(
        InputTables(spark, data_dir).table("refresh_requests"), clear_events_df
    )


def sheet_age_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock snapshot available as of each refresh request, and its age."""
    inputs = InputTables(spark, data_dir)
    requests_df = deduplicate_requests(inputs.table("refresh_requests"))
    age_hours = (
        seconds_between("counted_at", "set_at") / timedelta(hours=1).total_seconds()
    )
    return with_latest_available_snapshot(
        requests_df, inputs.stock_history()
    ).withColumn("age_hours", age_hours)


def next_job_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job key of each feed's next run, and whether that run clears the feed's log."""
    inputs = InputTables(spark, data_dir)
    last_positions_df = get_last_log_positions(inputs.table("run_log")).join(
        inputs.table("feeds"), "feed_id", "full"
    )
    return with_next_job_key(last_positions_df).select(
        "feed_id", "last_key", "clears_log", "job_key"
    )


def rotate_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log entries retained after rotation, dropping feeds whose job key rolls over."""
    log_df = InputTables(spark, data_dir).table("run_log")
    rollover_feeds_df = (
        with_next_job_key(get_last_log_positions(log_df))
        .where("clears_log")
        .select("feed_id")
    )
    return lookup(log_df, rollover_feeds_df, FEED_KEY, "left_anti")


def append_run_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    started_at: datetime = DEFAULT_RUN_START,
    seconds_per_stage: int = 1,
) -> DataFrame:
    """Append one complete run per pending feed to the stored log, and return that log."""
    inputs = InputTables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    run_log = RunLog(folder, inputs)
    pending_df = RefreshFlagStore(folder).pending(inputs.table("refresh_requests"))
    timestamps = (
        started_at + timedelta(seconds=elapsed)
        for elapsed in count(step=seconds_per_stage)
    )
    run_log.start_runs(
        pending_df, KeySet.of(pending_df), lambda: next(timestamps), up_to=RUN_FINISHED
    )
    return with_entry_numbers(run_log.read())


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged run's outcome, its duration and whether another run started during it."""
    return summarize_runs(InputTables(spark, data_dir).table("run_log"))

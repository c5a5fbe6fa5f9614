"""Refresh pending feeds from their latest delivered files, which may be invalid or missing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.operators.catalog import to_variants
from stockloom.operators.deliveries import (
    STATUS_ACCEPTED,
    CATALOG_TAB,
    STOCK_TAB,
    filter_accepted,
    deduplicate_files,
    is_known_tab,
    get_latest_files,
    records_to_catalog_lines,
    records_to_long_stock,
    to_records,
    with_validation_status,
)
from stockloom.operators.joins import of_feeds
from stockloom.operators.key_sets import KeySet
from stockloom.operators.matching import reconcile
from stockloom.operators.requests import FLAG_CLEARED, FLAG_SET
from stockloom.operators.runs import EXPORT_STARTED, TRANSFORM_STARTED
from stockloom.plans.refresh import FeedRefresher
from stockloom.sources.inputs import InputTables
from stockloom.sources.outputs import computed_outputs
from stockloom.sources.scratch import materialize, output_folder, staged

STATUS_NO_FILE = "no_file"

_OUTCOME_SCHEMA = (
    "feed_id long, request_id long, job_key long, status string, last_message string, "
    "export_rows long, missing_rows long, flag string"
)


def isolate_failed_refreshes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    publish: bool = False,
) -> DataFrame:
    """Run one poll from delivered files, isolating feeds with an invalid or missing file.

    Uses each feed's latest stock and catalog files, with no fallback to older ones. A failed feed
    keeps its outputs and its refresh flag, so the next poll retries it. Its ``status`` is the error
    of its first invalid file, and its ``last_message`` shows the last stage its run reached.
    """
    inputs = InputTables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    refresher = FeedRefresher(inputs, folder, publish=publish)
    empty_outcomes = spark.createDataFrame([], _OUTCOME_SCHEMA)
    pending = refresher.pending()
    feed_ids = KeySet.of(pending)
    if feed_ids.is_empty:
        return empty_outcomes
    outcomes = _refresh_from_files(refresher, pending, feed_ids)
    last_message = F.max_by("message", "row_ord").alias("last_message")
    last_messages = refresher.log.read(feed_ids).groupBy("feed_id").agg(last_message)
    still_pending = refresher.pending().select("feed_id", F.lit(FLAG_SET).alias("flag"))
    return (
        outcomes.join(last_messages, "feed_id")
        .join(still_pending, "feed_id", "left")
        .fillna({"flag": FLAG_CLEARED})
        .select(*empty_outcomes.columns)
    )


def _refresh_from_files(
    refresher: FeedRefresher, pending: DataFrame, feed_ids: KeySet
) -> DataFrame:
    """Process all pending feeds as one batch, dropping failed feeds at each stage."""
    runs = refresher.log.start_runs(pending, feed_ids, refresher.clock)
    started_runs = pending.join(runs.job_keys(), "feed_id")
    deliveries = feed_ids.pick(refresher.inputs.table("tab_files")).where(
        is_known_tab()
    )
    latest_files = deliveries.join(get_latest_files(deliveries), "file_id", "left_semi")
    with staged(with_validation_status(deduplicate_files(latest_files))) as files:
        feeds = materialize(_with_file_statuses(pending, files))
        # Headers are validated after the file is read, so a bad header fails in the transform stage.
        runs.continue_with(
            feeds.where(F.col("stock_status").isin(STATUS_ACCEPTED, "bad_header"))
        )
        runs.reach(TRANSFORM_STARTED)
        valid_feeds = feeds.where(F.col("status") == STATUS_ACCEPTED).select(
            *pending.columns
        )
        stock, catalog = (
            to_records(of_feeds(filter_accepted(files, tab), valid_feeds))
            for tab in (STOCK_TAB, CATALOG_TAB)
        )
        with staged(records_to_long_stock(stock)) as long_stock:
            runs.continue_with(feeds.where(F.col("stock_status") == STATUS_ACCEPTED))
            runs.reach(EXPORT_STARTED)
            runs.continue_with(valid_feeds)
            variants = to_variants(records_to_catalog_lines(catalog).drop("file_id"))
            with computed_outputs(reconcile(long_stock, variants)) as outputs:
                totals = refresher.finish(runs, valid_feeds, outputs)
    refresher.flags.clear(valid_feeds, refresher.clock())
    row_counts = totals.select("feed_id", "export_rows", "missing_rows")
    outcomes = feeds.select("feed_id", "status").join(row_counts, "feed_id", "left")
    return started_runs.join(outcomes, "feed_id")


def _with_file_statuses(feeds: DataFrame, files: DataFrame) -> DataFrame:
    """Add each feed's ``stock_status`` and an overall ``status`` from its first invalid file."""
    statuses = files.groupBy("feed_id").pivot("tab_name", [STOCK_TAB, CATALOG_TAB])
    joined = feeds.join(statuses.agg(F.first("status")), "feed_id", "left").fillna(
        STATUS_NO_FILE
    )
    return joined.selectExpr(
        *feeds.columns,
        f"{STOCK_TAB} AS stock_status",
        f"if({STOCK_TAB} = '{STATUS_ACCEPTED}', {CATALOG_TAB}, {STOCK_TAB}) AS status",
    )

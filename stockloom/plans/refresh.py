"""Refresh the outputs of individual feeds, on request or to recover from an unfinished run."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.operators.key_sets import KeySet
from stockloom.operators.runs import (
    EXPORT_STARTED,
    RUN_FINISHED,
    TRANSFORM_STARTED,
    find_unfinished_last_runs,
)
from stockloom.plans.export import reconcile_sheets
from stockloom.session import side_by_side
from stockloom.sources.documents import (
    get_export_documents,
    get_missing_report_documents,
)
from stockloom.sources.flags import RefreshFlagStore
from stockloom.sources.folders import Folder
from stockloom.sources.inputs import InputTables
from stockloom.sources.loads import one_commit
from stockloom.sources.outputs import Outputs, OutputTables, computed_outputs
from stockloom.sources.run_log import Clock, RunLog, RunBatch
from stockloom.sources.scratch import materialize, output_folder


class FeedRefresher:
    """Manage the output tables, CSV documents, run log and refresh flags in one output folder.

    The stored log extends the input ``run_log`` table, if there is one. Documents are published
    if ``publish`` is set, and also if the folder already contains any, so they never go stale.
    """

    def __init__(
        self,
        inputs: InputTables,
        folder: Folder,
        clock: Clock = datetime.now,
        publish: bool = False,
    ) -> None:
        self.inputs = inputs
        self.folder = folder
        self.clock = clock
        self.publish = publish
        self.outputs = OutputTables(folder)
        self.documents = {
            "export": get_export_documents(folder),
            "missing": get_missing_report_documents(folder),
        }
        self.log = RunLog(folder, inputs)
        self.flags = RefreshFlagStore(folder)

    def pending(self) -> DataFrame:
        """Return the pending request for each feed whose refresh flag is set."""
        return self.flags.pending(self.inputs.table("refresh_requests"))

    def poll(self) -> DataFrame:
        """Run :meth:`refresh` on the pending feeds, then clear their flags."""
        pending_df = self.pending()
        refreshed_df = self.refresh(pending_df)
        if not pending_df.isEmpty():
            self.flags.clear(pending_df, self.clock())
        return refreshed_df

    def refresh(self, feeds_df: DataFrame, label: str | None = None) -> DataFrame:
        """Rebuild both outputs for ``feeds_df`` and return the feeds with ``job_key`` and totals.

        Retrying with the same ``label`` resumes the existing runs without duplicating log entries.
        """
        feed_keys = KeySet.of(feeds_df)
        if feed_keys.is_empty:
            empty_outputs = Outputs(
                self.outputs.export.no_rows(), self.outputs.report.no_rows()
            )
            return empty_outputs.add_totals(
                feeds_df.selectExpr("*", "bigint(NULL) AS job_key")
            )
        run_batch = self.log.start_runs(feeds_df, feed_keys, self.clock, label)
        sheet_df = feed_keys.pick(self.inputs.stock_sheet())
        catalog_df = feed_keys.pick(self.inputs.shop_catalog())
        run_batch.reach(TRANSFORM_STARTED)
        with computed_outputs(reconcile_sheets(sheet_df, catalog_df)) as outputs:
            run_batch.reach(EXPORT_STARTED)
            return self.finish(run_batch, feeds_df, outputs)

    def finish(
        self, run_batch: RunBatch, feeds_df: DataFrame, outputs: Outputs
    ) -> DataFrame:
        """Replace the feeds' tables and documents in one commit, then mark their runs finished."""
        feed_runs_df = feeds_df.join(run_batch.job_keys(), "feed_id")
        with one_commit(self.folder):
            written_outputs = self.outputs.replace(feeds_df, outputs)
            if self.publish or any(
                store.manifest.exists() for store in self.documents.values()
            ):
                shops_df = feed_runs_df.join(
                    self.inputs.optional_table("feeds"), "feed_id", "left"
                )
                publish_tasks = (
                    partial(store.republish, output_df, shops_df)
                    for store, output_df in zip(
                        self.documents.values(), written_outputs, strict=True
                    )
                )
                side_by_side(self.folder.spark, *publish_tasks)
        run_batch.reach(RUN_FINISHED)
        return written_outputs.add_totals(feed_runs_df)


def refresh_pending_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    publish: bool = False
) -> DataFrame:
    """Run one scheduled poll: refresh each flagged feed, log the run and clear the flag.

    The feeds' CSV documents are also replaced if the folder contains any or ``publish`` is set.
    """
    refreshed_df = _create_refresher(spark, data_dir, output_dir, publish).poll()
    return refreshed_df.select(
        "feed_id",
        "request_id",
        "job_key",
        "export_rows",
        "export_units",
        "missing_rows",
    )


def publish_refreshed_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed_id: int | None = None
) -> DataFrame:
    """Poll once, publish both CSV documents per pending feed and return all published records.

    Each record includes the request it fulfilled and the run that published it. If ``feed_id``
    is given, only that feed is published and returned, and its request, if any, is cleared.
    """
    refresher, feed_keys = (
        _create_refresher(spark, data_dir, output_dir, publish=True),
        None,
    )
    if feed_id is None:
        refresher.poll()
    else:
        feed_id_df = spark.range(1, numPartitions=1).select(
            F.lit(feed_id).cast("long").alias("feed_id")
        )
        feed_df = materialize(feed_id_df.join(refresher.pending(), "feed_id", "left"))
        refresher.refresh(feed_df)
        refresher.flags.clear(feed_df.dropna(), refresher.clock())
        feed_keys = KeySet.of(feed_df)
    export_df, missing_df = (
        store.read(feed_keys).withColumn("document", F.lit(name))
        for name, store in refresher.documents.items()
    )
    return export_df.unionByName(missing_df).select(
        "feed_id", "document", "record_no", "record", "request_id", "job_key"
    )


def rerun_unfinished_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    publish: bool = False
) -> DataFrame:
    """Rebuild the outputs of every feed whose last run started but never finished."""
    refresher = _create_refresher(spark, data_dir, output_dir, publish)
    unfinished_df = find_unfinished_last_runs(refresher.log.read()).withColumnsRenamed(
        {"row_ord": "stopped_row_ord", "job_key": "stopped_job_key"}
    )
    rerun_df = refresher.refresh(materialize(unfinished_df))
    return rerun_df.select(
        *unfinished_df.columns, "job_key", "export_rows", "missing_rows"
    )


def _create_refresher(
    spark: SparkSession, data_dir: str, output_dir: str | None, publish: bool
) -> FeedRefresher:
    return FeedRefresher(
        InputTables(spark, data_dir), output_folder(spark, output_dir), publish=publish
    )

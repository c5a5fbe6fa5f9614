"""Update the export and the missing report from streams of requests, stock lines or edits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.layout import FEED_KEY, SKU_KEY, SNAPSHOT_KEY
from stockloom.operators.catalog import to_catalog_lines, to_variants
from stockloom.operators.groups import last_per_group
from stockloom.operators.joins import lookup, of_feeds
from stockloom.operators.key_sets import KeySet
from stockloom.operators.matching import reconcile
from stockloom.operators.reports import to_export, to_missing_report
from stockloom.operators.requests import WRITE_ORDER, deduplicate_requests
from stockloom.operators.reshape import to_long_stock
from stockloom.plans.export import reconcile_sheets
from stockloom.plans.refresh import FeedRefresher
from stockloom.sources.inputs import InputTables
from stockloom.sources.outputs import EXPORT_SCHEMA, OutputTables
from stockloom.sources.scratch import cached, output_folder
from stockloom.sources.stored_catalog import CatalogStore
from stockloom.sources.stored_table import StoredTable
from stockloom.streaming.runner import (
    DEFAULT_STREAM_CONFIG,
    DEFAULT_SIZES,
    StreamConfig,
    read_stock_lines,
    read_stream,
    run_stream,
)


def refresh_on_request(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamConfig = DEFAULT_STREAM_CONFIG,
    publish: bool = False,
) -> DataFrame:
    """Process streaming refresh requests and return request counts and output totals per feed.

    A feed's requests within a micro-batch are coalesced into one refresh, which re-reads the stock
    sheet and the catalog. Requests are acknowledged once both outputs are written. The feeds' CSV
    documents are also replaced if the folder already contains any, or if ``publish`` is set.
    """
    inputs = InputTables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    refresher = FeedRefresher(inputs, folder, publish=publish)

    def process_batch(flag_writes: DataFrame, label: str) -> None:
        with cached(
            refresher.flags.table.not_stored(deduplicate_requests(flag_writes))
        ) as requests:
            if not requests.isEmpty():
                with cached(last_per_group(requests, FEED_KEY, WRITE_ORDER)) as feeds:
                    refresher.refresh(feeds, label)
                refresher.flags.clear(requests, refresher.clock())

    run_stream(
        read_stream(inputs, "refresh_requests", pace),
        process_batch,
        folder,
        "refresh",
        pace,
    )
    acknowledged = refresher.flags.table.read()
    request_stats = acknowledged.groupBy("feed_id").agg(
        F.expr("count(*) AS requests_served"),
        F.expr("max_by(request_id, (set_at, request_id)) AS last_request_id"),
    )
    totals = refresher.outputs.read().add_totals(request_stats)
    return totals.select(
        *request_stats.columns, "export_rows", "export_units", "missing_rows"
    )


def stream_current_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamConfig = DEFAULT_STREAM_CONFIG,
    sizes: Sequence[str] = DEFAULT_SIZES,
) -> DataFrame:
    """Keep each feed's export in sync with its latest sheet as stock lines arrive.

    Lines from a newer sheet replace the feed's stored sheet, late lines from the current sheet are
    merged into it, and lines from older sheets are ignored.
    """
    inputs = InputTables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    stream_df = read_stock_lines(inputs, pace, sizes).drop("received_at")
    sheets_table = StoredTable(
        folder / "current_sheets", stream_df.schema, clustered=True
    )
    export_table = StoredTable(
        folder / "current_export", f"{EXPORT_SCHEMA}, counted_at timestamp_ntz"
    )

    def process_batch(new_lines: DataFrame, _: str) -> None:
        feed_keys = KeySet.of(new_lines)
        stored_lines = sheets_table.read(feed_keys)
        catalog = inputs.shop_catalog().where(feed_keys.cover)
        with cached(_get_latest_sheets(new_lines, stored_lines)) as latest_sheets:
            merged_lines = lookup(
                new_lines.unionByName(stored_lines),
                latest_sheets,
                SNAPSHOT_KEY,
                "left_semi",
            )
            sheet = sheets_table.replace(latest_sheets, merged_lines.distinct())
            variants = to_variants(to_catalog_lines(of_feeds(catalog, latest_sheets)))
            reconciled = reconcile(
                to_long_stock(sheet), variants, sheet_key=SNAPSHOT_KEY
            )
            export_table.replace(latest_sheets, to_export(reconciled, SNAPSHOT_KEY))

    run_stream(stream_df, process_batch, folder, "current_export", pace)
    return export_table.read().select(
        *SKU_KEY, "handle", "quantity", "wholesaler_sku", "counted_at"
    )


def stream_catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Upsert streaming catalog edits and update the missing report for the affected feeds."""
    inputs = InputTables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    catalog_store = CatalogStore(folder)
    report_table = OutputTables(folder).report
    catalog_store.adopt(inputs.shop_catalog())
    if not report_table.exists():
        report_table.overwrite(
            to_missing_report(
                reconcile_sheets(inputs.stock_sheet(), catalog_store.lines())
            )
        )

    def process_batch(edits: DataFrame, _: str) -> None:
        feed_keys = catalog_store.merge(edits)
        reconciled = reconcile_sheets(
            feed_keys.pick(inputs.stock_sheet()), catalog_store.lines(feed_keys)
        )
        report_table.replace(
            edits.select("feed_id").distinct(), to_missing_report(reconciled)
        )

    run_stream(
        read_stream(inputs, "catalog_edits", pace),
        process_batch,
        folder,
        "catalog_edits",
        pace,
    )
    return report_table.read()


def _get_latest_sheets(new_lines: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Return the key of each feed's latest sheet in ``new_lines``, unless a newer one is stored."""
    latest_incoming = new_lines.groupBy("feed_id").agg(
        F.expr("max(counted_at) AS counted_at")
    )
    latest_stored = stored_lines.groupBy("feed_id").agg(
        F.expr("max(counted_at) AS held_at")
    )
    joined_df = latest_incoming.join(latest_stored, "feed_id", "left")
    return joined_df.where("held_at IS NULL OR counted_at >= held_at").drop("held_at")

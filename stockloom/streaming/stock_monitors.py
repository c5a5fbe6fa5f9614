"""Streaming stock monitors: unknown product alerts, sell-out alerts and daily intake metrics."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.functions.skus import derive_style_parent_sku
from stockloom.functions.text import prevent_filter_pushdown
from stockloom.functions.times import arrived_late, timestamp_ntz_literal
from stockloom.layout import PARENT_KEY
from stockloom.operators.catalog import (
    to_catalog_lines,
    get_listed_parents,
    to_variants,
)
from stockloom.operators.groups import last_per_group
from stockloom.operators.joins import lookup, with_wholesaler
from stockloom.operators.key_sets import KeySet
from stockloom.operators.reshape import with_line_totals, with_style
from stockloom.sources.folders import Folder
from stockloom.sources.inputs import InputTables, repartition_if_small
from stockloom.sources.loads import one_commit
from stockloom.sources.scratch import cached, output_folder
from stockloom.sources.stored_table import StoredTable
from stockloom.streaming.closing import HorizonState
from stockloom.streaming.runner import (
    DEFAULT_STREAM_CONFIG,
    DEFAULT_SIZES,
    StreamConfig,
    get_max_timestamp,
    read_stock_lines,
    run_stream,
)

# A stock line is late if it arrives more than this long after it was counted.
ALLOWED_DELAY = timedelta(hours=24)

_STYLE_KEY = ("feed_id", "style")
_OBSERVATION_SCHEMA = "feed_id long, style string, counted_at timestamp_ntz"
_UNKNOWN_PRODUCT_SCHEMA = (
    "feed_id long, parent_sku string, first_received_at timestamp_ntz, first_row_ord long, "
    "style_no string, sighting_count long"
)
_INTAKE_METRICS = ("line_count", "late_lines", "unreadable_lines", "units")
_INTAKE_SCHEMA = "count_date date, line_count long, late_lines long, unreadable_lines long, units double"


def stream_unknown_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stream_config: StreamConfig = DEFAULT_STREAM_CONFIG,
    sizes: Sequence[str] = DEFAULT_SIZES,
) -> DataFrame:
    """Maintain one alert per product that appears in stock but is missing from the catalog."""
    inputs = InputTables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    alerts_table = StoredTable(
        folder / "unknown_products", _UNKNOWN_PRODUCT_SCHEMA, PARENT_KEY, clustered=True
    )
    processed_table = StoredTable(
        folder / "counted_sightings", "row_ord long", ["row_ord"], clustered=True
    )
    with cached(
        get_listed_parents(to_variants(to_catalog_lines(inputs.shop_catalog())))
    ) as catalog_parents_df:

        def process_batch(batch_df: DataFrame, batch_label: str) -> None:
            feed_keys = KeySet.of(batch_df)
            feed_parents_df = catalog_parents_df.where(feed_keys.cover)
            unmatched_df = lookup(
                _get_in_stock_products(batch_df),
                feed_parents_df,
                PARENT_KEY,
                "left_anti",
            ).distinct()
            with cached(processed_table.not_stored(unmatched_df)) as sightings_df:
                alerts_table.upsert(
                    _merge_product_alerts(alerts_table.read(feed_keys), sightings_df),
                    batch_label,
                )
                processed_table.append(sightings_df, batch_label)

        run_stream(
            read_stock_lines(inputs, stream_config, sizes),
            process_batch,
            folder,
            "unknown_products",
            stream_config,
        )
    return alerts_table.read().drop("first_row_ord")


def _get_in_stock_products(lines_df: DataFrame) -> DataFrame:
    return (
        with_line_totals(repartition_if_small(lines_df))
        .where("style_no != '' AND units > 0")
        .select("row_ord", "feed_id", "received_at", "style_no")
        .withColumn(
            "parent_sku", prevent_filter_pushdown(derive_style_parent_sku("style_no"))
        )
    )


def _merge_product_alerts(alerts_df: DataFrame, sightings_df: DataFrame) -> DataFrame:
    """Return the earliest sighting and total sighting count for each product in the batch."""
    new_alerts_df = sightings_df.selectExpr(
        *PARENT_KEY,
        "received_at AS first_received_at",
        "row_ord AS first_row_ord",
        "style_no",
        "1 AS sighting_count",
    )
    existing_alerts_df = alerts_df.join(
        sightings_df.select(*PARENT_KEY).distinct(), list(PARENT_KEY), "left_semi"
    )
    grouped = new_alerts_df.unionByName(existing_alerts_df).groupBy(*PARENT_KEY)
    return grouped.agg(
        F.expr("min(struct(first_received_at, first_row_ord, style_no)) AS first"),
        F.expr("sum(sighting_count) AS sighting_count"),
    ).select(*PARENT_KEY, "first.*", "sighting_count")


class SelloutMonitor:
    """Track sell-out alerts, the latest state of each style, and open observations.

    An *observation* aggregates all lines with the same feed, style and ``counted_at``. It stays
    open while more of its lines can still arrive on time, so stored alerts are never retracted.
    """

    def __init__(self, folder: Folder) -> None:
        state_schema = f"{_OBSERVATION_SCHEMA}, state string"
        self.alerts = StoredTable(
            folder / "sellout_alerts", f"{state_schema}, previous_at timestamp_ntz"
        )
        self.states = StoredTable(
            folder / "style_states", state_schema, _STYLE_KEY, clustered=True
        )
        self.open = StoredTable(
            folder / "open_observations",
            f"{_OBSERVATION_SCHEMA}, in_stock boolean, unreadable boolean",
        )

    def observe(
        self, lines_df: DataFrame, watermark: datetime, batch_label: str | None = None
    ) -> None:
        """Merge lines into the open observations and finalize those before ``watermark``."""
        is_final = F.col("counted_at") < timestamp_ntz_literal(watermark)
        merged_df = (
            self.open.read()
            .unionByName(lines_df)
            .groupBy(*_STYLE_KEY, "counted_at")
            .agg(
                F.expr("any(in_stock) AS in_stock"),
                F.expr("any(unreadable) AS unreadable"),
            )
        )
        with cached(merged_df) as observations_df:
            states_df = _to_states(observations_df.where(is_final))
            self.alerts.append(self._changes(states_df), batch_label)
            self.states.upsert(
                last_per_group(states_df, _STYLE_KEY, ["counted_at"]), batch_label
            )
            self.open.overwrite(observations_df.where(~is_final), batch_label)

    def all_alerts(self) -> DataFrame:
        """Return stored alerts plus those the open observations raise if no more lines arrive."""
        stored_df = self.alerts.read()
        return stored_df.unionByName(
            self._changes(_to_states(self.open.read())).select(*stored_df.columns)
        )

    def _changes(self, states_df: DataFrame) -> DataFrame:
        last_states_df = self.states.read(KeySet.of(states_df)).join(
            states_df, list(_STYLE_KEY), "left_semi"
        )
        # Each style has one row per sheet at this point, however many lines it appears on.
        style_window = "OVER (PARTITION BY feed_id, style ORDER BY counted_at)"
        transitions_df = states_df.unionByName(last_states_df).selectExpr(
            "*",
            f"lag(counted_at) {style_window} AS previous_at",
            f"lag(state) {style_window} AS previous_state",
        )
        return transitions_df.where("state != previous_state")


def _to_states(observations_df: DataFrame) -> DataFrame:
    return observations_df.where("in_stock OR NOT unreadable").selectExpr(
        *_STYLE_KEY, "counted_at", "if(in_stock, 'in_stock', 'sold_out') AS state"
    )


def stream_sellout_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stream_config: StreamConfig = DEFAULT_STREAM_CONFIG,
    sizes: Sequence[str] = DEFAULT_SIZES,
    end_of_input: bool = False,
) -> DataFrame:
    """Raise an alert when an entire style sells out or is back in stock.

    Lines must arrive in ``received_at`` order; out-of-order and late lines are written to
    ``late_lines``. An alert is persisted once no more lines of its sheet can arrive on time, or
    when ``end_of_input`` is set. The result always includes alerts for sheets that are still open.
    """
    folder = output_folder(spark, output_dir)
    stream_df = read_stock_lines(InputTables(spark, data_dir), stream_config, sizes)
    monitor = SelloutMonitor(folder)
    watermark_state = HorizonState(
        folder / "late_lines", stream_df.schema, "row_ord", "counted_at", ALLOWED_DELAY
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        on_time_df, watermark = watermark_state.admit(batch_df, batch_label)
        stock_flags_df = with_style(
            with_line_totals(repartition_if_small(on_time_df))
        ).selectExpr(
            *_STYLE_KEY,
            "counted_at",
            "units > 0 AS in_stock",
            "unreadable_cells > 0 AS unreadable",
        )
        monitor.observe(stock_flags_df, watermark, batch_label)
        watermark_state.advance(watermark, batch_label)

    run_stream(stream_df, process_batch, folder, "sellout_alerts", stream_config)
    if end_of_input and (
        max_counted_at := get_max_timestamp(monitor.open.read(), "counted_at")
    ):
        with one_commit(folder):
            monitor.observe(
                monitor.open.no_rows(), max_counted_at + timedelta.resolution
            )
            watermark_state.advance(max_counted_at + timedelta.resolution)
    return monitor.all_alerts()


def stream_daily_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stream_config: StreamConfig = DEFAULT_STREAM_CONFIG,
    sizes: Sequence[str] = DEFAULT_SIZES,
) -> DataFrame:
    """Maintain volume, late line and unreadable line totals per wholesaler and count date.

    A line updates its date's totals however late it arrives, so the stream has no watermark.
    Lines are aggregated per feed first, and only those aggregates are joined to the wholesalers.
    """
    inputs = InputTables(spark, data_dir)
    folder = output_folder(spark, output_dir)
    feed_date_key = ["count_date", "feed_id"]
    date_key = ["count_date"]
    feed_schema = f"feed_id long, {_INTAKE_SCHEMA}"
    feed_intake_table = StoredTable(
        folder / "feed_intake", feed_schema, feed_date_key, clustered=True
    )
    daily_intake_table = StoredTable(
        folder / "daily_intake", f"wholesaler_id long, {_INTAKE_SCHEMA}", date_key
    )
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in _INTAKE_METRICS]
    lines_df = with_line_totals(read_stock_lines(inputs, stream_config, sizes)).select(
        "row_ord",
        "feed_id",
        F.expr("date(counted_at) AS count_date"),
        F.expr("1 AS line_count"),
        arrived_late("counted_at", ALLOWED_DELAY).cast("int").alias("late_lines"),
        F.expr("int(unreadable_cells > 0) AS unreadable_lines"),
        "units",
    )

    def process_batch(updates_df: DataFrame, _: str) -> None:
        updated_dates_df = (
            feed_intake_table.upsert(updates_df).select(*date_key).distinct()
        )
        min_date = updated_dates_df.agg(F.min(*date_key)).first()[0]
        recent_df = feed_intake_table.read().where(F.col("count_date") >= min_date)
        feed_totals_df = lookup(recent_df, updated_dates_df, date_key, "left_semi")
        enriched_df = with_wholesaler(feed_totals_df, inputs.table("feeds"))
        daily_intake_table.upsert(
            enriched_df.groupBy("wholesaler_id", *date_key).agg(*sum_exprs)
        )

    totals_df = (
        lines_df.dropDuplicates(["row_ord"]).groupBy(*feed_date_key).agg(*sum_exprs)
    )
    run_stream(
        totals_df,
        process_batch,
        folder,
        "daily_intake",
        stream_config,
        output_mode="update",
    )
    return daily_intake_table.read()

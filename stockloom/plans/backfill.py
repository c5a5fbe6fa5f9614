"""Backfill the main job's outputs from archived stock sheets."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.functions.times import timestamp_ntz_literal
from stockloom.layout import SNAPSHOT_KEY
from stockloom.operators.catalog import to_catalog_lines, to_variants
from stockloom.operators.joins import lookup
from stockloom.operators.wide_matching import reconcile_wide
from stockloom.sources.folders import Folder
from stockloom.sources.inputs import InputTables, repartition_if_small
from stockloom.sources.outputs import (
    EXPORT_SCHEMA,
    REPORT_SCHEMA,
    Outputs,
    computed_outputs,
)
from stockloom.sources.scratch import cached, materialize, output_folder
from stockloom.sources.stored_table import StoredTable

_DATE_KEY = ("count_date",)
_DATE_SCHEMA = "counted_at timestamp_ntz, count_date date"
_SUMMARY_SCHEMA = (
    f"feed_id long, {_DATE_SCHEMA}, line_count long, export_rows long, unreadable_rows long, "
    "export_units double, missing_sizes long, missing_skus long, missing_units double"
)


class BackfillTables:
    """Export and report tables partitioned by count date, plus one summary row per snapshot.

    The summary is written last, so it serves as the completion marker for a date.
    """

    def __init__(self, folder: Folder) -> None:
        self.export = self._by_date(folder / "past_exports", EXPORT_SCHEMA)
        self.report = self._by_date(folder / "past_missing_reports", REPORT_SCHEMA)
        self.summary = StoredTable(
            folder / "past_summaries", _SUMMARY_SCHEMA, _DATE_KEY
        )

    @staticmethod
    def _by_date(folder: Folder, schema: str) -> StoredTable:
        return StoredTable(
            folder, f"{schema}, {_DATE_SCHEMA}", _DATE_KEY, partition_by=_DATE_KEY
        )


def backfill_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_date: date | None = None,
    last_date: date | None = None,
    days_per_step: int | None = None,
    resume: bool = False,
) -> DataFrame:
    """Reconcile archived sheets against the current catalog, write both outputs and return totals.

    Only count dates from ``first_date`` to ``last_date`` are overwritten. Their sheets share one
    query plan, so the catalog is prepared once. With ``days_per_step``, dates are processed in
    batches of that many days, so a failure loses only the current batch. With ``resume``, dates
    completed by an earlier run are skipped.
    """
    inputs = InputTables(spark, data_dir)
    tables = BackfillTables(output_folder(spark, output_dir))
    history = repartition_if_small(inputs.stock_history())
    variants = to_variants(to_catalog_lines(inputs.shop_catalog()))
    date_ranges = _split_date_range(history, first_date, last_date, days_per_step)
    if len(date_ranges) > 1:
        variants = materialize(variants)
    for start, end in date_ranges:
        completed_dates = (
            _filter_date_range(tables.summary.read(), start, end)
            .select(*_DATE_KEY)
            .distinct()
        )
        _backfill_batch(
            _filter_date_range(history, start, end),
            variants,
            tables,
            completed_dates,
            resume,
        )
    return _filter_date_range(tables.summary.read(), first_date, last_date).drop(
        *_DATE_KEY
    )


def _split_date_range(
    history: DataFrame,
    first_date: date | None,
    last_date: date | None,
    batch_days: int | None,
) -> list[tuple[date | None, date | None]]:
    """Split an inclusive date range into consecutive batches. ``None`` means unbounded."""
    if batch_days is None:
        return [(first_date, last_date)]
    dated_history = _with_count_date(_filter_date_range(history, first_date, last_date))
    min_date, max_date = dated_history.agg(
        F.min("count_date"), F.max("count_date")
    ).first()
    span_days = (max_date - min_date).days if min_date else 0
    starts = [
        min_date + timedelta(days=offset)
        for offset in range(batch_days, span_days + 1, batch_days)
    ]
    ends = [start - timedelta(days=1) for start in starts]
    return list(zip([first_date, *starts], [*ends, last_date], strict=True))


def _backfill_batch(
    history: DataFrame,
    variants: DataFrame,
    tables: BackfillTables,
    completed_dates: DataFrame,
    resume: bool,
) -> None:
    """Overwrite the dates in ``history`` and ``completed_dates``; with ``resume``, skip the latter."""
    if resume:
        history = lookup(
            _with_count_date(history), completed_dates, _DATE_KEY, "left_anti"
        ).drop(*_DATE_KEY)
    reconciled = reconcile_wide(history, variants, SNAPSHOT_KEY)
    line_counts = history.groupBy(*SNAPSHOT_KEY).agg(
        F.expr("count(DISTINCT row_ord) AS line_count")
    )
    with cached(_with_count_date(line_counts)) as snapshots, computed_outputs(
        reconciled, SNAPSHOT_KEY
    ) as outputs:
        batch_dates = snapshots.select(*_DATE_KEY).distinct()
        dates_to_replace = (
            batch_dates if resume else batch_dates.unionByName(completed_dates)
        )
        written_outputs = Outputs(
            tables.export.replace(dates_to_replace, _with_count_date(outputs.export)),
            tables.report.replace(dates_to_replace, _with_count_date(outputs.report)),
        )
        tables.summary.replace(
            dates_to_replace, written_outputs.add_totals(snapshots, SNAPSHOT_KEY)
        )


def _with_count_date(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "date(counted_at) AS count_date")


def _filter_date_range(
    df: DataFrame, first_date: date | None, last_date: date | None
) -> DataFrame:
    """Filter to an inclusive date range, comparing ``counted_at`` directly for predicate pushdown."""
    if first_date is not None:
        df = df.where(
            F.col("counted_at")
            >= timestamp_ntz_literal(datetime.combine(first_date, time.min))
        )
    if last_date is not None:
        df = df.where(
            F.col("counted_at")
            <= timestamp_ntz_literal(datetime.combine(last_date, time.max))
        )
    return df

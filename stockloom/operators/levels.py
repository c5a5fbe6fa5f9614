"""Compute SKU stock *levels* per *snapshot*, the full sheet a feed sent for one ``counted_at``.

A level is the SKU's maximum quantity, or null if any of its quantities is unparseable. Annotations
do not distinguish SKUs here. The output is sparse: rows with a level of 0 are omitted.

The history is the largest table, and unpivoting multiplies its row count by seven. It is therefore
aggregated and shuffled in wide format, with one row per *stem* (the SKU prefix shared by all sizes
of a style) and one column per SKU suffix. It is unpivoted only after the last shuffle.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.functions.quantities import (
    null_to_infinity,
    cell_quantity,
    infinity_to_null,
)
from stockloom.functions.skus import (
    SIZE_SEPARATOR,
    build_variant_sku,
    normalize_style_code,
)
from stockloom.functions.text import is_blank, sql_string_literal
from stockloom.layout import SNAPSHOT_KEY, size_columns, size_label
from stockloom.operators.joins import lookup

# Dated levels are partitioned by feed and stem, so grouping by this key needs no shuffle.
SERIES_KEY = ("feed_id", "stem", "sku")

FEED_WINDOW_SQL = "OVER (PARTITION BY feed_id ORDER BY counted_at)"

# Approximate maximum of history lines per task, to bound the sort for per-SKU time series.
LINES_PER_TASK = 200_000


def build_snapshot_calendar(history: DataFrame) -> DataFrame:
    """Return each snapshot's number, its feed's snapshot count, and the previous and next times."""
    snapshots = history.select(*SNAPSHOT_KEY).distinct()
    return snapshots.selectExpr(
        "*",
        f"row_number() {FEED_WINDOW_SQL} AS snapshot_no",
        "int(count(*) OVER (PARTITION BY feed_id)) AS snapshot_count",
        f"lag(counted_at) {FEED_WINDOW_SQL} AS previous_at",
        f"lead(counted_at) {FEED_WINDOW_SQL} AS next_at",
    )


def to_levels(history: DataFrame) -> DataFrame:
    """Return the ``quantity`` of each SKU in each snapshot."""
    return _unpivot(_aggregate_stem_levels(history), _get_sku_suffixes(history))


def to_dated_levels(history: DataFrame) -> DataFrame:
    """Return :func:`to_levels` plus :func:`build_snapshot_calendar` columns for SKU time series."""
    stems = lookup(
        _aggregate_stem_levels(history), build_snapshot_calendar(history), SNAPSHOT_KEY
    )
    return _unpivot(
        _repartition_by_stem(stems, history.count()), _get_sku_suffixes(history)
    )


def _repartition_by_stem(stems: DataFrame, line_count: int) -> DataFrame:
    """Repartition by feed and stem into partitions that stay small after unpivoting.

    Adaptive query execution would size partitions by the compressed wide rows, so it is only
    allowed to when the history is too small to fill one task per core.
    """
    num_partitions = line_count // LINES_PER_TASK + 1
    if num_partitions <= stems.sparkSession.sparkContext.defaultParallelism:
        return stems.repartition("feed_id", "stem")
    return stems.repartition(num_partitions, "feed_id", "stem")


def _get_sku_suffixes(history: DataFrame) -> list[str]:
    """Return the possible SKU suffixes: an empty one for one-size items, then one per size."""
    return [
        "",
        *(SIZE_SEPARATOR + size_label(size) for size in size_columns(history.columns)),
    ]


def _aggregate_stem_levels(history: DataFrame) -> DataFrame:
    """Aggregate to one row per snapshot and stem, with the maximum quantity per suffix, if any.

    Each line yields one row for its sizes and one for its one-size cell. The latter is assigned to
    the suffix of its style: a one-size ``AB-S`` is the same SKU as size S of ``AB``.
    """
    suffixes = _get_sku_suffixes(history)
    suffix_indices = range(len(suffixes))
    has_sizes = is_blank("size_f")
    size_quantities = {
        f"count_{index}": F.when(has_sizes, null_to_infinity(cell_quantity(size)))
        for index, size in enumerate(size_columns(history.columns), 1)
    }
    lines = history.where("style_no != ''").withColumns(
        {
            "style": normalize_style_code("style_no"),
            "sized": F.upper(build_variant_sku("style_no", F.lit(""))),
            "count_0": null_to_infinity(cell_quantity("size_f")),
            **size_quantities,
        }
    )
    style_suffix = F.regexp_extract(
        "style", rf"(?:{'|'.join(map(re.escape, suffixes[1:]))})\z", 0
    )
    sized_exprs = ["left(sized, length(sized) - 1)", "NULL", *size_quantities]
    one_size_exprs = [
        "left(style, length(style) - length(ending))",
        *(
            f"if(ending = {sql_string_literal(suffix)}, count_0, NULL)"
            for suffix in suffixes
        ),
    ]
    rank_columns = ", ".join(f"rank_{index}" for index in suffix_indices)
    return (
        lines.withColumn("ending", style_suffix)
        .selectExpr(
            *SNAPSHOT_KEY,
            f"stack(2, {', '.join(sized_exprs + one_size_exprs)}) AS (stem, {rank_columns})",
        )
        .groupBy(*SNAPSHOT_KEY, "stem")
        .agg(
            *(F.expr(f"max(rank_{index}) AS rank_{index}") for index in suffix_indices)
        )
    )


def _unpivot(stems: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    id_columns = [name for name in stems.columns if not name.startswith("rank_")]
    stack_args = ", ".join(
        f"{sql_string_literal(suffix)}, rank_{index}"
        for index, suffix in enumerate(suffixes)
    )
    return (
        stems.selectExpr(
            *id_columns, f"stack({len(suffixes)}, {stack_args}) AS (ending, rank)"
        )
        .where("rank != 0 AND (stem != '' OR ending != '')")
        .withColumns(
            {"sku": F.concat("stem", "ending"), "quantity": infinity_to_null("rank")}
        )
        .drop("ending", "rank")
    )

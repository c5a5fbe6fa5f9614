"""Reconcile many sheets per feed in wide format, to avoid shuffling one row per size.

A SKU is split into a *stem* and a *suffix*, which is either a hyphen plus a size or empty. Sheets
and catalogs are both aggregated to one row per stem, with one column (slot) per suffix, and are
unpivoted only after the join. SKUs with the same stem share a parent, so at most one of them
receives one-size stock.

Sheets and catalog listings are co-partitioned by stem, so the join needs no additional shuffle.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.functions.quantities import (
    null_to_infinity,
    cell_quantity,
    infinity_to_null,
)
from stockloom.functions.skus import (
    SIZE_SEPARATOR,
    build_variant_sku,
    derive_parent_sku,
    extract_size_suffix,
)
from stockloom.functions.text import is_blank, quoted, sql_string_literal
from stockloom.layout import OPTION_COLUMNS, PARENT_KEY, size_columns, size_label
from stockloom.operators.catalog import with_match_keys
from stockloom.operators.matching import match_indicator, build_one_size_lookup
from stockloom.operators.reshape import filter_sized_styles

# Suffixes are alphanumeric after the separator. The rest of a size label belongs to the stem.
_STEM_SUFFIX_PATTERN = re.compile(rf"(.*?)((?:{SIZE_SEPARATOR}[A-Z0-9]+)?)", re.DOTALL)

# Maps each size column to the (stem extension, suffix) that its SKUs append to the style number.
_SizeSlotMap = Mapping[str, tuple[str, str]]

_STEM_KEY = ["feed_id", "stem"]


def reconcile_wide(
    sheets: DataFrame, variants: DataFrame, sheet_key: Sequence[str]
) -> DataFrame:
    """Return the rows of :func:`~stockloom.operators.matching.reconcile` that have a SKU, per sheet.

    The result has the export columns and ``source_data``, but does not identify which source line
    was kept.
    """
    size_slots = {
        size_col: _STEM_SUFFIX_PATTERN.fullmatch(
            SIZE_SEPARATOR + size_label(size_col).rstrip()
        ).groups()
        for size_col in size_columns(sheets.columns)
    }
    suffixes = sorted({"", *(suffix for _, suffix in size_slots.values())})
    lines = sheets.where("style_no != ''")
    one_size_ranks = _split_sku_suffix(
        _compute_one_size_ranks(lines, variants, sheet_key), suffixes, "target"
    )
    targets_sheet_size = F.col("target").isin(
        [suffix for extension, suffix in size_slots.values() if not extension]
    )
    one_size_ranks = one_size_ranks.where(
        ~(targets_sheet_size & F.expr("stem <=> outranked_in"))
    ).drop("outranked_in")
    sized_ranks = _compute_sized_ranks(lines, size_slots, suffixes, sheet_key)
    stock = _aggregate_stock_by_stem(sized_ranks, one_size_ranks, suffixes, sheet_key)
    stack_args_sql = ", ".join(
        f"{sql_string_literal(suffix)}, rank_{slot}, listing_{slot}"
        for slot, suffix in enumerate(suffixes)
    )
    return (
        stock.join(
            _pivot_variants_by_stem(variants, suffixes).hint("merge"), _STEM_KEY, "left"
        )
        .withColumn("parent_sku", derive_parent_sku("stem"))
        .selectExpr(
            "*",
            f"stack({len(suffixes)}, {stack_args_sql}) AS (ending, sized_rank, listing)",
        )
        .withColumn("one_size_rank", F.expr("if(target = ending, one_size_rank, NULL)"))
        .withColumn("rank", F.greatest("sized_rank", "one_size_rank"))
        .where("rank IS NOT NULL")
        .withColumn("sku", F.concat("stem", "ending"))
        .withColumn(
            "wholesaler_sku", F.expr("if(rank = sized_rank, sku, wholesaler_sku)")
        )
        .withColumn("quantity", infinity_to_null("rank"))
        .select(
            *sheet_key, "sku", "wholesaler_sku", "quantity", "listing.*", "parent_sku"
        )
        .transform(match_indicator)
    )


def _aggregate_stock_by_stem(
    sized_ranks: DataFrame,
    one_size_ranks: DataFrame,
    suffixes: Sequence[str],
    sheet_key: Sequence[str],
) -> DataFrame:
    """Return one row per sheet and stem, with each slot's highest rank and any one-size count."""
    rank_cols = [f"rank_{slot}" for slot in range(len(suffixes))]
    agg_cols = [*rank_cols, "one_size_rank", "target", "wholesaler_sku"]
    return (
        sized_ranks.unionByName(one_size_ranks, allowMissingColumns=True)
        .repartition(*_STEM_KEY)
        .groupBy(*dict.fromkeys([*_STEM_KEY, *sheet_key]))
        .agg(*(F.max(name).alias(name) for name in agg_cols))
    )


def _compute_sized_ranks(
    lines: DataFrame,
    size_slots: _SizeSlotMap,
    suffixes: Sequence[str],
    sheet_key: Sequence[str],
) -> DataFrame:
    """Return one row per line and stem, with each size's quantity rank in its slot."""

    def build_stem_struct(extension: str) -> Column:
        col_by_suffix = {
            suffix: size_col
            for size_col, (size_extension, suffix) in size_slots.items()
            if size_extension == extension
        }
        ranks = (
            (
                null_to_infinity(cell_quantity(col_by_suffix[s]))
                if s in col_by_suffix
                else F.lit(None)
            )
            for s in suffixes
        )
        return F.struct(
            F.expr(
                f"left(style_no, length(style_no) - 1) || {sql_string_literal(extension)} AS stem"
            ),
            *(
                rank.cast("double").alias(f"rank_{slot}")
                for slot, rank in enumerate(ranks)
            ),
        )

    extensions = sorted({"", *(extension for extension, _ in size_slots.values())})
    return (
        filter_sized_styles(lines)
        .withColumn("style_no", F.upper(build_variant_sku("style_no", F.lit(""))))
        .select(
            *sheet_key, F.inline_outer(F.array(*map(build_stem_struct, extensions)))
        )
    )


def _compute_one_size_ranks(
    lines: DataFrame, variants: DataFrame, sheet_key: Sequence[str]
) -> DataFrame:
    """Return the top-ranked one-size count per sheet and listed product, with its target ``sku``.

    Most are blank cells on lines with no negative size quantities. These can never outrank the
    line's sized counts, so ``outranked_in`` records the stem of those sizes for pruning.
    """
    concatenated_sizes = F.concat_ws("", *map(quoted, size_columns(lines.columns)))
    keyed_lines = with_match_keys(lines.withColumn("sku", F.col("style_no")))
    is_parent_sku = F.upper("style_no") == F.col("parent_sku")
    cell = F.struct(
        (-null_to_infinity(cell_quantity("size_f"))).alias("behind"),
        "row_ord",
        F.nullif("sku", "parent_sku").alias("style"),
        (is_parent_sku & is_blank("size_f") & ~concatenated_sizes.contains("-")).alias(
            "outranked"
        ),
    )
    cells = keyed_lines.select(*sheet_key, "parent_sku", cell.alias("cell"), "style_no")

    def select_top_cells(df: DataFrame) -> DataFrame:
        group_key = dict.fromkeys([*PARENT_KEY, *sheet_key])
        return df.groupBy(*group_key).agg(F.min("cell").alias("cell"))

    # Any number of hyphenated styles can share a product, so pre-aggregate them to limit skew.
    has_separator = F.col("style_no").contains(SIZE_SEPARATOR)
    pre_aggregated = select_top_cells(cells.where(has_separator)).unionByName(
        cells.where(~has_separator).drop("style_no")
    )
    top_cells = select_top_cells(pre_aggregated.repartition(*PARENT_KEY))
    return top_cells.join(
        build_one_size_lookup(variants).hint("merge"), list(PARENT_KEY)
    ).selectExpr(
        *sheet_key,
        "sku",
        "-cell.behind AS one_size_rank",
        "coalesce(cell.style, parent_sku) AS wholesaler_sku",
        "if(cell.outranked, parent_sku, NULL) AS outranked_in",
    )


def _pivot_variants_by_stem(variants: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Pivot to one row per feed and stem, with each suffix's first variant in its slot."""
    listing_sql = (
        f"struct(row_ord AS catalog_row_ord, {', '.join(OPTION_COLUMNS)}, handle)"
    )
    first_listing_aggs = (
        F.expr(
            f"min(if(ending = {sql_string_literal(suffix)}, {listing_sql}, NULL)) AS listing_{slot}"
        )
        for slot, suffix in enumerate(suffixes)
    )
    return (
        _split_sku_suffix(variants, suffixes, "ending")
        .groupBy(*_STEM_KEY)
        .agg(*first_listing_aggs)
    )


def _split_sku_suffix(
    df: DataFrame, suffixes: Sequence[str], suffix_col: str
) -> DataFrame:
    """Replace ``sku`` with a ``stem`` column and a suffix column named by ``suffix_col``."""
    suffix = F.right("sku", F.length(extract_size_suffix("sku")) + 1)
    with_suffix = df.withColumn(
        suffix_col, F.when(suffix.isin(*suffixes), suffix).otherwise("")
    )
    return with_suffix.withColumn(
        "stem", F.expr(f"left(sku, length(sku) - length({suffix_col}))")
    ).drop("sku")

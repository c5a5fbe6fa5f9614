"""DuckDB SQL equivalents of the queries in :mod:`stockloom.plans.sizes`."""

from stockloom.functions.duckdb_sql import style, units
from stockloom.plans.export_sql import LONG_STOCK_SQL, RECONCILED_SQL

_SIZE_LABELS = {
    "size_f": "SIZE F",
    "xs": "XS",
    "s": "S",
    "m": "M",
    "l": "L",
    "xl": "XL",
    "xxl": "XXL",
}
_SIZE_COUNTS_SQL = ", ".join(f"""
    if(
        bool_or(size_label = '{label}' AND quantity IS NULL),
        NULL,
        coalesce(max(quantity) FILTER (size_label = '{label}'), 0)
    ) AS {name}
    """ for name, label in _SIZE_LABELS.items())

CLEAN_STOCK_SHEET_SQL = f"""
SELECT *, coalesce(list_sum([size_f, xs, s, m, l, xl, xxl]), 0) AS total
FROM (
    SELECT feed_id, {style("style_no")} AS style, count(DISTINCT row_ord) AS line_count,
        bool_or(NOT one_size) AS sized, {_SIZE_COUNTS_SQL}
    FROM ({LONG_STOCK_SQL}) WHERE style != '' GROUP BY ALL
)
"""

SIZE_AVAILABILITY_SQL = f"""
SELECT *, units / nullif(sum(units) OVER (PARTITION BY wholesaler_id), 0) AS unit_share
FROM (
    SELECT wholesaler_id, size_label, count(*) AS sku_count,
        count(*) FILTER (quantity > 0) AS in_stock_skus,
        count(*) - count(quantity) AS unreadable_skus,
        {units()} AS units, {units("NOT exported")} AS unlisted_units
    FROM ({RECONCILED_SQL}) LEFT JOIN feeds USING (feed_id) WHERE NOT one_size GROUP BY ALL
)
"""

BROKEN_SIZE_RUNS_SQL = f"""
WITH sizes AS (
    SELECT feed_id, style, unnest(range(6)) AS place, unnest([xs, s, m, l, xl, xxl]) AS quantity,
        unnest(['XS', 'S', 'M', 'L', 'XL', 'XXL']) AS size_label
    FROM ({CLEAN_STOCK_SHEET_SQL})
), runs AS (
    SELECT feed_id, style, min(place) AS smallest, max(place) AS largest, sum(quantity) AS units,
        arg_min(size_label, place) AS smallest_size, arg_max(size_label, place) AS largest_size
    FROM sizes WHERE quantity > 0 GROUP BY ALL
)
SELECT feed_id, style, smallest_size, largest_size, list(size_label ORDER BY place) AS gaps, units
FROM runs JOIN sizes USING (feed_id, style)
WHERE quantity <= 0 AND place BETWEEN smallest AND largest
GROUP BY ALL
"""

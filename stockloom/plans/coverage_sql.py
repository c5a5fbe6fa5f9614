"""DuckDB reference queries that compute exact results for :mod:`stockloom.plans.coverage`."""

from stockloom.functions.duckdb_sql import units
from stockloom.plans.export_sql import (
    CATALOG_VARIANTS_SQL,
    MISSING_REPORT_SQL,
    RECONCILED_SQL,
)

MATCH_RATE_ROLLUP_SQL = f"""
SELECT ['feed', 'wholesaler', 'all'][1 + grouping(wholesaler_id) + grouping(feed_id)] AS grain,
    wholesaler_id, feed_id, count(*) FILTER (exported) AS exported_skus,
    count(*) FILTER (reported AND missing_type = 'SIZE') AS missing_sizes,
    count(*) FILTER (reported AND missing_type = 'SKU') AS missing_skus,
    {units("exported")} AS exported_units, {units("reported")} AS missing_units,
    exported_units / nullif(exported_units + missing_units, 0) AS sellable_share
FROM ({RECONCILED_SQL}) LEFT JOIN feeds USING (feed_id)
WHERE exported OR reported
GROUP BY ROLLUP (wholesaler_id, feed_id)
"""

TOP_MISSING_PRODUCTS_SQL = f"""
SELECT feed_id, (row_number() OVER best_first)::INT AS place, parent_sku, missing_type, sku_count,
    units, sum(units) OVER best_first / sum(units) OVER (PARTITION BY feed_id) AS running_share
FROM (
    SELECT feed_id, parent_sku, missing_type, count(*) AS sku_count, sum(quantity) AS units
    FROM ({MISSING_REPORT_SQL}) GROUP BY ALL
)
WINDOW best_first AS (PARTITION BY feed_id ORDER BY units DESC, parent_sku)
QUALIFY place <= 10
"""

WHOLESALER_LISTING_GAPS_SQL = f"""
WITH listed AS (FROM ({CATALOG_VARIANTS_SQL}) JOIN feeds USING (feed_id))
SELECT gap.*,
    (
        SELECT count(DISTINCT feed_id) FROM listed
        WHERE listed.wholesaler_id = gap.wholesaler_id AND listed.parent_sku = gap.parent_sku
    ) AS feeds_listing,
    (
        SELECT title FROM listed
        WHERE listed.wholesaler_id = gap.wholesaler_id AND listed.parent_sku = gap.parent_sku
            AND title != ''
        GROUP BY title ORDER BY count(DISTINCT feed_id) DESC, title LIMIT 1
    ) AS common_title
FROM (
    SELECT wholesaler_id, parent_sku, count(DISTINCT feed_id) AS feeds_missing,
        sum(quantity) AS missing_units
    FROM ({MISSING_REPORT_SQL}) JOIN feeds USING (feed_id)
    WHERE missing_type = 'SKU' AND wholesaler_id IS NOT NULL
    GROUP BY ALL
) gap
"""

# Exact Jaccard similarity of every pair of feeds that share at least one product.
CATALOG_SIMILARITIES_SQL = f"""
WITH ranges AS (
    SELECT *, count(*) OVER (PARTITION BY feed_id) AS parents
    FROM (SELECT DISTINCT feed_id, parent_sku FROM ({CATALOG_VARIANTS_SQL}) WHERE parent_sku != '')
)
SELECT a.feed_id AS feed_a, b.feed_id AS feed_b, a.parents AS parents_a, b.parents AS parents_b,
    count(*) / (a.parents + b.parents - count(*)) AS similarity
FROM ranges a JOIN ranges b ON a.parent_sku = b.parent_sku AND a.feed_id < b.feed_id
GROUP BY a.feed_id, b.feed_id, a.parents, b.parents
"""

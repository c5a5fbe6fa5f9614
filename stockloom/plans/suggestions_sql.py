"""DuckDB SQL equivalents of the queries in :mod:`stockloom.plans.suggestions`."""

from stockloom.functions.duckdb_sql import normalize_sku_sql, strip_annotation_sql
from stockloom.plans.export_sql import (
    CATALOG_VARIANTS_SQL,
    INVENTORY_EXPORT_SQL,
    MISSING_REPORT_SQL,
)

_LOOSE_SKU_EXPR = (
    rf"regexp_replace({strip_annotation_sql('sku')}, '[^\pL\pN]', '', 'g')"
)


def _to_single_byte_sql(column: str) -> str:
    """Build SQL that re-encodes ``column`` with one byte per character.

    DuckDB computes edit distance in bytes, so each character is encoded as the position of its
    first occurrence in the concatenated pair of SKUs.
    """
    encoded_char = "chr(instr(parent_sku || suggested_parent, c)::INT)"
    return f"array_to_string([{encoded_char} FOR c IN string_split({column}, '')], '')"


LOOSE_SKU_MATCHES_SQL = f"""
SELECT feed_id, report.sku, quantity, arg_min(v.sku, row_ord) AS suggested_sku,
    arg_min(handle, row_ord) AS handle, count(DISTINCT v.sku) AS candidate_count
FROM (SELECT *, {_LOOSE_SKU_EXPR} AS form FROM ({MISSING_REPORT_SQL})) report
JOIN (SELECT *, {_LOOSE_SKU_EXPR} AS form FROM ({CATALOG_VARIANTS_SQL})) v USING (feed_id, form)
WHERE form != ''
GROUP BY ALL
"""

NEAR_PARENT_SUGGESTIONS_SQL = f"""
WITH pairs AS (
    SELECT *,
        levenshtein({_to_single_byte_sql("parent_sku")}, {_to_single_byte_sql("suggested_parent")})::INT
            AS distance
    FROM (
        SELECT DISTINCT feed_id, parent_sku FROM ({MISSING_REPORT_SQL})
        WHERE missing_type = 'SKU' AND parent_sku != ''
    )
    JOIN (
        SELECT feed_id, parent_sku AS suggested_parent FROM ({CATALOG_VARIANTS_SQL})
        EXCEPT SELECT feed_id, parent_sku FROM ({INVENTORY_EXPORT_SQL})
    ) USING (feed_id)
    WHERE suggested_parent != '' AND abs(length(parent_sku) - length(suggested_parent)) <= 2
)
SELECT feed_id, parent_sku, (row_number() OVER nearest_first)::INT AS place, suggested_parent,
    distance
FROM pairs WHERE distance <= 2
WINDOW nearest_first AS (PARTITION BY feed_id, parent_sku ORDER BY distance, suggested_parent)
QUALIFY place <= 3
"""

DRAFT_MISSING_VARIANTS_SQL = f"""
WITH variants AS ({CATALOG_VARIANTS_SQL})
SELECT feed_id, report.sku, handle,
    (
        SELECT coalesce(arg_min(title, row_ord), '') FROM variants v
        WHERE v.feed_id = model.feed_id AND v.parent_sku = model.parent_sku
            AND v.handle = model.handle AND v.title != ''
    ) AS title,
    CASE 'SIZE'
        WHEN {normalize_sku_sql("option1_name")} THEN 1
        WHEN {normalize_sku_sql("option2_name")} THEN 2
        WHEN {normalize_sku_sql("option3_name")} THEN 3
    END AS size_option,
    string_split(report.sku, '-')[-1] AS size_label, quantity
FROM ({MISSING_REPORT_SQL}) report
JOIN (
    FROM variants QUALIFY row_ord = min(row_ord) OVER (PARTITION BY feed_id, parent_sku)
) model USING (feed_id, parent_sku)
WHERE missing_type = 'SIZE'
"""

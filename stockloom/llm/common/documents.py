"""Projections of a documents table that isolate operators from its other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Replaces null ids so that those documents sort last.
NULL_ID_SENTINEL = 2**63 - 1

# Composite key that sorts by id and distinguishes different texts with a duplicate or null id.
DOCUMENT_KEY = ["origin", "variant"]


def select_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (nulls replaced with empty strings) and ``extra_columns``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_columns
    )


def document_key_columns() -> list[Column]:
    """Return the column expressions for :data:`DOCUMENT_KEY`, which are never null."""
    non_null_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return [non_null_id.alias("origin"), F.xxhash64("text").alias("variant")]


def pack_row_struct(documents: DataFrame, without: str | None = None) -> Column:
    """Pack all columns except ``without`` into a struct named ``row``, escaping their names."""
    escaped_names = [
        name.replace("`", "``") for name in documents.columns if name != without
    ]
    return F.struct(*(f"`{name}`" for name in escaped_names)).alias("row")

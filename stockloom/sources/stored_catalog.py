"""The persisted catalog table that edits are merged into."""

from pyspark.sql import DataFrame

from stockloom.layout import CATALOG_COLUMNS, LINE_KEY
from stockloom.operators.edits import EDIT_ORDER, as_edits, newer_rows
from stockloom.operators.key_sets import KeySet
from stockloom.sources.folders import Folder
from stockloom.sources.inputs import CATALOG_CELL_SCHEMA
from stockloom.sources.stored_table import StoredTable

_SCHEMA = (
    f"feed_id long, row_ord long, {CATALOG_CELL_SCHEMA}, is_delete boolean, "
    "edited_at timestamp_ntz, edit_id long"
)


class CatalogStore:
    """The ``catalog`` table in a job's output folder.

    Stores the latest edit for each line and keeps deletes as tombstones, so a late-arriving older
    edit can neither overwrite a newer one nor restore a deleted line.
    """

    def __init__(self, folder: Folder) -> None:
        self.table = StoredTable(folder / "catalog", _SCHEMA, LINE_KEY, clustered=True)

    def adopt(self, catalog: DataFrame) -> None:
        """Initialize the table from ``catalog`` if it does not exist yet."""
        if not self.table.exists():
            self.table.overwrite(as_edits(catalog))

    def merge(self, edits: DataFrame) -> KeySet:
        """Upsert edits and return the keys of their feeds. Idempotent and order-independent.

        Only the affected feeds are read, and only changed lines are written.
        """
        feed_keys = KeySet.of(edits)
        self.table.upsert(
            newer_rows(edits, self.table.read(feed_keys), LINE_KEY, EDIT_ORDER)
        )
        return feed_keys

    def lines(self, feed_keys: KeySet | None = None) -> DataFrame:
        """Return the non-deleted lines, each with its ``last_edit_id`` (null if never edited)."""
        active_df = self.table.read(feed_keys).where("NOT is_delete")
        return active_df.selectExpr(
            *LINE_KEY, *CATALOG_COLUMNS, "edit_id AS last_edit_id"
        )

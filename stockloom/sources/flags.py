"""Track which refresh requests are pending and which have been acknowledged in an output folder."""

from datetime import datetime

from pyspark.sql import DataFrame

from stockloom.functions.times import timestamp_ntz_literal
from stockloom.operators.groups import last_per_group
from stockloom.operators.requests import WRITE_ORDER, get_pending_requests
from stockloom.sources.folders import Folder
from stockloom.sources.scratch import materialize
from stockloom.sources.stored_table import StoredTable

_SCHEMA = (
    "request_id long, feed_id long, set_at timestamp_ntz, cleared_at timestamp_ntz"
)


class RefreshFlagStore:
    """The ``acknowledged_requests`` table in a job's output folder.

    An acknowledgement clears a feed's refresh flag. It references the served request by ID, so it
    can never mask a newer request.
    """

    def __init__(self, folder: Folder) -> None:
        self.table = StoredTable(
            folder / "acknowledged_requests", _SCHEMA, ["request_id"], clustered=True
        )

    def pending(self, flag_writes: DataFrame) -> DataFrame:
        """Return each feed's latest flag write if it is an unacknowledged request."""
        pending_df = materialize(get_pending_requests(flag_writes))
        return (
            materialize(self.table.not_stored(pending_df))
            if self.table.exists()
            else pending_df
        )

    def clear(self, requests: DataFrame, now: datetime) -> None:
        """Acknowledge requests as served."""
        self.table.append(requests.withColumn("cleared_at", timestamp_ntz_literal(now)))

    def clearings(self) -> DataFrame:
        """Return the latest request served by each refresh, per ``feed_id`` and ``cleared_at``."""
        return last_per_group(self.table.read(), ["feed_id", "cleared_at"], WRITE_ORDER)

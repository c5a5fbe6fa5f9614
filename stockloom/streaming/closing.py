"""Filter late rows out of a stream and store them in a side table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockloom.functions.times import arrived_late, timestamp_ntz_literal
from stockloom.sources.folders import Folder
from stockloom.sources.scratch import cached
from stockloom.sources.stored_table import StoredTable
from stockloom.streaming.runner import get_max_timestamp


class HorizonState:
    """Track a monitor's rejected rows and its *horizon*, the time before which results are final.

    Unlike a Spark watermark, this never drops rows silently. A rejected row's ``reason`` is
    ``late`` if it took longer than ``allowed_delay`` to arrive. It is ``closed`` if it arrived on
    time but precedes the horizon, as happens with redeliveries and out-of-order files.
    """

    def __init__(
        self,
        rejected_folder: Folder,
        schema: StructType,
        id_column: str,
        time_column: str,
        allowed_delay: timedelta,
    ) -> None:
        rejected_schema = StructType(list(schema)).add("reason", "string")
        self.aside = StoredTable(
            rejected_folder, rejected_schema, [id_column], clustered=True
        )
        self._progress = StoredTable(
            rejected_folder.parent / f"{rejected_folder.name}_horizon",
            "horizon timestamp_ntz",
        )
        self._time_column = time_column
        self._delay = allowed_delay

    def admit(self, batch_df: DataFrame, label: str) -> tuple[DataFrame, datetime]:
        """Store the batch's rejected rows and return the accepted rows with the new horizon."""
        horizon = get_max_timestamp(self._progress.read(), "horizon") or datetime.min
        reason = F.when(arrived_late(self._time_column, self._delay), "late").when(
            F.col(self._time_column) < timestamp_ntz_literal(horizon), "closed"
        )
        with cached(
            batch_df.withColumn("reason", reason).dropna(subset="reason").distinct()
        ) as rejected_df:
            self.aside.append(self.aside.not_stored(rejected_df), label)
        if max_received_at := get_max_timestamp(batch_df, "received_at"):
            horizon = max(horizon, max_received_at - self._delay)
        return batch_df.where(reason.isNull()), horizon

    def advance(self, horizon: datetime, label: str | None = None) -> None:
        """Persist ``horizon``, marking everything before it as final."""
        single_row_df = self.aside.folder.spark.range(1, numPartitions=1)
        self._progress.overwrite(
            single_row_df.withColumn("horizon", timestamp_ntz_literal(horizon)), label
        )

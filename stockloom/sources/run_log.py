"""Read and write the persisted run log."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from stockloom.operators.joins import of_feeds
from stockloom.operators.key_sets import KeySet
from stockloom.operators.runs import (
    RUN_STARTED,
    STAGES,
    log_time,
    get_next_runs,
    build_stage_entries,
)
from stockloom.sources.folders import Folder
from stockloom.sources.inputs import SCHEMAS, InputTables
from stockloom.sources.scratch import cached
from stockloom.sources.stored_table import StoredTable

Clock = Callable[[], datetime]


@dataclass
class RunBatch:
    """A batch of feed runs that started together, identified by their first log entries."""

    table: StoredTable
    first_entries: DataFrame
    clock: Clock
    label: str | None
    later_times: list[datetime]

    def job_keys(self) -> DataFrame:
        """Return the ``job_key`` of each feed."""
        return self.first_entries.select("feed_id", "job_key")

    def continue_with(self, feeds: DataFrame) -> None:
        """Restrict further logging to ``feeds``, dropping the feeds whose runs have failed."""
        self.first_entries = of_feeds(self.first_entries, feeds)

    def reach(self, stage: str) -> None:
        """Log ``stage`` for all runs, along with any earlier stages not yet logged."""
        first_index = len(self.later_times) + 1
        last_index = STAGES.index(stage)
        self.later_times += [self.clock() for _ in range(first_index, last_index + 1)]
        entries = build_stage_entries(self.first_entries, self.later_times, first_index)
        self.table.append(entries, self.label and f"{self.label}-stage-{last_index}")


class RunLog:
    """The ``run_log`` table in a job's output folder, initialized from the input run log."""

    def __init__(self, folder: Folder, inputs: InputTables) -> None:
        self.table = StoredTable(folder / "run_log", SCHEMAS["run_log"], clustered=True)
        self._inputs = inputs

    def read(self, feed_keys: KeySet | None = None) -> DataFrame:
        """Read the log entries, optionally filtered to ``feed_keys``."""
        if not self.table.exists():
            self.table.overwrite(self._inputs.optional_table("run_log"))
        return self.table.read(feed_keys)

    def start_runs(
        self,
        feeds: DataFrame,
        feed_keys: KeySet,
        clock: Clock,
        label: str | None = None,
        up_to: str = RUN_STARTED,
    ) -> RunBatch:
        """Log a new run through stage ``up_to`` for each of ``feeds``, whose IDs are ``feed_keys``.

        If a feed's job key resets, its history is cleared in the same write.
        """
        start_time, *stage_times = (clock() for _ in range(STAGES.index(up_to) + 1))
        next_runs = get_next_runs(feeds, self.read(feed_keys)).withColumn(
            "start_time", log_time(start_time)
        )
        with cached(next_runs) as runs:
            entries = self.table.replace(
                runs.where("clears_log"), build_stage_entries(runs, stage_times), label
            )
        return RunBatch(
            self.table,
            entries.where(f"message = '{RUN_STARTED}'"),
            clock,
            label,
            stage_times,
        )

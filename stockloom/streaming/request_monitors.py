"""Monitor the stream of refresh flag writes, which arrive in ``received_at`` order."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.functions.times import timestamp_ntz_literal
from stockloom.operators.requests import (
    PAUSE_BETWEEN_RUNS,
    RUN_TIMEOUT,
    is_clearing,
    is_request,
    sessionize_requests,
    filter_unanswered_requests,
)
from stockloom.sources.flags import RefreshFlagStore
from stockloom.sources.folders import Folder
from stockloom.sources.inputs import SCHEMAS, InputTables
from stockloom.sources.loads import one_commit
from stockloom.sources.scratch import cached, output_folder
from stockloom.sources.stored_table import StoredTable
from stockloom.streaming.closing import HorizonState
from stockloom.streaming.runner import (
    DEFAULT_STREAM_CONFIG,
    StreamConfig,
    read_stream,
    run_stream,
)

# A flag write is late if it arrives more than this long after its event time.
ALLOWED_DELAY = timedelta(hours=1)

# Worst case: a request that just missed a run waits for the full pause plus the next run.
RESPONSE_TIMEOUT = PAUSE_BETWEEN_RUNS + RUN_TIMEOUT

_WRITE_SCHEMA = SCHEMAS["refresh_requests"]
_BURST_SCHEMA = (
    "feed_id long, started_at timestamp_ntz, ended_at timestamp_ntz, first_request_id long, "
    "request_count long"
)
_ALERT_SCHEMA = (
    "request_id long, feed_id long, set_at timestamp_ntz, deadline_at timestamp_ntz"
)


def stream_request_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Sessionize repeated refresh requests into bursts, each of which needs only one run.

    A burst is closed once no on-time request can extend it. The result includes both closed and
    open bursts.
    """
    folder = output_folder(spark, output_dir)
    closed_bursts = StoredTable(folder / "closed_bursts", _BURST_SCHEMA)
    open_bursts = StoredTable(folder / "open_bursts", _BURST_SCHEMA)

    def update_bursts(flag_writes: DataFrame, horizon: Column, label: str) -> None:
        merged_bursts = sessionize_requests(
            flag_writes.where(is_request()), open_bursts.read(), PAUSE_BETWEEN_RUNS
        )
        is_closed = F.col("ended_at") + F.lit(PAUSE_BETWEEN_RUNS) < horizon
        with cached(merged_bursts) as bursts:
            closed_bursts.append(bursts.where(is_closed), label)
            open_bursts.overwrite(bursts.where(~is_closed), label)

    _run_flag_monitor(
        InputTables(spark, data_dir), update_bursts, folder, "request_bursts", pace
    )
    return closed_bursts.read().unionByName(open_bursts.read())


def stream_unanswered_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamConfig = DEFAULT_STREAM_CONFIG,
    end_of_input: bool = False,
) -> DataFrame:
    """Emit an alert for each request not cleared by its deadline, which indicates a stalled job.

    A refresh in the same ``output_dir`` also clears a request. An alert is persisted once no clear
    event can still arrive on time, or when ``end_of_input`` is set. The result always includes the
    requests that are still open.
    """
    folder = output_folder(spark, output_dir)
    alerts = StoredTable(folder / "unanswered_requests", _ALERT_SCHEMA)
    pending_writes = StoredTable(folder / "undecided_flag_writes", _WRITE_SCHEMA)
    deadline = F.col("set_at") + F.lit(RESPONSE_TIMEOUT)

    def update_alerts(flag_writes: DataFrame, horizon: Column, label: str) -> None:
        combined_writes = flag_writes.unionByName(pending_writes.read())
        with cached(
            _find_unanswered_requests(combined_writes, RefreshFlagStore(folder))
        ) as unanswered:
            overdue = unanswered.where(deadline < horizon)
            alerts.append(overdue.withColumn("deadline_at", deadline), label)
            # Retain recent clear events, which may match a request that has not arrived yet.
            recent_clears = combined_writes.where(
                is_clearing() & (F.col("set_at") >= horizon)
            )
            pending_writes.overwrite(
                unanswered.where(deadline >= horizon).unionByName(recent_clears), label
            )

    _run_flag_monitor(
        InputTables(spark, data_dir), update_alerts, folder, "unanswered_requests", pace
    )
    open_requests = _find_unanswered_requests(
        pending_writes.read(), RefreshFlagStore(folder)
    )
    open_alerts = open_requests.select(
        "request_id", "feed_id", "set_at", deadline.alias("deadline_at")
    )
    result = alerts.read().unionByName(open_alerts)
    if end_of_input:
        with one_commit(folder):
            alerts.append(open_alerts)
            pending_writes.overwrite(pending_writes.no_rows())
    return result


def _find_unanswered_requests(
    flag_writes: DataFrame, flag_store: RefreshFlagStore
) -> DataFrame:
    """Return the requests in ``flag_writes`` not cleared in time by another write or a refresh."""
    requests = flag_writes.where(is_request())
    clear_events = flag_writes.where(is_clearing()).select("feed_id", "set_at")
    if flag_store.table.exists() and (
        min_set_at := requests.agg(F.min("set_at")).first()[0]
    ):
        acknowledged = flag_store.table.read().where(
            F.col("cleared_at") >= timestamp_ntz_literal(min_set_at)
        )
        clear_events = clear_events.union(acknowledged.select("feed_id", "cleared_at"))
    return filter_unanswered_requests(requests, clear_events, RESPONSE_TIMEOUT)


def _run_flag_monitor(
    inputs: InputTables,
    update_fn: Callable[[DataFrame, Column, str], None],
    folder: Folder,
    name: str,
    stream_config: StreamConfig,
) -> None:
    """Pass deduplicated, on-time flag writes to ``update_fn`` and store late ones separately.

    ``update_fn`` also receives the *horizon*: no write with an earlier event time can still arrive
    on time. Deduplication state is retained only back to the horizon.
    """
    stream_df = read_stream(inputs, "refresh_requests", stream_config)
    late_writes_folder = folder / f"{name}_late_writes"
    horizon_state = HorizonState(
        late_writes_folder, stream_df.schema, "request_id", "set_at", ALLOWED_DELAY
    )
    recent_writes = StoredTable(folder / f"{name}_recent_writes", _WRITE_SCHEMA)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        accepted_writes, horizon = horizon_state.admit(batch_df, label)
        seen_writes = recent_writes.read()
        with cached(
            accepted_writes.distinct().join(seen_writes, "request_id", "left_anti")
        ) as new_writes:
            update_fn(new_writes, timestamp_ntz_literal(horizon), label)
            is_recent = F.col("set_at") >= timestamp_ntz_literal(horizon)
            recent_writes.overwrite(
                seen_writes.unionByName(new_writes).where(is_recent), label
            )
        horizon_state.advance(horizon, label)

    run_stream(stream_df, process_batch, folder, name, stream_config)

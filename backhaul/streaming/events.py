"""Weekly event counts, emitted once when their event-time window closes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from backhaul.functions.dates import MICROS_PER_DAY, from_micros, to_micros
from backhaul.functions.sql import flag, aliased_columns, with_sql_columns
from backhaul.runtime import checkpoint, session_with, create_local_df
from backhaul.sources.schemas import TABLE_SCHEMAS, to_ddl
from backhaul.sources.store import Store
from backhaul.streaming.feed import (
    process_available_batches,
    save_or_validate_settings,
    read_table_stream,
)
from backhaul.streaming.tables import StreamTable

_WEEK = 7 * MICROS_PER_DAY
# Spark aligns windows to a Thursday and starts its watermark in 1970, so event time is measured from a Monday about
# 2,000 years earlier. This also makes it independent of the session time zone.
_EPOCH_OFFSET = 3 * MICROS_PER_DAY + 104_400 * _WEEK
_SHIFTED_EVENT_TIME = f"({to_micros('ts')} + {_EPOCH_OFFSET})"
_WEEK_END = f"({_SHIFTED_EVENT_TIME} - pmod({_SHIFTED_EVENT_TIME}, {_WEEK}) + {_WEEK})"
_IS_PURCHASE = "event_type = 'purchase'"

_WINDOW_COUNTS_SCHEMA = "user_id long, window_start timestamp_ntz, window_end timestamp_ntz, event_count long, purchase_count long"
_STREAMING_CONF = {
    # A no-data micro-batch closes the windows that the last rows advanced the watermark past.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # Makes the aggregation drop exactly the rows whose window closed in an earlier batch.
    "spark.sql.streaming.statefulOperator.allowMultiple": "true",
}


def _build_window_bounds(end_expr: str) -> dict[str, str]:
    return {
        "window_start": from_micros(f"{end_expr} - {_EPOCH_OFFSET + _WEEK}"),
        "window_end": from_micros(f"{end_expr} - {_EPOCH_OFFSET}"),
    }


def count_weekly_events(events_df: DataFrame, lateness_seconds: int) -> DataFrame:
    """Count events per user and week. Each window is emitted once, when the watermark passes it and evicts its state."""
    event_time_df = with_sql_columns(
        events_df, {"clock": f"timestamp_micros({_SHIFTED_EVENT_TIME})"}
    )
    weekly_groups = event_time_df.withWatermark(
        "clock", f"{lateness_seconds} seconds"
    ).groupBy("user_id", F.window("clock", "7 days"))
    counts_df = weekly_groups.agg(
        *aliased_columns(
            {"event_count": "count(1)", "purchase_count": f"count_if({_IS_PURCHASE})"}
        )
    )
    return with_sql_columns(
        counts_df, _build_window_bounds("unix_micros(window.end)")
    ).drop("window")


def stream_closed_event_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lateness_days: float = 1,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Publish event and purchase counts per user and week (Monday to Sunday) once the event-time window closes.

    A window closes when an event is ``lateness_days`` past its end. Its counts are written to ``closed_windows`` and
    its state is evicted; later arrivals go to ``late_events``. The result sums both, so only ``late_count`` depends on
    arrival order. Rows with a null timestamp or user ID are dropped, and events are not deduplicated.
    """
    store = Store(spark, out_dir).within("event_windows")
    lateness_seconds = round(timedelta(lateness_days).total_seconds())
    save_or_validate_settings(store, {"lateness_seconds": lateness_seconds})
    closed_windows_table = StreamTable(store, "closed_windows")
    late_events_table = StreamTable(store, "late_events")
    watermark_store = store.within("watermarks")
    empty_windows_df = create_local_df(spark, [], _WINDOW_COUNTS_SCHEMA)
    empty_events_df = create_local_df(spark, [], to_ddl(TABLE_SCHEMAS["events"]))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        """Write closed windows and late events. Spark drops late rows silently, so track its watermark here too."""
        previous_watermarks = (
            watermark_store.read_document(str(batch_id))
            if batch_id
            else {"closed": 0, "next": 0}
        )
        observation = Observation()
        observed_df = batch_df.observe(
            observation,
            F.expr(
                f"max({_SHIFTED_EVENT_TIME}) - {lateness_seconds * 10**6}L AS watermark"
            ),
        )
        output_df = checkpoint(
            observed_df.filter(
                f"ts IS NULL OR {_WEEK_END} <= {previous_watermarks['closed']}"
            )
        )
        closed_windows_table.write(
            batch_id + 1,
            output_df.filter("ts IS NULL").select(*empty_windows_df.columns),
        )
        late_events_table.write(
            batch_id + 1,
            output_df.filter("ts IS NOT NULL").select(*empty_events_df.columns),
        )
        updated_watermarks = {
            "closed": previous_watermarks["next"],
            "next": max(previous_watermarks["next"], observation.get["watermark"] or 0),
        }
        watermark_store.write_document(str(batch_id + 1), updated_watermarks)

    stream_df = read_table_stream(
        session_with(spark, _STREAMING_CONF), data_dir, "events", files_per_batch
    )
    events_df = stream_df.filter("ts IS NOT NULL AND user_id IS NOT NULL")
    process_available_batches(
        count_weekly_events(events_df, lateness_seconds).unionByName(
            events_df, allowMissingColumns=True
        ),
        store,
        write_batch,
    )

    closed_windows_df, late_events_df = (
        (empty_windows_df, empty_events_df)
        if closed_windows_table.is_empty()
        else (closed_windows_table.read(), late_events_table.read())
    )
    late_event_exprs = _build_window_bounds(_WEEK_END) | {
        "event_count": "1L",
        "purchase_count": flag(_IS_PURCHASE),
    }
    combined_df = closed_windows_df.unionByName(
        with_sql_columns(late_events_df, late_event_exprs), allowMissingColumns=True
    )
    aggregations = {
        "event_count": "sum(event_count)",
        "purchase_count": "sum(purchase_count)",
        "late_count": "count(ts)",
    }
    return combined_df.groupBy("user_id", "window_start", "window_end").agg(
        *aliased_columns(aggregations)
    )

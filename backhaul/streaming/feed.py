"""Streaming readers for the order feed and incremental table updates."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from backhaul.features.history import CUSTOMER_KEY
from backhaul.sources.schemas import TABLE_SCHEMAS, to_ddl
from backhaul.sources.store import Store
from backhaul.streaming.tables import StreamTable


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table from a data directory as a stream with its declared schema, without deduplicating."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A glob pattern lets the path be either a single file or a directory.
    return reader.parquet(f"{str(data_dir).rstrip('/')}/{{{table_name}.parquet}}")


def read_order_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``shop_orders`` as a stream."""
    return read_table_stream(spark, data_dir, "shop_orders", files_per_batch)


def process_available_batches(
    stream: DataFrame, store: Store, process_batch: Callable[[DataFrame, int], object]
) -> None:
    """Call ``process_batch`` with each micro-batch available since the last run and its zero-based batch ID."""
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{store.root}/progress"
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def save_or_validate_settings(store: Store, settings: dict) -> None:
    """Save the settings that a stream's state depends on, and raise if it is resumed with different ones."""
    if not store.has("settings"):
        store.write_document("settings", settings)
    elif (saved_settings := store.read_document("settings")) != settings:
        raise ValueError(
            f"The stream in {store.root} was begun with {saved_settings} and can't go on with {settings}."
        )


@dataclass(frozen=True)
class MicroBatch:
    """The ``orders`` first seen in the micro-batch with the given one-based ``number``."""

    number: int
    orders: DataFrame
    arrivals: StreamTable

    def so_far(self, customers: DataFrame) -> DataFrame:
        """Return these customers' orders up to and including this batch. May include other customers' orders."""
        prior_orders = self.arrivals.near(customers, self.number - 1)
        return (
            self.orders
            if prior_orders is None
            else prior_orders.unionByName(self.orders)
        )


def follow(
    stream: DataFrame,
    store: Store,
    table: StreamTable,
    compute_changes: Callable[[MicroBatch], DataFrame],
) -> DataFrame:
    """Write the output of ``compute_changes`` for each new micro-batch to ``table`` and return the table's rows.

    Progress is checkpointed in the store, and a failed batch is replayed with the same number.
    Orders can be redelivered years late, so there is no watermark. They are deduplicated map-side and then checked
    against the customer's stored arrivals; streaming state would shuffle all duplicates of an order to a single task.
    """
    arrivals = StreamTable(store, "arrivals", cluster_by=CUSTOMER_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        known_orders = arrivals.near(batch_df, batch_id)
        batch_number = batch_id + 1
        new_orders = (
            batch_df.distinct()
            if known_orders is None
            else _exclude_known_orders(batch_df.distinct(), known_orders)
        )
        table.write(
            batch_number,
            compute_changes(
                MicroBatch(
                    batch_number, arrivals.write(batch_number, new_orders), arrivals
                )
            ),
        )

    process_available_batches(stream, store, process_batch)
    if table.is_empty():
        return compute_changes(
            MicroBatch(
                0, store.spark.createDataFrame([], stream.schema).limit(0), arrivals
            )
        )
    return table.read()


def _exclude_known_orders(orders: DataFrame, known_orders: DataFrame) -> DataFrame:
    """Anti-join via a left join; the optimizer would push a plain anti-join below ``distinct``, onto all duplicates."""
    joined_df = orders.join(
        known_orders.selectExpr("order_id", "true AS _is_known"), "order_id", "left"
    )
    return joined_df.filter("_is_known IS NULL").select(*orders.columns)

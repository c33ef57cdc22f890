"""Tables for micro-batch appends and lookups whose cost scales with batch size rather than table size.

Rows are sorted by a hash bucket of the lookup column. Lookups filter on their buckets, so Parquet statistics allow
the row groups and pages of all other buckets to be skipped.
"""

import hashlib
from collections.abc import Sequence
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.operators.joins import pick_per_key
from backhaul.runtime import checkpoint
from backhaul.sources.store import Store
from backhaul.sources.warehouse import Warehouse

_BATCH, _BUCKET = "_batch", "_bucket"
_NUM_BUCKETS = 16_384


def _bucket(key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(_NUM_BUCKETS))


def _prune_buckets(clustered_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    buckets = [
        str(bucket_id)
        for (bucket_id,) in keys_df.select(_bucket(key)).distinct().collect()
    ]
    return clustered_df.filter(f"{_BUCKET} IN ({', '.join(buckets) or -1})").drop(
        _BUCKET
    )


class OrderIndex:
    """An index for lookups by ``key`` in an orders table that is static during a run.

    Orders are written to a bucketed catalog table in the store, which later runs reuse until the source files change.
    """

    def __init__(self, orders: DataFrame, key: str, store: Store):
        self._orders = orders
        self._key = key
        self._store = store.within("indexes")

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return the orders with a key in ``keys_df``, plus any others in the same buckets."""
        return _prune_buckets(self._copy, keys_df, self._key)

    @cached_property
    def _copy(self) -> DataFrame:
        warehouse = Warehouse(
            self._store,
            f"stream_{hashlib.sha256(self._store.root.encode()).hexdigest()[:16]}",
        )
        name = f"orders_by_{self._key}"
        fingerprint = _compute_fingerprint(self._orders)
        if warehouse.source_of(name) == fingerprint:
            return warehouse.attach(name)
        bucketed_df = self._orders.withColumn(_BUCKET, _bucket(self._key))
        return warehouse.publish(name, bucketed_df, _BUCKET, ["order_id"], fingerprint)


def _compute_fingerprint(df: DataFrame) -> str:
    """Fingerprint a DataFrame's schema and the paths, sizes and modification times of its input files."""
    files_hash = None
    if paths := list(map(unquote, df.inputFiles())):
        files = df.sparkSession.read.format("binaryFile").load(paths)
        (files_hash,) = files.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    return f"{df.schema.simpleString()} {files_hash}"


class StreamTable:
    """A table to which consecutively numbered batches append only their new or changed rows.

    Rewriting a batch number overwrites that batch, so replays are idempotent. With ``keys``, reads return the latest
    row per key. Every ``fan_in`` complete segments of the same size are compacted, so read and write amplification
    both grow logarithmically with the number of batches. Batch 0 is an optional initial load.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        keys: Sequence[str] = (),
        cluster_by: str | None = None,
        fan_in: int = 8,
    ):
        self._store = store.within(name)
        self._keys = keys
        self._cluster_by = cluster_by
        self._fan_in = fan_in

    def is_empty(self) -> bool:
        """Return True if no batch has been committed yet."""
        return not self._store.has(self._name(0, 1)) and not self._store.has(
            self._name(1, 1)
        )

    def write(self, batch_number: int, rows: DataFrame) -> DataFrame:
        """Write a batch's rows and return a DataFrame that reads them from storage."""
        stored_df = self._put(
            self._name(batch_number, 1),
            rows.withColumn(_BATCH, F.lit(batch_number).cast("long")),
        )
        if batch_number and (span := self._span(batch_number)) > 1:
            segments_to_compact = [
                *self._segments(batch_number - 1, after=batch_number - span),
                self._name(batch_number, 1),
            ]
            self._put(
                self._name(batch_number, span), self._current(segments_to_compact)
            )
        return stored_df.select(*rows.columns)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        committed = self._store.committed("batch-*")
        if not committed:
            raise FileNotFoundError(
                f"Nothing has been written to {self._store.root} yet"
            )
        latest_batch = int(max(committed).removeprefix("batch-"))
        is_compacted = not latest_batch or self._store.has(
            self._name(latest_batch, self._span(latest_batch))
        )
        segments = (
            self._segments(latest_batch)
            if is_compacted
            else [*self._segments(latest_batch - 1), max(committed)]
        )
        initial_segments = [self._name(0, 1)] if self._name(0, 1) in committed else []
        return self._current(initial_segments + segments).drop(_BATCH, _BUCKET)

    def near(self, keys_df: DataFrame, last_batch: int) -> DataFrame | None:
        """Return rows of batches 1 to ``last_batch`` in the ``cluster_by`` buckets of ``keys_df``; None before batch 1."""
        if last_batch < 1:
            return None
        return _prune_buckets(
            self._current(self._segments(last_batch)), keys_df, self._cluster_by
        ).drop(_BATCH)

    def _span(self, batch_number: int) -> int:
        """Return the number of batches in the segment that ends at this batch."""
        return (
            1
            if batch_number % self._fan_in
            else self._fan_in * self._span(batch_number // self._fan_in)
        )

    @staticmethod
    def _name(batch_number: int, span: int) -> str:
        return (
            f"batch-{batch_number:010d}" if span == 1 else f"merged-{batch_number:010d}"
        )

    def _segments(self, last_batch: int, after: int = 0) -> list[str]:
        if last_batch <= after:
            return []
        span = self._span(last_batch)
        return [*self._segments(last_batch - span, after), self._name(last_batch, span)]

    def _put(self, name: str, rows: DataFrame) -> DataFrame:
        if self._cluster_by:
            rows = rows.withColumn(_BUCKET, _bucket(self._cluster_by)).orderBy(
                _BUCKET, *self._keys or ["order_id"]
            )
        return self._store.write(name, rows)

    def _current(self, segments: Sequence[str]) -> DataFrame:
        rows = self._store.spark.read.parquet(*map(self._store.location, segments))
        if self._keys and len(segments) > 1:
            # Including the bucket in the grouping keys lets bucket filters be pushed down to the file scan.
            keys = (
                [*self._keys, _BUCKET] if self._cluster_by in self._keys else self._keys
            )
            return pick_per_key(rows, keys, [_BATCH]).select(*rows.columns)
        return rows

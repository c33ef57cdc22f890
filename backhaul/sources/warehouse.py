"""Catalog tables that can be queried by name in SQL.

Each table's files are a ``Store`` output, and the catalog only points to the current version. A table is therefore
replaced only once its new version is committed, an interrupted run changes nothing, and no file is ever deleted.
"""

import math
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.functions.sql import literal
from backhaul.runtime import estimated_bytes, session_with
from backhaul.sources.store import Store

DEFAULT_NAMESPACE = "backhaul"

_BUCKET_BYTES = 256 << 20
_FEWEST_BUCKETS = 8
_MOST_BUCKETS = 65_536
# Target on-disk bytes for each task to sort and write. The shuffled rows are several times larger.
_BYTES_PER_TASK = 8 << 20


class Warehouse:
    """A store's tables, registered under one ``namespace`` of the session catalog."""

    def __init__(self, store: Store, namespace: str = DEFAULT_NAMESPACE):
        self.store = store
        self.namespace = _validate_identifier(namespace)
        self._spark = store.spark
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {literal(f'{store.root}/_namespace')}"
        )

    def publish(
        self,
        name: str,
        df: DataFrame,
        bucket_by: str | None = None,
        sort_by: Sequence[str] = (),
        source: str = "",
    ) -> DataFrame:
        """Replace the table ``name`` with a copy of ``df`` and return it. ``source`` is a note saved in its metadata.

        With ``bucket_by``, key lookups benefit from bucket pruning, and grouping or joining on the key needs no
        shuffle. The write is range partitioned, so a skewed key or bucket is split evenly across tasks.
        """
        bucket_clause = ""
        if bucket_by:
            size_bytes = estimated_bytes(df)
            target_buckets = max(size_bytes / _BUCKET_BYTES, _FEWEST_BUCKETS)
            num_buckets = min(2 ** math.ceil(math.log2(target_buckets)), _MOST_BUCKETS)
            sort_columns = [bucket_by, *sort_by]
            bucket_clause = f"CLUSTERED BY ({bucket_by}) SORTED BY ({', '.join(sort_columns)}) INTO {num_buckets} BUCKETS"
        metadata = {
            "columns": df.schema.toDDL(),
            "layout": bucket_clause,
            "source": source,
        }
        with self.store.replacing(_validate_identifier(name), metadata) as version_dir:
            if bucket_by:
                # Spark supports bucketed writes only to tables, so write the files through a staging table.
                staging_table = f"{self._full_name(name)}_draft_{uuid.uuid4().hex}"
                num_partitions = min(
                    max(num_buckets, math.ceil(size_bytes / _BYTES_PER_TASK)),
                    _MOST_BUCKETS,
                )
                partitioned_df = df.repartitionByRange(
                    num_partitions,
                    F.pmod(F.hash(bucket_by), F.lit(num_buckets)),
                    *sort_columns,
                )
                partitioned_df.write.bucketBy(num_buckets, bucket_by).sortBy(
                    *sort_columns
                ).saveAsTable(staging_table, "parquet", path=version_dir)
                self._spark.sql(f"DROP TABLE {staging_table}")
            else:
                df.write.parquet(version_dir)
        return self.attach(name)

    def attach(self, name: str) -> DataFrame:
        """Register the current version of ``name`` as an external table, as needed without a persistent metastore.

        An existing managed table with the same name is renamed instead of dropped, since dropping it would
        delete its files.
        """
        metadata = self.store.read_document(name)
        table = self._full_name(name)
        catalog = self._spark.catalog
        if (
            catalog.tableExists(table)
            and catalog.getTable(table).tableType == "MANAGED"
        ):
            self._spark.sql(
                f"ALTER TABLE {table} RENAME TO {table}_replaced_{uuid.uuid4().hex}"
            )
        self._spark.sql(f"DROP TABLE IF EXISTS {table}")
        self._spark.sql(
            f"CREATE TABLE {table} ({metadata['columns']}) USING parquet {metadata['layout']} "
            f"LOCATION {literal(self.store.location(name))}"
        )
        return self.table(name)

    def attach_all(self) -> "Warehouse":
        """Call ``attach`` for every table published to the store."""
        for name in self.store.committed("*"):
            self.attach(name)
        return self

    def source_of(self, name: str) -> str | None:
        """Return the ``source`` that ``name`` was last published with, or None if it was never published."""
        return (
            self.store.read_document(name)["source"] if self.store.has(name) else None
        )

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self._spark.table(self._full_name(name))

    def sql(self, statement: str, **parameters) -> DataFrame:
        """Run SQL with unqualified table names. Named parameters (``:name``) are bound, never interpolated."""
        session = session_with(self._spark, {})
        session.catalog.setCurrentDatabase(self.namespace)
        return session.sql(statement, args=parameters)

    def _full_name(self, name: str) -> str:
        return f"{self.namespace}.{_validate_identifier(name)}"


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(
            f"{name!r} is not a plain name of letters, digits and underscores."
        )
    return name

"""Versioned storage for job outputs.

Each output is written to a new directory ``<root>/<name>/v000001``, ``v000002``, ... and becomes the current
version once its ``_COMMITTED`` marker is written. A rerun therefore replaces an output atomically, an interrupted
run leaves the previous version current, and a job can read the table it is replacing. Nothing is ever deleted:
superseded versions are left to the storage system's retention policy.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from backhaul.runtime import map_concurrently, shared_folder, write_parquet
from backhaul.sources.csv_files import write_csv

_COMMIT_MARKER = "_COMMITTED"
_DOCUMENT_FILE = "_document.json"
_GLOB_CHARACTERS = set("*?[]{}")
_VERSION_GLOB = "v" + "[0-9]" * 6


class Store:
    """Named, atomically replaced outputs under a root directory on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """If ``root`` is omitted, outputs go to a new subdirectory of the cluster's shared directory."""
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else f"{shared_folder(spark)}/outputs-{uuid.uuid4().hex}"
        )
        if _GLOB_CHARACTERS & set(self.root):
            raise ValueError(
                f"Spark would read the output folder {self.root!r} as a pattern; choose a plainer name."
            )
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def within(self, subdir: str) -> "Store":
        """Return a store rooted at ``subdir``, for a group of related outputs."""
        return Store(self.spark, f"{self.root}/{subdir}")

    def committed(self, pattern: str) -> dict[str, str]:
        """Return the current version directory of each output matching the glob ``pattern``, sorted by name."""
        marker_paths = self._glob(f"{pattern}/{_VERSION_GLOB}/{_COMMIT_MARKER}")
        return {
            name: f"{self.root}/{name}/{version}"
            for *_, name, version, _marker in marker_paths
        }

    def has(self, name: str) -> bool:
        """Return whether a committed version of ``name`` exists."""
        return bool(self.committed(name))

    def location(self, name: str) -> str:
        """Return the directory of the current version of ``name``."""
        locations = self.committed(name)
        if not locations:
            raise FileNotFoundError(f"No complete output named {name!r} in {self.root}")
        return locations[name]

    @contextmanager
    def replacing(self, name: str, document=None) -> Iterator[str]:
        """Yield a new version directory. If the block succeeds, write ``document`` (if any) and commit the version."""
        existing_versions = [
            int(parts[-1][1:]) for parts in self._glob(f"{name}/{_VERSION_GLOB}")
        ]
        version_dir = f"{self.root}/{name}/v{max(existing_versions, default=0) + 1:06d}"
        yield version_dir
        if document is not None:
            self._put_text(
                f"{version_dir}/{_DOCUMENT_FILE}",
                json.dumps(document, indent=2, default=str),
            )
        self._put_text(f"{version_dir}/{_COMMIT_MARKER}", "")

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None, document=None
    ) -> DataFrame:
        """Replace the Parquet table ``name``, with an optional JSON sidecar ``document``, and read it back."""
        with self.replacing(name, document) as version_dir:
            write_parquet(df, version_dir, partition_by)
        stored_df = self.spark.read.schema(df.schema).parquet(version_dir)
        return stored_df.selectExpr(*df.columns) if partition_by else stored_df

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Call ``write`` concurrently for several independent tables."""
        stored_dfs = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, stored_dfs))

    def read(self, name: str) -> DataFrame:
        """Read the current version of the Parquet table ``name``."""
        return self.spark.read.parquet(self.location(name))

    def write_csv(self, name: str, df: DataFrame, byte_order_mark: bool = False) -> str:
        """Replace the CSV export ``name`` and return its directory."""
        with self.replacing(name) as version_dir:
            write_csv(df, version_dir, byte_order_mark)
        return version_dir

    def write_json(self, name: str, df: DataFrame) -> DataFrame:
        """Replace ``name`` with ``df`` in JSON Lines format and read it back."""
        with self.replacing(name) as version_dir:
            df.write.json(version_dir, ignoreNullFields=False)
        return self.spark.read.schema(df.schema).json(version_dir)

    def write_document(self, name: str, content) -> None:
        """Replace ``name`` with one small JSON document, such as settings or a run summary."""
        with self.replacing(name, content):
            pass

    def read_document(self, name: str):
        """Read the JSON document of the current version of ``name``."""
        return json.loads(self._get_text(f"{self.location(name)}/{_DOCUMENT_FILE}"))

    def _put_text(self, path: str, text: str) -> None:
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _get_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _glob(self, pattern: str) -> list[list[str]]:
        matches = self._files.globStatus(self._path(f"{self.root}/{pattern}")) or []
        return sorted(match.getPath().toString().split("/") for match in matches)

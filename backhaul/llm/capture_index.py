"""A two-level CDXJ index of web archive captures.

Index lines start with a reversed-host URL key. They are range-partitioned into sorted part files of similar size, so
a host or even a single URL may span several files. Each file contains compressed blocks followed by a sparse index
with one entry per block. Lookups binary-search the sparse index and read only the blocks that may contain the key.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from backhaul.llm.warc_files import MemberReader, MemberWriter, url_key
from backhaul.operators.skew import slice_count

# Approximate cost of processing one index line, relative to one row in a window operation.
_LINE_COST = 4


class IndexPart(NamedTuple):
    """Metadata for an index file: its key range and the location of its sparse block index."""

    first_key: str
    last_key: str
    name: str
    offset: int
    length: int


def _parse_key(line: str) -> str:
    return line.partition(" ")[0]


def write_part(
    lines: Iterable[str], index_dir: str, prefix: str, lines_per_block: int
) -> IndexPart | None:
    """Write sorted lines to one index file and return its metadata. For empty input, write nothing and return None."""
    lines, writer, block_index = iter(lines), None, []
    while block := list(islice(lines, lines_per_block)):
        writer = writer or MemberWriter(index_dir)
        block_index.append(
            (
                _parse_key(block[0]),
                _parse_key(block[-1]),
                *writer.append("\n".join([*block, ""]).encode()),
            )
        )
    if not writer:
        return None
    extent = writer.append(
        "".join(" ".join(map(str, entry)) + "\n" for entry in block_index).encode()
    )
    return IndexPart(
        block_index[0][0],
        block_index[-1][1],
        writer.finish(prefix, ".cdxj.gz"),
        *extent,
    )


def search_part(
    reader: MemberReader, part: IndexPart, keys: Iterable[str]
) -> Iterator[str]:
    """Yield the lines of one index file that match ``keys``. If keys are sorted, each required block is read once."""
    block_index = reader.read(part.name, part.offset, part.length).decode().splitlines()
    first_keys, last_keys, offsets, lengths = zip(*map(str.split, block_index))

    @lru_cache(1)
    def read_block(block_id: int) -> list[str]:
        return (
            reader.read(part.name, int(offsets[block_id]), int(lengths[block_id]))
            .decode()
            .splitlines()
        )

    for key in keys:
        for lines in map(read_block, _find_matching_ranges(key, first_keys, last_keys)):
            yield from lines[
                bisect_left(lines, key, key=_parse_key) : bisect_right(
                    lines, key, key=_parse_key
                )
            ]


def _find_matching_ranges(
    key: str, first_keys: Sequence[str], last_keys: Sequence[str]
) -> range:
    """Return the indices of the sorted key ranges that contain ``key``."""
    return range(bisect_left(last_keys, key), bisect_right(first_keys, key))


def build_index(
    captures_df: DataFrame, index_dir: str, lines_per_block: int
) -> list[IndexPart]:
    """Sort the ``line`` column of a materialized table and write it as index files.

    Only file metadata, at most ``MAX_SLICES`` rows, is collected to the driver.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch["line"].to_pylist())
        if part := write_part(
            lines,
            index_dir,
            f"index-{TaskContext.get().partitionId():05d}",
            lines_per_block,
        ):
            yield pa.RecordBatch.from_pylist([part._asdict()])

    num_partitions = slice_count(
        captures_df.sparkSession, captures_df.count(), _LINE_COST
    )
    sorted_df = captures_df.repartitionByRange(
        num_partitions, "line"
    ).sortWithinPartitions("line")
    parts_df = sorted_df.mapInArrow(
        write_partition,
        "first_key string, last_key string, name string, offset long, length long",
    )
    return sorted(IndexPart(*row) for row in parts_df.collect())


def search_index(
    urls_df: DataFrame, index_dir: str, parts: Sequence[IndexPart]
) -> DataFrame:
    """Return the index ``line`` of every capture matching the key of an input ``url``. Lookup keys are deduplicated."""
    first_keys = [part.first_key for part in parts]
    last_keys = [part.last_key for part in parts]

    def route_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = set(map(url_key, batch["url"].unique().to_pylist()))
            if lookups := [
                {"part": part_id, "key": key}
                for key in keys
                for part_id in _find_matching_ranges(key, first_keys, last_keys)
            ]:
                yield pa.RecordBatch.from_pylist(lookups)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = MemberReader(index_dir)
        lookups = (
            pair for batch in batches for pair in zip(*batch.to_pydict().values())
        )
        for part_id, pairs in groupby(lookups, lambda pair: pair[0]):
            matches = search_part(
                reader, parts[part_id], (key for (_, key), _ in groupby(pairs))
            )
            while lines := list(islice(matches, 10_000)):
                yield pa.record_batch({"line": lines})

    lookups_df = (
        urls_df.select("url")
        .mapInArrow(route_keys, "part long, key string")
        .selectExpr("int(part) AS part", "key")
    )
    partitioned_df = lookups_df.repartitionById(
        max(len(parts), 1), "part"
    ).sortWithinPartitions("part", "key")
    return partitioned_df.mapInArrow(search_partition, "line string")

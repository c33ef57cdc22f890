"""Write web pages to WARC files with a capture index, and read them back by URL.

Each task writes its own partition and emits the record locations. Reads use the index to fetch individual records by
byte range, so their cost scales with the number of requested URLs rather than the archive size.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.llm.batches import CHUNK_BYTES, iter_chunk_slices, sanitize_text
from backhaul.llm.capture_index import IndexPart, build_index, search_index
from backhaul.llm.rows import digest, checkpoint_and_release_shuffle
from backhaul.llm.warc_files import (
    MemberReader,
    MemberWriter,
    digest_label,
    format_record,
    parse_record,
    record_id,
    target_uri,
    url_key,
)
from backhaul.operators.joins import lookup
from backhaul.runtime import parallelism
from backhaul.sources.store import Store

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORDS_PER_FILE = 100_000
_BYTES_PER_READER = 4 << 20

_CAPTURE_SCHEMA = "url string, id string, filename string, offset long, length long, original_url string, original_id string"
_PAGE_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload": pa.binary(),
}


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive storage settings. Payloads of at least ``min_revisit_bytes`` are deduplicated, WARC files roll over once
    they reach ``file_bytes``, and each index block holds ``block_lines`` captures."""

    min_revisit_bytes: int = 1_000
    file_bytes: int = 1 << 30
    block_lines: int = 1_000


@dataclass(frozen=True)
class Archive:
    """A directory of WARC and index files, and the ``parts`` of its index."""

    folder: str
    parts: Sequence[IndexPart]

    @classmethod
    def open(cls, store: Store, name: str = "archive") -> "Archive":
        """Open the latest version of the archive ``name``."""
        return cls(
            store.location(name),
            [IndexPart(*part) for part in store.read_document(name)],
        )

    def captures(self, urls: DataFrame) -> DataFrame:
        """Return all index entries matching the canonical key of each ``url``: the record's ``id``, ``filename``,
        ``offset`` and ``length``, plus ``original_url`` and ``original_id`` for revisit records.
        """
        lines = search_index(
            urls.select(sanitize_text("url").alias("url")), self.folder, self.parts
        )
        return lines.select(
            F.inline(F.array(F.from_json(F.split("line", " ", 3)[2], _CAPTURE_SCHEMA)))
        )

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Read the records found by ``captures`` as ``page_id``, ``url``, ``record_type``, ``refers_to`` and
        ``payload``. For a revisit, ``refers_to`` is the original page, whose record supplies the payload.
        """
        archive_dir = self.folder
        captures = checkpoint_and_release_shuffle(self.captures(urls))
        original_urls = captures.filter("original_id IS NOT NULL").select(
            F.col("original_url").alias("url")
        )
        responses = (
            self.captures(original_urls)
            .filter("original_id IS NULL")
            .groupBy(F.col("id").alias("holder"))
        )
        originals = checkpoint_and_release_shuffle(
            responses.agg(
                F.min(F.struct("filename", "offset", "length")).alias("original")
            )
        )
        locations = captures.selectExpr(
            "filename", "offset", "length", "coalesce(original_id, id) AS holder"
        )

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            reader = MemberReader(archive_dir)
            pages = []
            buffered_bytes = 0
            for capture in (row for batch in batches for row in batch.to_pylist()):
                pages.append(_read_page(reader, capture))
                buffered_bytes += len(pages[-1]["payload"]) + capture["length"]
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, pa.schema(_PAGE_FIELDS))
                    pages, buffered_bytes = [], 0
            if pages:
                yield pa.RecordBatch.from_pylist(pages, pa.schema(_PAGE_FIELDS))

        offset_bucket = F.expr(f"offset div {_BYTES_PER_READER}")
        resolved = lookup(locations, originals, "holder", "filename, offset").drop(
            "holder"
        )
        repartitioned = resolved.repartition(
            parallelism(urls.sparkSession), "filename", offset_bucket
        )
        return repartitioned.sortWithinPartitions("filename", "offset").mapInArrow(
            read_partition,
            "page_id long, url string, record_type string, refers_to long, payload binary",
        )


def write_archive(
    pages: DataFrame,
    store: Store,
    name: str = "archive",
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> Archive:
    """Overwrite the archive ``name`` with one record per page, using its UTF-8 encoded ``html`` as the payload.

    Large payloads are deduplicated: the page with the highest (``page_id``, ``url``) becomes the response record and
    the others become revisit records. Null IDs sort lowest. Null HTML is stored as empty, and HTML is never truncated.
    A null or empty URL is archived as about:blank. Duplicate rows produce duplicate records. Other columns are
    ignored, and an empty input produces an empty archive.
    """
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    parts = []
    with store.replacing(name, parts) as archive_dir:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for chunk in iter_chunk_slices(batch["payload"])
                for row in batch[chunk].to_pylist()
            )
            for lines in _write_files(
                rows,
                archive_dir,
                f"pages-{TaskContext.get().partitionId():05d}",
                layout,
                capture_time,
            ):
                yield pa.record_batch({"line": lines})

        captures = checkpoint_and_release_shuffle(
            _with_originals(pages, layout).mapInArrow(write_partition, "line string")
        )
        parts += build_index(captures, archive_dir, layout.block_lines)
    return Archive.open(store, name)


def _with_originals(pages: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return each ``page`` and its ``payload``, plus the ID and URL of the ``original`` page if it is a revisit."""
    normalized = pages.select(
        F.struct(
            F.col("page_id").cast("long").alias("id"), sanitize_text("url").alias("url")
        ).alias("page"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    hashed = normalized.withColumn("content", digest(F.col("payload")))
    grouped = hashed.groupBy(
        "content", (F.length("payload") >= layout.min_revisit_bytes).alias("is_large")
    )
    duplicates = checkpoint_and_release_shuffle(
        grouped.agg(
            F.max("page").alias("original"), F.count("*").alias("count")
        ).filter("count > 1")
    )
    joined = lookup(
        hashed,
        duplicates.filter("is_large").select("content", "original"),
        "content",
        "page",
        duplicates,
    )
    return joined.select(
        "page", "payload", F.nullif("original", "page").alias("original")
    )


def _write_files(
    rows: Iterator[dict],
    archive_dir: str,
    prefix: str,
    layout: ArchiveLayout,
    capture_time: datetime,
) -> Iterator[list[str]]:
    """Write rows to WARC files, yielding each file's index lines once it is complete."""
    row, file_idx = next(rows, None), 0
    while row:
        writer, entries = MemberWriter(archive_dir), []
        while (
            row and writer.size < layout.file_bytes and len(entries) < _RECORDS_PER_FILE
        ):
            fields = _header_fields(row, capture_time)
            entry = {"url": fields["WARC-Target-URI"], "id": fields["WARC-Record-ID"]}
            entry["offset"], entry["length"] = writer.append(
                format_record(fields, row["payload"])
            )
            if row["original"]:
                entry |= {
                    "original_url": fields["WARC-Refers-To-Target-URI"],
                    "original_id": fields["WARC-Refers-To"],
                }
            entries.append(entry)
            row = next(rows, None)
        file_info, timestamp = {
            "filename": writer.finish(f"{prefix}-{file_idx:03d}", ".warc.gz")
        }, f"{capture_time:%Y%m%d%H%M%S}"
        yield [
            f"{url_key(entry['url'])} {timestamp} {json.dumps(entry | file_info)}"
            for entry in entries
        ]
        file_idx += 1


def _header_fields(row: dict, capture_time: datetime) -> dict:
    page = row["page"]
    original = row["original"]
    payload_digest = digest_label(row["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id(page["id"], page["url"], payload_digest),
        "WARC-Date": f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": payload_digest,
        "Page-ID": page["id"],
    }
    if not original:
        return fields
    return fields | {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": record_id(original["id"], original["url"], payload_digest),
        "WARC-Refers-To-Target-URI": target_uri(original["url"]),
        "WARC-Refers-To-Date": fields["WARC-Date"],
        "Refers-To-Page-ID": original["id"],
    }


def _read_page(reader: MemberReader, capture: dict) -> dict:
    fields, payload = parse_record(
        reader.read(capture["filename"], capture["offset"], capture["length"])
    )
    if fields["WARC-Type"] == "revisit":
        _, payload = parse_record(reader.read(*capture["original"].values()))
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return dict(
        zip(
            _PAGE_FIELDS,
            (
                page_id,
                fields["WARC-Target-URI"],
                fields["WARC-Type"],
                refers_to,
                payload,
            ),
        )
    )

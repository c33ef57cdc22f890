import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from backhaul.llm import sharding
from backhaul.llm.queries import shard_manifest
from backhaul.llm.rows import group_key, roster, uniform
from backhaul.llm.sharding import interleave_shards, write_shards
from tests.llm.samples import (
    create_data_dir,
    documents,
    make_edge_case_documents,
    add_conflicting_columns,
)
from tests.support import collect_records

SOURCE_SIZES = {"hot": 801, "web": 320, None: 75, "rare": 9}
ROWS = [
    (i, f"text {i}", "en", source)
    for source, size in SOURCE_SIZES.items()
    for i in range(size)
]


def assert_contiguous_and_balanced(rows: list[dict], num_shards: int) -> None:
    slots = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def test_shards_and_their_prefixes_preserve_source_proportions(spark):
    rows = collect_records(interleave_shards(documents(spark, ROWS), 8))

    assert_contiguous_and_balanced(rows, 8)
    for shard in range(8):
        for length in (40, 200):
            counts = Counter(
                row["source"]
                for row in rows
                if row["shard"] == shard and row["slot"] < length
            )
            expected = {
                source: size * counts.total() / len(ROWS)
                for source, size in SOURCE_SIZES.items()
            }
            assert {source: counts[source] for source in SOURCE_SIZES} == pytest.approx(
                expected, abs=2
            )


@pytest.mark.parametrize("steps", [2**53, 1], ids=["distinct draws", "all draws tie"])
def test_slot_assignments_match_reference_sort(spark, monkeypatch, steps):
    monkeypatch.setattr(
        sharding, "uniform", lambda *args: F.floor(uniform(*args) * steps) / steps
    )
    docs = documents(spark, ROWS)
    keyed_df = roster(
        docs,
        doc_id=F.col("doc_id"),
        source=F.col("source"),
        stratum=group_key("source"),
    )
    random_cols = {
        "draw": sharding.uniform(0, "row_key", "copy"),
        "phase": sharding.uniform(0, "stratum"),
    }

    ranks, sort_entries = Counter(), []
    for row in sorted(
        collect_records(keyed_df.withColumns(random_cols)),
        key=lambda row: (row["draw"], row["row_key"]),
    ):
        source = row["source"]
        sort_entries.append(
            (
                (ranks[source] + row["phase"]) / SOURCE_SIZES[source],
                row["stratum"],
                row["doc_id"],
                source,
            )
        )
        ranks[source] += 1
    actual = sorted(
        collect_records(interleave_shards(docs, 8)),
        key=lambda row: (row["shard"], row["slot"]),
    )

    assert_contiguous_and_balanced(actual, 8)
    assert [(row["doc_id"], row["source"]) for row in actual] == [
        entry[2:] for entry in sorted(sort_entries)
    ]


def test_slot_assignments_depend_on_seed_but_not_partitioning(spark):
    def collect_assignments(df, seed):
        return set(interleave_shards(df, 3, seed=seed).collect())

    docs = documents(spark, ROWS)
    assert (
        collect_assignments(docs, 1)
        == collect_assignments(docs.repartition(5), 1)
        != collect_assignments(docs, 2)
    )


def test_edge_case_and_heavily_duplicated_rows_get_unique_slots(
    spark, crowded, tmp_path
):
    docs = add_conflicting_columns(
        documents(
            spark, make_edge_case_documents() + [(99, "again", "en", "web")] * 100
        )
    ).selectExpr("*", "'x' Shard")
    sharded = interleave_shards(docs, 4)
    rows = collect_records(sharded)
    write_shards(sharded, str(tmp_path / "out"))
    written_slots = [
        pq.read_table(file)["slot"].to_pylist()
        for file in sorted(tmp_path.glob("out/shard=1/*.parquet"))
    ]

    assert_contiguous_and_balanced(rows, 4)
    assert Counter(tuple(row.values())[:-2] for row in rows) == Counter(
        tuple(r.values())[:-1] for r in collect_records(docs)
    )
    assert sum(written_slots, []) == list(range(sum(row["shard"] == 1 for row in rows)))


def test_manifest_has_sizes_and_checksums_with_fewer_rows_than_shards(spark, tmp_path):
    docs = documents(spark, [(1, None), (2, "é😀"), (None, "")])
    rows = collect_records(
        shard_manifest(spark, create_data_dir(tmp_path, "documents", docs))
    )

    assert_contiguous_and_balanced(rows, 8)
    assert {(row["doc_id"], row["size"], row["text_crc32"]) for row in rows} == {
        (1, 1, 0),
        (2, 7, zlib.crc32("é😀".encode())),
        (None, 1, 0),
    }
    assert interleave_shards(docs.limit(0), 8).isEmpty()


def test_manifest_matches_sharding_of_full_documents(spark, tmp_path):
    docs = documents(spark, ROWS)
    manifest = collect_records(
        shard_manifest(spark, create_data_dir(tmp_path, "documents", docs))
    )

    assert {
        (row["shard"], row["slot"]): (row["doc_id"], row["size"], row["text_crc32"])
        for row in manifest
    } == {
        (row["shard"], row["slot"]): (
            row["doc_id"],
            len(row["text"]) + 1,
            zlib.crc32(row["text"].encode()),
        )
        for row in collect_records(interleave_shards(docs, 8))
    }

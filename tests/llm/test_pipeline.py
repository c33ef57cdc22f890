from collections import Counter

import pytest

import corpus_pipeline
from backhaul.llm.tables import COLUMNS
from backhaul.runtime import checkpoint
from tests.llm.brute_force import sha256
from tests.llm.samples import (
    create_data_dir,
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_records

# A near duplicate, an exact duplicate, junk text and a fake password, mixed in with clean and edge-case documents.
CLEAN_DOCUMENTS = [(100 + i, generate_text(100 + i, 120)) for i in range(40)]
DIRTY_DOCUMENTS = [
    (200, generate_text(100, 119)),
    (201, generate_text(101, 120)),
    (202, generate_text(202, 120).replace(" ", " $$$ ")),
    (203, generate_text(203, 120) + " password=madeup"),
]


@pytest.fixture(scope="module")
def stages(spark) -> dict[str, list[dict]]:
    docs = documents(
        spark, make_edge_case_documents() + CLEAN_DOCUMENTS + DIRTY_DOCUMENTS
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = checkpoint(stage(spark, add_conflicting_columns(docs), ""))
        results[name] = collect_records(docs)
    return results


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_filters_drop_junk_and_duplicates_but_keep_clean_documents(stages):
    clean_ids = [doc_id for doc_id, _ in CLEAN_DOCUMENTS]
    assert ids(stages["quality_rules"]) == Counter(
        [7, 7, 7, None, None, -11, 12, *clean_ids, 200, 201, 203]
    )
    assert (
        ids(stages["near_dedup"])
        == ids(stages["secret_scan"])
        == Counter([7, 7, None, -11, 12, *clean_ids, 203])
    )


def test_each_stage_consumes_previous_stage_output(stages):
    (redacted_row,) = [
        row for row in stages["secret_scan"] if row not in stages["near_dedup"]
    ]
    decoded_hashes = Counter(
        (row["doc_id"], row["decoded_sha256"]) for row in stages["bpe_encoding"]
    )

    assert redacted_row["text"].endswith("password=[SECRET]") and redacted_row[
        "n_chars"
    ] == len(redacted_row["text"])
    assert all(row in stages["secret_scan"] for row in stages["source_mixing"])
    assert ids(stages["source_mixing"])[203] == 2
    assert decoded_hashes == Counter(
        (row["doc_id"], sha256(row["text"])) for row in stages["source_mixing"]
    )
    assert all(
        tuple(rows[0]) == COLUMNS["documents"] for rows in list(stages.values())[:-1]
    )


def test_redaction_leaves_edge_case_rows_unchanged(spark):
    docs = documents(spark, make_edge_case_documents())
    assert collect_records(corpus_pipeline.redact(spark, docs, "")) == collect_records(
        docs
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, create_data_dir(tmp_path, "documents", documents(spark, []))
    ).isEmpty()

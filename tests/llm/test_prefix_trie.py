import pytest

from backhaul.llm.prefix_trie import build_prefix_trie
from backhaul.runtime import create_local_df
from tests.llm.plain_conversations import (
    TURNS_SCHEMA,
    group_by_conversation,
    make_edge_case_turns,
    build_trie_rows,
)
from tests.llm.samples import add_conflicting_columns
from tests.support import settings


def test_edge_case_conversations_match_reference_trie_across_bands_and_batches(
    spark, crowded
):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = build_prefix_trie(
            add_conflicting_columns(
                create_local_df(spark, make_edge_case_turns(), TURNS_SCHEMA)
            ),
            band_height=6,
        ).collect()
    assert sorted(map(tuple, actual)) == build_trie_rows(
        group_by_conversation(make_edge_case_turns())
    )


def test_counts_only_listed_conversations_including_those_without_turns(spark):
    # Synthetic conversation turns.
    rows = [
        (1, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, 1, "tool", "é"),
        (3, 0, "usera", ""),
        (9, 0, "user", "b"),
    ]
    conv_ids_df = create_local_df(spark, zip([0, 1, 2, 2, 3, None]), "conv_id long")
    actual = build_prefix_trie(
        create_local_df(spark, rows, TURNS_SCHEMA), conv_ids_df
    ).collect()
    assert sorted(map(tuple, actual)) == build_trie_rows(
        group_by_conversation(rows[:-1]) | {0: []}
    )


def test_empty_input_returns_no_nodes_and_invalid_band_height_raises(spark):
    assert build_prefix_trie(create_local_df(spark, [], TURNS_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="two turns high"):
        build_prefix_trie(create_local_df(spark, [], TURNS_SCHEMA), band_height=1)

from itertools import product

from backhaul.llm import repair_automaton
from backhaul.llm.repair import repair_conversations
from backhaul.llm.repair_automaton import EditCosts, solve_repairs
from backhaul.runtime import create_local_df
from tests.llm.plain_conversations import (
    TURNS_SCHEMA,
    group_by_conversation,
    find_min_cost_repair,
    make_edge_case_turns,
    build_repair_summary,
)
from tests.llm.samples import add_conflicting_columns


def test_finds_optimal_repair_for_short_signatures_and_solves_each_suffix_once(
    monkeypatch,
):
    calls = []
    original_node_before = repair_automaton.node_before
    monkeypatch.setattr(
        repair_automaton,
        "node_before",
        lambda *args: calls.append(1) or original_node_before(*args),
    )
    signatures = sorted(
        "".join(symbols)
        for length in range(5)
        for symbols in product("suaoSUAx", repeat=length)
    )

    for reversed_signature, cost, edit_script in solve_repairs(signatures, EditCosts()):
        defects = [
            "blank" if symbol == "x" else symbol.isupper() and "truncated"
            for symbol in reversed_signature[::-1]
        ]
        assert (cost, edit_script) == find_min_cost_repair(
            list(zip(reversed_signature[::-1].lower(), reversed_signature, defects))
        )[:2]
    assert len(calls) == len(signatures) - 1


def test_repairs_very_long_conversation_without_truncation():
    ((_, cost, edit_script),) = solve_repairs(
        [("ua" * 20_000 + "x")[::-1]], EditCosts()
    )
    assert (cost, edit_script) == (2, "K" * 40_000 + "D")


def test_edge_case_conversation_repairs_match_reference(spark, crowded, monkeypatch):
    monkeypatch.setattr("backhaul.llm.repair._TURNS_PER_PIECE", 7)
    turns = add_conflicting_columns(
        create_local_df(spark, make_edge_case_turns(), TURNS_SCHEMA)
    )
    actual = (
        repair_conversations(turns)
        .summary(turns.select("conv_id").union(spark.sql("SELECT 999L")))
        .collect()
    )

    expected = [
        build_repair_summary(*conversation)
        for conversation in (
            group_by_conversation(make_edge_case_turns()) | {999: []}
        ).items()
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_inserts_missing_turns_when_insert_cost_is_low(spark):
    # Synthetic conversation turns.
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 2, "assistant", "Hello."),
        (1, 3, "tool", "Why?"),
        (1, 4, "agent", "So."),
    ]
    repair = repair_conversations(
        create_local_df(spark, rows, TURNS_SCHEMA),
        EditCosts(rerole=3, delete=9, insert=1),
    )

    assert tuple(repair.report().first()) == (1, 1, 0, 0, 0, 3, 4, "KIKRK")
    assert [tuple(row)[2:] for row in repair.turns().orderBy("turn").collect()] == [
        ("system", "Be kind.", "K"),
        ("user", "", "I"),
        ("assistant", "Hello.", "K"),
        ("user", "Why?", "R"),
        ("agent", "So.", "K"),
    ]


def test_empty_input_returns_no_repairs(spark):
    turns = create_local_df(spark, [], TURNS_SCHEMA)
    assert repair_conversations(turns).summary(turns).isEmpty()

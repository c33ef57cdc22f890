"""Pure-Python reference implementations of the conversation operators, and synthetic conversations to test them on."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

from tests.llm.samples import generate_text

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_edge_case_turns() -> list[tuple]:
    """Generate turns with nulls in every column, ties, duplicates, a very long text and skewed conversation sizes."""
    rng = random.Random(1)
    roles = [
        "user",
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        "Ünknown",
        "usher",
        None,
    ]
    texts = ["Hi.", "Hé 😀!\n", "cut off", "Why? ", " \t", "", None]
    rows = [
        (
            conv,
            rng.choice([turn, turn, turn, 2, None]),
            rng.choice(roles[: 1 + 3 * turn]),
            rng.choice(texts),
        )
        for conv in range(-20, 70)
        for turn in range(rng.randrange(7))
    ]
    rows += [
        (70_000 * conv, turn, "user", "Same.")
        for conv in range(1, 30)
        for turn in (0, 5)
    ]
    rows += [
        (conv, turn, roles[turn * turn % 5], f"{turn % 150}.")
        for conv in (80, 81)
        for turn in range(conv * 2)
    ]
    return [
        *rows,
        (90, 0, "user", generate_text(1, 100_000)),
        (90, 1, "assistant", "Long."),
        (None, 0, "user", "Lost."),
    ]


def group_by_conversation(rows: list[tuple]) -> dict[int, list[tuple]]:
    """Return the sorted (turn, role, text) rows of each conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
        for key, turns in conversations.items()
    }


def build_trie_rows(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Return one row per prefix trie node, with fields in the operator's column order."""
    rows = []

    def visit(
        conv_ids: list[int], depth: int, parent: int | None, text_bytes: int
    ) -> tuple[int, int]:
        branches = defaultdict(list)
        terminal_ids = [key for key in conv_ids if len(conversations[key]) == depth]
        for key in conv_ids:
            if len(conversations[key]) > depth:
                branches[conversations[key][depth][1:]].append(key)
        child_totals = [
            visit(child_ids, depth + 1, conv_ids[0], len(text.encode()))
            for (_, text), child_ids in branches.items()
        ]
        totals = (
            sum(child[0] for child in child_totals) or 1,
            sum(child[1] for child in child_totals) + (len(conv_ids) - 1) * text_bytes,
        )
        terminal_digest = sha256(",".join(map(str, terminal_ids)))
        rows.append(
            (
                conv_ids[0],
                depth,
                parent,
                len(conv_ids),
                len(branches),
                *totals,
                terminal_digest,
                len(terminal_ids),
            )
        )
        return totals

    visit(sorted(conversations), 0, None, 0)
    return sorted(rows)


def find_min_cost_repair(turns: list[tuple]) -> tuple[int, str, tuple]:
    """Return the cost, edit script and repaired turns for (role, text, fault) rows by forward search over role initials."""

    @cache
    def search(position: int, initials: str, n_inserted: int) -> tuple:
        candidates = (
            [(0, "", ())]
            if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials)
            else []
        )
        edits = [
            ("I", 5, 0, (role, "")) for role in ("user", "assistant") if n_inserted < 2
        ]
        if position < len(turns):
            role, text, fault = turns[position]
            edits.append(("D", 2, 1, None))
            if fault not in ("blank", "duplicate"):
                penalty = 5 * (fault == "truncated")
                edits.append(("K", penalty, 1, (role, text)))
                edits += [
                    ("R", 1 + penalty, 1, (new_role, text))
                    for new_role in ("user", "assistant")
                ]
        for edit, cost, consumed, turn in edits:
            next_initials = initials + ((turn[0][:1] or "?") if turn else "")
            if re.fullmatch("s?(ua)*u?", next_initials):
                suffix = search(
                    position + consumed,
                    next_initials.replace("uaua", "ua"),
                    0 if consumed else n_inserted + 1,
                )
                candidates.append(
                    (
                        cost + suffix[0],
                        edit + suffix[1],
                        ((turn,) if turn else ()) + suffix[2],
                    )
                )
        return min(candidates, default=(10**9, "", ()))

    return search(0, "", 0)


def build_repair_summary(conv_id: int, rows: list[tuple]) -> tuple:
    """Return a conversation's repair summary, with fields in the operator's column order."""
    turns, seen = [], set()
    for _, role, text in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        faults = {
            "blank": not non_whitespace,
            "duplicate": (role, text) in seen,
            "truncated": non_whitespace and non_whitespace[-1] not in ".!?",
        }
        turns.append(
            (role, text, next((fault for fault in faults if faults[fault]), None))
        )
        seen.add((role, text))
    turn_numbers = {turn for turn, *_ in rows} - {None}
    counts = Counter(fault for *_, fault in turns)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(turns)
    )
    cost, edit_script, repaired = find_min_cost_repair(turns)
    digest = sha256("\n".join(map(":".join, repaired)))
    return (
        conv_id,
        gaps,
        counts["blank"],
        counts["duplicate"],
        counts["truncated"],
        invalid_transitions,
        cost,
        edit_script,
        digest,
    )

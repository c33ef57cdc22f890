"""Repair conversations so that each is an optional system turn followed by pairs of user and assistant turns.

Turns are classified on a narrow projection and encoded as one signature per conversation, one byte per turn. The
distinct signatures are reversed and sorted, so those with a common suffix are adjacent and share automaton nodes; only
the path at each partition boundary is built twice. Texts are joined back once, to the retained turns.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.llm.batches import to_list_array
from backhaul.llm.repair_automaton import (
    FORCED_DELETE,
    ROLE_INITIALS,
    SYMBOLS,
    EditCosts,
    solve_repairs,
)
from backhaul.llm.rows import checkpoint_and_release_shuffle
from backhaul.llm.turns import (
    EMPTY_SHA256,
    with_turn_position,
    hash_concatenated_by_key,
    normalize_turns,
)
from backhaul.operators.joins import lookup

FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")

_WHITESPACE = " \t\n\x0b\x0c\r"
_TURNS_PER_PIECE = 4_096
_SIGNATURES_PER_BATCH = 1_000


@dataclass(frozen=True)
class RepairResult:
    """The result of ``repair_conversations``."""

    _plans: DataFrame
    _placed: DataFrame
    _plain: DataFrame

    def report(self) -> DataFrame:
        """Return per-conversation counts of missing turn numbers (``gaps``), each fault and ``illegal`` role
        transitions, plus the repair's ``cost`` and edit script (``audit``): K(eep), R(erole), D(elete), I(nsert).
        """
        return self._plans.select("conv_id", *COUNTS, "audit")

    def turns(self) -> DataFrame:
        """Return the repaired turns: ``conv_id``, zero-based ``turn``, ``role``, ``text`` and the ``edit`` applied."""
        planned_turns = self._plans.select(
            "conv_id", F.size("sources").alias("length"), "sources"
        ).select("conv_id", "length", F.posexplode("sources").alias("place", "source"))
        source_turns = self._placed.select("conv_id", "position", "said")
        # Retained turns have unique content within a conversation, and duplicates are dropped before the shuffle.
        texts = self._plain.select("conv_id", "said", "role", "text").dropDuplicates(
            ["conv_id", "said"]
        )
        joined = planned_turns.withColumn("position", F.abs("source")).join(
            source_turns, ["conv_id", "position"], "left"
        )
        return joined.join(texts.hint("merge"), ["conv_id", "said"], "left").selectExpr(
            "conv_id",
            "bigint(place) AS turn",
            "CASE WHEN source > 0 THEN role WHEN (length - place) % 2 = 0 THEN 'user' ELSE 'assistant' END AS role",
            "coalesce(text, '') AS text",
            "CASE WHEN source > 0 THEN 'K' WHEN source < 0 THEN 'R' ELSE 'I' END AS edit",
        )

    def summary(self, conversations: DataFrame) -> DataFrame:
        """Return the ``report`` for each ID in ``conversations``, with ``repaired_sha256`` of its ``role:text`` lines.
        IDs without turns get zero counts and an empty audit."""
        lines = F.concat_ws(":", "role", "text")
        digests = hash_concatenated_by_key(
            self.turns(), "conv_id", F.col("turn"), lines, "\n"
        ).toDF("conv_id", "repaired_sha256")
        reports = (
            conversations.select("conv_id")
            .dropna()
            .distinct()
            .join(self.report(), "conv_id", "left")
        )
        defaults = dict.fromkeys(COUNTS, 0) | {
            "audit": "",
            "repaired_sha256": EMPTY_SHA256,
        }
        return reports.join(digests, "conv_id", "left").fillna(defaults)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Find each conversation's faults and the minimum-cost edits that make its role initials match ``(s?(ua)+)?``.

    Each turn gets the first fault that applies: blank; duplicate, if an earlier turn has the same role and text;
    truncated, if it doesn't end in ``.``, ``!`` or ``?``. Blank and duplicate turns are always deleted. Cost ties are
    broken by taking the first edit script in ASCII order.

    Turns are ordered by ``with_turn_position``, and a null role or text is treated as empty. Texts of any length are
    compared in full, and a repeated row counts as a duplicate. Extra columns and rows with a null ``conv_id`` are
    ignored. Empty input gives empty output.
    """
    if costs.insert <= 0 or min(costs) < 0:
        raise ValueError(
            f"No edit may be rewarded, and inserts must cost something: {costs}"
        )
    normalized = normalize_turns(turns)
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    indexed_turns = checkpoint_and_release_shuffle(
        with_turn_position(
            checkpoint_and_release_shuffle(
                normalized.withColumn("last", last_char).drop("text")
            )
        )
    )
    summaries = checkpoint_and_release_shuffle(
        _summarize_signatures(
            _build_signatures(indexed_turns).join(_count_gaps(indexed_turns), "conv_id")
        )
    )
    plans = lookup(
        summaries,
        checkpoint_and_release_shuffle(_solve_signatures(summaries, costs)),
        "backwards",
        "conv_id",
    )
    return RepairResult(
        checkpoint_and_release_shuffle(plans.drop("backwards")),
        indexed_turns,
        normalized,
    )


def _build_signatures(indexed_turns: DataFrame) -> DataFrame:
    first_occurrences = indexed_turns.groupBy("conv_id", "said").agg(
        F.min("position").alias("position"), F.lit(True).alias("is_first")
    )
    fault_conditions = {
        "blank": F.col("last") == "",
        "duplicate": F.col("is_first").isNull(),
        "truncated": ~F.col("last").isin(*".!?"),
        "sound": F.lit(True),
    }
    fault_symbols = F.coalesce(
        *[
            F.when(condition, SYMBOLS[fault])
            for fault, condition in fault_conditions.items()
        ]
    )
    role_indices = [
        F.when(F.col("role").startswith(initial), index)
        for index, initial in enumerate(ROLE_INITIALS, 1)
    ]
    symbol = F.substring(
        fault_symbols, F.coalesce(*role_indices, F.lit(len(ROLE_INITIALS))), 1
    )

    def concat_ordered(order_col: str, part: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct(order_col, part.alias("part"))))[
                "part"
            ],
            "",
        )

    flagged_turns = indexed_turns.join(
        first_occurrences.drop("said"), ["conv_id", "position"], "left"
    )
    by_chunk = flagged_turns.groupBy(
        "conv_id", F.expr(f"position div {_TURNS_PER_PIECE}").alias("piece")
    )
    by_conversation = by_chunk.agg(
        concat_ordered("position", symbol).alias("symbols")
    ).groupBy("conv_id")
    return by_conversation.agg(
        concat_ordered("piece", F.col("symbols")).alias("signature")
    )


def _count_gaps(indexed_turns: DataFrame) -> DataFrame:
    gap_count_sql = (
        "CAST(max(turn) AS decimal(20)) - min(turn) + 1 - count(DISTINCT turn)"
    )
    return indexed_turns.groupBy("conv_id").agg(
        F.expr(f"bigint(least(coalesce({gap_count_sql}, 0), {2**63 - 1})) AS gaps")
    )


def _summarize_signatures(signatures: DataFrame) -> DataFrame:
    """Count faults and illegal transitions, and add the reversed signature (``backwards``) in automaton symbols."""
    initials = F.translate(
        "signature", "".join(SYMBOLS.values()), ROLE_INITIALS * len(SYMBOLS)
    )
    n_valid_transitions = F.regexp_count(initials, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    delete_symbols = SYMBOLS["blank"] + SYMBOLS["duplicate"]
    return signatures.select(
        "conv_id",
        "gaps",
        *[
            F.regexp_count("signature", F.lit(f"[{SYMBOLS[fault]}]"))
            .cast("long")
            .alias(fault)
            for fault in FAULTS
        ],
        (F.length("signature") - 1 - n_valid_transitions).cast("long").alias("illegal"),
        F.reverse(
            F.translate(
                "signature", delete_symbols, FORCED_DELETE * len(delete_symbols)
            )
        ).alias("backwards"),
    )


def _solve_signatures(summaries: DataFrame, costs: EditCosts) -> DataFrame:
    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solutions = solve_repairs(
            (
                signature
                for batch in batches
                for signature in batch["backwards"].to_pylist()
            ),
            costs,
        )
        while chunk := list(islice(solutions, _SIGNATURES_PER_BATCH)):
            signatures, total_costs, audits = map(list, zip(*chunk))
            source_positions = to_list_array(list(map(_parse_source_positions, audits)))
            yield pa.record_batch(
                {
                    "backwards": signatures,
                    "cost": total_costs,
                    "audit": audits,
                    "sources": source_positions,
                }
            )

    sorted_signatures = summaries.select("backwards").distinct().orderBy("backwards")
    return sorted_signatures.mapInArrow(
        solve_partition,
        "backwards string, cost long, audit string, sources array<long>",
    )


def _parse_source_positions(audit: str) -> np.ndarray:
    """Return each repaired turn's one-based source position: negated if its role changed, 0 if it was inserted."""
    edits = np.frombuffer(audit.encode(), "S1")
    signs = (edits == b"K").astype(np.int64) - (edits == b"R")
    return (signs * np.cumsum(edits != b"I"))[edits != b"D"]

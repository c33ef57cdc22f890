"""Running totals and ranks over groups of any size.

A standard window function sends a whole group to one task. Here the table is range-partitioned into equal slices
along the sort order instead. A small aggregation computes each group's offset, its total before each slice. The
offsets are prepended to the slice as extra rows, and standard window functions then run within it. The rows are
shuffled once, regardless of the number of groupings.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from backhaul.functions.sql import aliased_columns, with_sql_columns
from backhaul.operators.skew import compute_range_slices

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class RunningTotal:
    """The sum (or ``max``, ``min``) of ``value`` over the preceding rows in the same ``by`` group."""

    name: str
    value: str
    by: tuple[str, ...] = ()
    combine: str = "sum"


def over(partition_by: Sequence[str], order_by: Sequence[str], frame: str = "") -> str:
    """Build a SQL ``OVER`` clause."""
    partition_clause = (
        f"PARTITION BY {', '.join(partition_by)} " if partition_by else ""
    )
    return f"OVER ({partition_clause}ORDER BY {', '.join(order_by)} {frame})"


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    totals: Sequence[RunningTotal],
    rows: int | None = None,
) -> DataFrame:
    """Add a column for each running total, excluding the current row; it is null where no rows precede.

    The ``order_by`` columns sort ascending, nulls first, and must uniquely identify rows within a group. ``df`` is
    scanned several times, so checkpoint it if it is expensive to compute. Pass its approximate row count as ``rows``
    to avoid a ``count()``.
    """
    groupings = list(dict.fromkeys(total.by for total in totals))
    slices = compute_range_slices(
        df, order_by, df.count() if rows is None else rows, row_cost=len(groupings)
    )
    if slices.count == 1:
        return with_sql_columns(
            df,
            {
                t.name: f"{t.combine}({t.value}) {over(t.by, order_by, PRECEDING_ROWS_FRAME)}"
                for t in totals
            },
        )

    term_columns = {
        term: f"_term{i}"
        for i, term in enumerate(dict.fromkeys((t.combine, t.value) for t in totals))
    }
    sliced = with_sql_columns(
        df,
        {name: value for (_, value), name in term_columns.items()}
        | {"_slice": slices.number},
    )
    offsets, grouping_ids = _compute_slice_offsets(
        sliced,
        groupings,
        {name: agg_func for (agg_func, _), name in term_columns.items()},
    )
    with_offsets = sliced.unionByName(
        offsets, allowMissingColumns=True
    ).repartitionById(slices.count, "_slice")

    def build_slice_window_expr(total: RunningTotal) -> str:
        value_expr = f"IF(_grouping != {grouping_ids[total.by]}, NULL, {term_columns[total.combine, total.value]})"
        offsets_first_window = over(
            [*total.by, "_slice"],
            ["_grouping NULLS LAST", *order_by],
            PRECEDING_ROWS_FRAME,
        )
        return f"{total.combine}({value_expr}) {offsets_first_window}"

    with_totals = with_sql_columns(
        with_offsets, {total.name: build_slice_window_expr(total) for total in totals}
    )
    return with_totals.filter("_grouping IS NULL").drop(
        "_slice", "_grouping", *term_columns.values()
    )


def _compute_slice_offsets(
    sliced: DataFrame, groupings: Sequence[tuple], agg_funcs: dict[str, str]
) -> tuple[DataFrame, dict]:
    """Return one offset row per grouping, group and slice, holding the group's totals over the preceding slices.

    Also returns the value of the ``_grouping`` column for each grouping.
    """
    keys = list(dict.fromkeys(key for group_by in groupings for key in group_by))
    grouping_ids = {
        group_by: sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in group_by
        )
        for group_by in groupings
    }
    grouping_sets = {
        grouping_id: ["_slice", *group_by]
        for group_by, grouping_id in grouping_ids.items()
    }
    slice_totals = sliced.groupingSets(
        list(grouping_sets.values()), "_slice", *keys
    ).agg(
        *aliased_columns(
            {"_grouping": "grouping_id()"}
            | {name: f"{agg_func}({name})" for name, agg_func in agg_funcs.items()}
        )
    )
    preceding_window = over(["_grouping", *keys], ["_slice"], PRECEDING_ROWS_FRAME)
    offset_exprs = {
        name: f"{agg_func}({name}) {preceding_window}"
        for name, agg_func in agg_funcs.items()
    }
    offsets = with_sql_columns(
        slice_totals, offset_exprs | {"_continues": f"count(1) {preceding_window} > 0"}
    )
    return offsets.filter("_continues").drop("_continues"), grouping_ids


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    group_by: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Add a one-based bigint row number within each group, ordered by ``order_by``."""
    preceding_counts = running_totals(
        df,
        [*group_by, *order_by],
        [RunningTotal(output_col, "1", tuple(group_by))],
        rows,
    )
    return with_sql_columns(
        preceding_counts, {output_col: f"coalesce({output_col}, 0) + 1"}
    )


def with_average_rank(
    counts: DataFrame,
    value_col: str,
    count_col: str,
    output_col: str,
    group_by: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Add the average rank of each distinct value in ``value_col``, given its frequency in ``count_col``."""
    preceding_counts = running_totals(
        counts,
        [*group_by, value_col],
        [RunningTotal(output_col, count_col, tuple(group_by))],
        rows,
    )
    return with_sql_columns(
        preceding_counts,
        {output_col: f"coalesce({output_col}, 0) + ({count_col} + 1) / 2"},
    )

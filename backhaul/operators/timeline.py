"""Per-key lookback aggregations, the basis of all point-in-time features.

Every lookback is expressed as a cumulative total over the key's rows of at least a given age. A trailing window is
the difference of two such totals, which Spark evaluates in one linear pass where a sliding frame would be quadratic.

Non-skewed keys use one shuffle and plain window functions. Hot keys are sliced by *time of day*. Windows span whole
days, so both bounds of a row's windows fall in the row's own slice, and the other slices can be pre-aggregated
into a few summary rows per day. The same window functions then run on every slice, without replicating any
input rows.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.functions.dates import MICROS_PER_DAY
from backhaul.functions.sql import is_in, aliased_columns, stack_expr, with_sql_columns
from backhaul.operators.running import (
    PRECEDING_ROWS_FRAME,
    RunningTotal,
    over,
    running_totals,
)
from backhaul.operators.skew import HotKeys, compute_range_slices, find_hot_keys
from backhaul.runtime import checkpoint, parallelism

# Event time column, in microseconds. Rows with a null time get null results and are excluded from all totals.
TIME = "_time"
EVENT_ORDER = (TIME, "order_id")


@dataclass(frozen=True)
class Past:
    """The sum (or ``max``) of ``value`` over rows with the same key that are at least ``age`` microseconds older.

    Age 0 includes all preceding rows in (time, order_id) order, even with the same timestamp; age 1 includes only
    strictly earlier times. Larger ages must be whole days, optionally plus one microsecond. ``within`` lists extra
    partition columns and is only supported when all totals have age 0.
    """

    name: str
    value: str
    age: int = 0
    combine: str = "sum"
    within: tuple[str, ...] = ()


def with_lookback_totals(
    df: DataFrame,
    key: str,
    totals: Sequence[Past],
    previous: Mapping[str, str] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``totals`` to a DataFrame with ``key``, ``_time`` and ``order_id`` columns. Empty windows yield null.

    ``previous`` adds lag columns evaluated on the key's preceding row, which may reference its totals. For hot keys
    this requires a checkpoint, so pass only the columns you need. ``hot`` reuses a ``find_hot_keys`` result.
    """
    if any(total.age % MICROS_PER_DAY > 1 for total in totals):
        raise ValueError(
            "An age must be a whole number of days, or one microsecond more."
        )
    if any(total.age for total in totals) and any(total.within for total in totals):
        raise ValueError(
            "Totals within further columns can't be mixed with totals that have an age."
        )
    input_cols = {
        term: f"_input{i}"
        for i, term in enumerate(dict.fromkeys((t.combine, t.value) for t in totals))
    }
    input_df = with_sql_columns(
        df, {name: _null_if_undated(expr) for (_, expr), name in input_cols.items()}
    )
    totals = [
        replace(total, value=input_cols[total.combine, total.value]) for total in totals
    ]
    previous = {name: _null_if_undated(expr) for name, expr in (previous or {}).items()}

    hot = find_hot_keys(df, key) if hot is None else hot
    result = _with_window_totals(
        input_df.filter(f"NOT {hot.condition}") if hot else input_df,
        [key],
        EVENT_ORDER,
        totals,
    )
    result = with_sql_columns(
        result,
        {
            name: f"lag({expr}) {over([key], EVENT_ORDER)}"
            for name, expr in previous.items()
        },
    )
    if hot:
        hot_df = _with_sliced_totals(
            input_df.filter(hot.condition), key, totals, hot.rows
        )
        result = result.unionByName(
            _with_previous(hot_df, key, previous, hot.rows) if previous else hot_df
        )
    return result.drop(*input_cols.values())


def _null_if_undated(expr: str) -> str:
    return f"IF({TIME} IS NULL, NULL, {expr})"


def _preceding_range_frame(offset: int) -> str:
    return f"RANGE BETWEEN UNBOUNDED PRECEDING AND {offset} PRECEDING"


def _with_window_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], totals: Sequence[Past]
) -> DataFrame:
    def build_window(total: Past) -> str:
        partition_by = [*keys, *total.within]
        return (
            over(partition_by, [TIME], _preceding_range_frame(total.age))
            if total.age
            else over(partition_by, order_by, PRECEDING_ROWS_FRAME)
        )

    # Evaluate row frames first so the range frames can reuse their sort.
    sorted_totals = sorted(totals, key=lambda total: (total.within, total.age))
    return with_sql_columns(
        df, {t.name: f"{t.combine}({t.value}) {build_window(t)}" for t in sorted_totals}
    )


def _with_sliced_totals(
    df: DataFrame, key: str, totals: Sequence[Past], row_count: int
) -> DataFrame:
    if not any(total.age for total in totals):
        running_specs = [
            RunningTotal(total.name, total.value, (key, *total.within), total.combine)
            for total in totals
        ]
        return running_totals(df, [key, *EVENT_ORDER], running_specs, row_count)

    time_of_day_df = with_sql_columns(
        df, {"_clock": f"pmod({TIME}, {MICROS_PER_DAY})", "_side": "0"}
    )
    slices = compute_range_slices(
        time_of_day_df, [key, "_clock", "order_id"], row_count
    )
    sliced_df = with_sql_columns(time_of_day_df, {"_slice": slices.number})
    summary_rows = _build_slice_summary_rows(
        sliced_df,
        key,
        {total.value: total.combine for total in totals},
        slices.cut_values("_clock"),
    )
    combined_df = sliced_df.unionByName(
        summary_rows, allowMissingColumns=True
    ).repartitionById(slices.count, "_slice")
    result = _with_window_totals(
        combined_df, [key, "_slice"], [TIME, "_side", "order_id"], totals
    )
    return result.filter("_side = 0").drop("_clock", "_side", "_slice")


def _build_slice_summary_rows(
    sliced_df: DataFrame,
    key: str,
    input_aggs: Mapping[str, str],
    boundary_times: Collection[int],
) -> DataFrame:
    """Build up to four rows per key, slice and day that aggregate the key's other slices on that day.

    On each ``_side`` of the slice (-1 before, 1 after), one row sits a microsecond outside the bound and aggregates
    all times beyond it. A second sits on the bound itself and covers rows in other slices with that same timestamp.
    """
    bound_exprs = {"_opens": "min(_opens)", "_closes": "max(_closes)"}
    dated_df = with_sql_columns(
        sliced_df.filter(f"{TIME} IS NOT NULL"),
        {
            "_day": f"{TIME} - _clock",
            "_cut": f"IF({is_in('_clock', boundary_times)}, _clock, NULL)",
            **dict.fromkeys(bound_exprs, "_clock"),
        },
    )
    agg_exprs = {name: f"{agg_func}({name})" for name, agg_func in input_aggs.items()}
    partial_aggs = checkpoint(
        dated_df.groupBy(key, "_slice", "_day", "_cut").agg(
            *aliased_columns(bound_exprs | agg_exprs)
        )
    )

    slice_bounds = (
        partial_aggs.groupBy(key, "_slice")
        .agg(*aliased_columns(bound_exprs | {"_is_end": "true"}))
        .withColumnRenamed(key, "_owner")
    )
    days = (
        partial_aggs.select(key, "_day")
        .repartition(parallelism(partial_aggs.sparkSession), key, "_day")
        .distinct()
    )
    daily_bounds = days.join(slice_bounds, F.expr(f"{key} <=> _owner"))
    unpivoted_bounds = daily_bounds.unionByName(
        partial_aggs, allowMissingColumns=True
    ).selectExpr("*", stack_expr({-1: "_opens", 1: "_closes"}, "_side", "_end"))
    windows = {
        1: over([key, "_day", "_side"], ["-_side * _end"], _preceding_range_frame(1)),
        0: over(
            [key, "_day", "_side", "_end"],
            ["-_side * _slice"],
            _preceding_range_frame(1),
        ),
    }
    other_slice_totals = with_sql_columns(
        unpivoted_bounds,
        {
            f"{name}_{step}": f"{expr} {window}"
            for step, window in windows.items()
            for name, expr in agg_exprs.items()
        },
    )
    unpivot_expr = stack_expr(
        {step: [f"{name}_{step}" for name in input_aggs] for step in windows},
        "_step",
        *input_aggs,
    )
    summary_rows = other_slice_totals.filter("_is_end").selectExpr(
        key, "_slice", "_side", "_day", "_end", unpivot_expr
    )
    return summary_rows.dropna("all", subset=list(input_aggs)).selectExpr(
        key, "_slice", "_side", f"_day + _end + _side * _step AS {TIME}", *input_aggs
    )


def _with_previous(
    df: DataFrame, key: str, previous: Mapping[str, str], row_count: int
) -> DataFrame:
    fields = ", ".join(
        [*EVENT_ORDER, *(f"{expr} AS {name}" for name, expr in previous.items())]
    )
    lag_spec = RunningTotal("_previous", f"struct({fields})", (key,), "max")
    lagged_df = running_totals(
        checkpoint(df), [key, *EVENT_ORDER], [lag_spec], row_count
    )
    return with_sql_columns(
        lagged_df, {name: f"_previous.{name}" for name in previous}
    ).drop("_previous")

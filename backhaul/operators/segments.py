"""Return rates by segment. Many dimensions share one scan and one pre-aggregated shuffle."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from backhaul.functions.numbers import ratio
from backhaul.functions.sql import (
    aliased_exprs,
    case_when,
    literal,
    aliased_columns,
    recode,
    stack_expr,
    with_sql_columns,
)
from backhaul.operators.joins import lookup
from backhaul.operators.running import with_average_rank
from backhaul.roles import LABEL
from backhaul.runtime import checkpoint

RATE_MEASURES = {
    "order_count": "count(1)",
    "return_count": f"sum({LABEL})",
    "return_rate": f"sum({LABEL}) / count(1)",
}


def overall_return_rate(orders: DataFrame) -> float:
    """Return the mean of the label column, or 0 for an empty table."""
    return orders.selectExpr(f"coalesce(avg({LABEL}), 0D)").first()[0]


def rate_table(
    orders: DataFrame,
    dimensions: Mapping[str, str | Iterable[str]],
    key_cols: Sequence[str] = ("dimension", "segment"),
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``order_count``, ``return_count``, ``return_rate`` and any ``extra_aggs`` per dimension and segment.

    ``dimensions`` maps each dimension to its segment expression(s), and ``key_cols`` names the output key columns.
    An order with a null segment is excluded from that dimension only.
    """
    unpivoted = orders.selectExpr("*", stack_expr(dimensions, *key_cols))
    non_null_segments = unpivoted.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in key_cols[1:])
    )
    return non_null_segments.groupBy(*key_cols).agg(
        *aliased_columns(RATE_MEASURES | dict(extra_aggs or {}))
    )


def with_share(
    counts: DataFrame, group_by: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Add each row's share of its group's ``count_col`` total. Totals are joined back, so groups can be of any size."""
    keyed = with_sql_columns(
        counts, {"_group": f"to_json(struct({', '.join(group_by)}))"}
    )
    totals = keyed.groupBy("_group").agg(
        *aliased_columns({"_whole": f"sum({count_col})"})
    )
    joined = lookup(keyed, totals, "_group", salt_from=", ".join(counts.columns))
    return joined.selectExpr(*counts.columns, f"{count_col} / _whole AS {output_col}")


def rate_correlations(rates: DataFrame, group_by: str) -> DataFrame:
    """Compute the order-level ``pearson`` and ``spearman`` correlations of segment return rate and label, per group.

    Both are derived from the counts in a ``rate_table``: the label is binary, so ranking it doesn't affect the
    correlation, and orders with tied rates share an average rank.
    """
    count_exprs = {"orders": "sum(order_count)", "returns": "sum(return_count)"}
    counts_by_rate = checkpoint(
        rates.groupBy(group_by, "return_rate").agg(*aliased_columns(count_exprs))
    )
    totals = counts_by_rate.groupBy(group_by).agg(
        *aliased_columns(
            {"order_count": "sum(orders)", "mean": "sum(returns) / sum(orders)"}
        )
    )
    ranked = lookup(
        with_average_rank(counts_by_rate, "return_rate", "orders", "rank", [group_by]),
        totals,
        group_by,
        "return_rate",
    )

    def build_correlation_expr(deviation: str) -> str:
        numerator = f"sum({deviation} * (returns - orders * mean))"
        denominator = (
            f"sqrt(sum(orders * pow({deviation}, 2)) * order_count * mean * (1 - mean))"
        )
        return f"IF(count(1) > 1, {ratio(numerator, denominator)}, NULL)"

    correlation_exprs = {
        "pearson": build_correlation_expr("(return_rate - mean)"),
        "spearman": build_correlation_expr("(rank - (order_count + 1) / 2)"),
    }
    return (
        ranked.groupBy(group_by, "order_count", "mean")
        .agg(*aliased_columns(correlation_exprs))
        .drop("mean")
    )


def level_counts(
    df: DataFrame,
    value_exprs: Mapping[str, str],
    extra_aggs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``frequency`` and any ``extra_aggs`` per ``column_name`` and non-null ``value`` of the named expressions."""
    unpivoted = df.selectExpr("*", stack_expr(value_exprs, "_column", "_value")).filter(
        "_value IS NOT NULL"
    )
    counts = unpivoted.groupBy("_column", "_value").agg(
        *aliased_columns({"frequency": "count(1)"} | dict(extra_aggs or {}))
    )
    return counts.selectExpr(
        *aliased_exprs({"column_name": "_column", "value": "_value"}),
        "frequency",
        *(extra_aggs or ()),
    )


def most_frequent(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return each string column's non-null mode, breaking ties by lowest value. All-null columns are omitted."""
    counts = level_counts(df, {name: name for name in columns})
    modes = counts.groupBy("column_name").agg(
        *aliased_columns({"top": "min_by(value, struct(-frequency, value))"})
    )
    return dict(modes.collect())


def rates_by_bin(
    orders: DataFrame,
    column: str,
    edges: Sequence[float],
    labels: Sequence,
    bin_col: str,
) -> DataFrame:
    """Return the edges, ``order_count`` and ``return_rate`` of the right-inclusive bins defined by ``edges``."""
    lower_edges = dict(zip(labels, edges))
    upper_edges = dict(zip(labels, edges[1:]))
    bin_expr = case_when(
        {
            label: f"double({column}) <= {literal(edge)}"
            for label, edge in upper_edges.items()
        }
    )
    rates = (
        with_sql_columns(orders.filter(f"{column} IS NOT NULL"), {bin_col: bin_expr})
        .groupBy(bin_col)
        .agg(*aliased_columns(RATE_MEASURES))
    )
    edge_exprs = {
        "lower_edge": f"double({recode(bin_col, lower_edges)})",
        "upper_edge": f"double({recode(bin_col, upper_edges)})",
    }
    return rates.selectExpr(
        bin_col, *aliased_exprs(edge_exprs), "order_count", "return_rate"
    )

"""Lookup joins, interval joins and deduplication by key."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.functions.dates import month_number
from backhaul.functions.sql import with_sql_columns
from backhaul.operators.running import over
from backhaul.operators.skew import HotKeys, find_hot_keys, hot_keys_among, slice_count
from backhaul.runtime import fits_broadcast, create_local_df

# Use more salts than tasks so that hash partitioning distributes them evenly.
_SALTS_PER_SLICE = 8


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    salt_from: str = "order_id",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join a dimension table that has one row per ``key``.

    Spark automatically broadcasts a dimension within ``spark.sql.autoBroadcastJoinThreshold``; a larger one falls
    back to ``salted_lookup``.
    """
    if fits_broadcast(dimension):
        return facts.join(dimension, key, "left")
    return salted_lookup(facts, dimension, key, salt_from, counts)


def salted_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    salt_from: str = "order_id",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup`` as a sort-merge join. Call it directly for wide rows, which are far larger in memory than on disk.

    Hot keys in ``facts`` are salted with a hash of the ``salt_from`` column(s), and only the few dimension rows for
    those keys are replicated. Detecting hot keys evaluates ``facts`` an extra time, unless ``counts`` provides the
    ``count`` of each key from a cheaper source.
    """
    hot_keys = (
        find_hot_keys(facts, key) if counts is None else hot_keys_among(counts, key)
    )
    if not hot_keys:
        return facts.join(dimension.hint("merge"), key, "left")
    salted, replicated = _salt(facts, dimension, hot_keys, salt_from)
    return salted.join(replicated.hint("merge"), [key, "_salt"], "left").drop("_salt")


def left_join_one_to_many(
    parents: DataFrame, children: DataFrame, key: str, salt_from: str
) -> DataFrame:
    """Left-join ``parents`` (one row per ``key``) with ``children`` (any number per key), salting hot keys."""
    hot_keys = None if fits_broadcast(children) else find_hot_keys(children, key)
    if not hot_keys:
        return parents.join(children, key, "left")
    salted, replicated = _salt(
        with_sql_columns(children, {"_is_child": "true"}), parents, hot_keys, salt_from
    )
    joined = replicated.join(salted, [key, "_salt"], "left")
    # A parent with a hot key always has children, so its unmatched replicas are safe to drop.
    return joined.filter(f"_is_child OR NOT {hot_keys.condition}").drop(
        "_salt", "_is_child"
    )


def _salt(
    facts: DataFrame, dimension: DataFrame, hot_keys: HotKeys, salt_from: str
) -> tuple[DataFrame, DataFrame]:
    num_salts = _SALTS_PER_SLICE * slice_count(
        facts.sparkSession, max(hot_keys.counts.values())
    )
    salted = with_sql_columns(
        facts,
        {"_salt": f"IF({hot_keys.condition}, pmod(hash({salt_from}), {num_salts}), 0)"},
    )
    return salted, dimension.selectExpr(
        "*",
        f"explode(sequence(0, IF({hot_keys.condition}, {num_salts - 1}, 0))) AS _salt",
    )


def semi_join(facts: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``facts`` whose ``key`` occurs in ``keys_df``, with the same skew handling as ``lookup``."""
    flagged = lookup(
        facts, keys_df.select(key).distinct().selectExpr(key, "true AS _wanted"), key
    )
    return flagged.filter("_wanted").selectExpr(*facts.columns)


def interval_join(
    points: DataFrame, timestamp_col: str, intervals: DataFrame, start: str, end: str
) -> DataFrame:
    """Join each point to the intervals that contain it, bounds inclusive. Intervals with a null bound never match.

    Intervals are exploded to one row per month they overlap, which makes this an equi-join instead of a nested loop.
    """
    months_expr = (
        f"explode(sequence({month_number(start)}, {month_number(end)})) AS _month"
    )
    by_month = intervals.filter(f"{start} <= {end}").selectExpr("*", months_expr)
    candidates = with_sql_columns(points, {"_month": month_number(timestamp_col)}).join(
        by_month, "_month"
    )
    in_interval = f"{timestamp_col} BETWEEN CAST({start} AS timestamp_ntz) AND CAST({end} AS timestamp_ntz)"
    return candidates.filter(in_interval).drop("_month")


def join_one_to_one(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join two tables, raising unless each key occurs exactly once in both. Shared columns come from ``left``."""
    sides = left.selectExpr(key, "1 AS side").union(right.selectExpr(key, "-1 AS side"))
    num_invalid = (
        sides.groupBy(key)
        .agg(F.expr("count(1) != 2 OR sum(side) != 0 AS stray"))
        .filter("stray")
        .count()
    )
    if num_invalid:
        raise ValueError(
            f"The tables don't line up: {num_invalid} value(s) of {key} are missing or repeated on one side."
        )
    return left.join(right.drop(*(set(left.columns) - {key})), key)


def pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], last: bool = True
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last (or first) row by the ``order_by`` expressions. Nulls sort first.

    Partial aggregation means each task shuffles only one row per key, however skewed the key is.
    """
    payload = ", ".join(name for name in df.columns if name not in keys)
    agg_expr = f"{'max_by' if last else 'min_by'}(struct({payload}), struct({', '.join(order_by)})) AS _picked"
    return df.groupBy(*keys).agg(F.expr(agg_expr)).selectExpr(*keys, "_picked.*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1 in ``rank_col``.

    Spark also applies the ``row_number`` filter before the shuffle, so each task shuffles at most ``n``
    rows per key.
    """
    return with_sql_columns(
        df, {rank_col: f"row_number() {over(keys, order_by)}"}
    ).filter(f"{rank_col} <= {n}")


def fill_missing_keys(
    df: DataFrame,
    expected_keys: Iterable[Sequence],
    schema: str,
    defaults: Mapping[str, int],
) -> DataFrame:
    """Return one summary row per expected key, including keys with no data, filling nulls from ``defaults``."""
    keys_df = create_local_df(df.sparkSession, expected_keys, schema)
    return keys_df.join(df, keys_df.columns, "left").na.fill(dict(defaults))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)

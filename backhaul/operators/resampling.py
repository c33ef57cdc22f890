"""Resampling to rebalance the classes of a training table. Results are deterministic for a given seed and input."""

import math
from collections.abc import Callable, Collection
from fractions import Fraction

from pyspark.sql import DataFrame, Row

from backhaul.functions.dates import from_micros, to_micros
from backhaul.functions.draws import normal, uniform, uniform_index
from backhaul.functions.numbers import clip
from backhaul.functions.sql import aliased_exprs, is_in, literal, with_sql_columns
from backhaul.functions.text import serial_id
from backhaul.operators.joins import lookup, salted_lookup
from backhaul.operators.quantiles import exact_medians
from backhaul.operators.running import with_row_number
from backhaul.operators.skew import slice_count
from backhaul.roles import DEFAULT_SEED, LABEL
from backhaul.runtime import checkpoint, run_concurrently
from backhaul.sources.schemas import NO_RETURN

TARGET_RETURN_RATE = 0.15
NEIGHBOUR_COUNT = 5

# Features used to compute the distance between orders in the nearest-neighbour search.
SIMILARITY_COLUMNS = (
    "age",
    "product_rating",
    "unit_price",
    "total_discount_pct",
    "total_amount",
)

_REPRICED_COLUMNS = (
    "age",
    "product_rating",
    "unit_price",
    "total_discount_pct",
    "discount_applied_amount",
    "total_amount",
)


def class_sizes(orders: DataFrame) -> Row:
    """Count the ``kept`` and ``returned`` orders."""
    return orders.selectExpr(
        f"count_if({LABEL} = 0) AS kept", f"count_if({LABEL} = 1) AS returned"
    ).first()


def _generate_copy_ids(df: DataFrame, count: int) -> DataFrame:
    spark = df.sparkSession
    return spark.range(1, count + 1, numPartitions=slice_count(spark, count)).toDF(
        "_copy"
    )


def sample_with_replacement(
    draws: DataFrame,
    draw_key: str,
    pool: DataFrame,
    pool_key: str,
    seed: int,
    pool_size: int | None = None,
) -> DataFrame:
    """Join each row of ``draws``, uniquely identified by ``draw_key``, to a uniformly sampled row of ``pool``."""
    pool_size = pool.count() if pool_size is None else pool_size
    indexed_pool = with_row_number(pool, [pool_key], "_drawn", rows=pool_size)
    indexed_draws = with_sql_columns(
        draws,
        {"_drawn": f"1 + {uniform_index(draw_key, 'source', seed, max(pool_size, 1))}"},
    )
    return lookup(indexed_draws, indexed_pool, "_drawn", draw_key).drop("_drawn")


def oversample_kept_orders(
    orders: DataFrame, target_rate: float = TARGET_RETURN_RATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add perturbed, repriced copies of random kept orders until the return rate is at most ``target_rate``.

    Adds ``is_synthetic`` and ``source_order_id``; the perturbed numeric columns are cast to double.
    """
    cast_orders = with_sql_columns(
        orders, {name: f"double({name})" for name in _REPRICED_COLUMNS}
    )
    order_stats = orders.selectExpr(
        f"count_if({LABEL} = 0)",
        f"count_if({LABEL} = 1)",
        to_micros("min(order_date)"),
        to_micros("max(order_date)"),
    )
    (num_kept, num_returned, min_micros, max_micros), medians = run_concurrently(
        orders.sparkSession,
        order_stats.first,
        lambda: exact_medians(orders, ["age", "product_rating", "unit_price"]),
    )
    original_orders = with_sql_columns(
        cast_orders, {"is_synthetic": "false", "source_order_id": "string(NULL)"}
    )
    num_synthetic = (
        math.ceil(num_returned / Fraction(str(target_rate))) - num_kept - num_returned
    )
    if num_synthetic <= 0 or not num_kept:
        return original_orders

    age, rating, price = (
        f"coalesce({name}, {literal(median)})" for name, median in medians.items()
    )
    order_date_micros = (
        "bigint(NULL)"
        if min_micros is None
        else f"{min_micros} + {uniform_index('_copy', 'date', seed, max_micros - min_micros + 1)}"
    )
    pool = cast_orders.filter(f"{LABEL} = 0")
    discount = (
        "double(coalesce(tier_discount_pct, 0) + coalesce(campaign_discount_pct, 0))"
    )
    sampled_ids = sample_with_replacement(
        _generate_copy_ids(orders, num_synthetic),
        "_copy",
        pool.select("order_id"),
        "order_id",
        seed,
        num_kept,
    )
    perturbed = with_sql_columns(
        salted_lookup(checkpoint(sampled_ids), pool, "order_id", "_copy"),
        {
            "order_id": serial_id("ORD_SYN_", "_copy", 6),
            "is_synthetic": "true",
            "source_order_id": "order_id",
            "return_id": literal(NO_RETURN),
            "return_date": "NULL",
            "order_date": from_micros(order_date_micros),
            "age": f"{age} + 2 * {normal('_copy', 'age', seed)}",
            "product_rating": f"{rating} + 0.1D * {normal('_copy', 'rating', seed)}",
            "unit_price": f"greatest({price} * (1 + 0.06D * {normal('_copy', 'price', seed)}), 1D)",
            "quantity": f"IF({uniform('_copy', 'quantity', seed)} < 0.65, 1, 2)",
            "total_discount_pct": clip(discount, 0, 0.6),
        },
    )
    synthetic_orders = with_sql_columns(
        perturbed,
        {
            "age": clip("age", 18, 75),
            "product_rating": clip("product_rating", 1, 5),
            "order_hour": "hour(order_date)",
            "expected_delivery_date": "try_add(order_date, try_multiply(INTERVAL 1 DAY, delivery_time_expected_days))",
            "delivery_date": "try_add(order_date, try_multiply(INTERVAL 1 DAY, delivery_days))",
            "discount_applied_amount": "unit_price * quantity * total_discount_pct",
            "total_amount": "unit_price * quantity * (1 - total_discount_pct)",
        },
    )
    return original_orders.unionByName(synthetic_orders.drop("_copy"))


def smote_oversample(
    points: DataFrame,
    find_neighbours: Callable,
    interpolated_indexes: Collection[int] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate the synthetic minority-class rows needed to balance the classes (SMOTE; Chawla et al., 2002).

    ``points`` has ``order_id``, the label and an array ``point``. Each synthetic row is interpolated a random fraction
    ``step`` of the way from a random ``base_id`` to ``neighbour_id``, one of the five that ``find_neighbours`` returns.
    If ``interpolated_indexes`` is set, only those array elements are interpolated. The remaining elements and any
    additional columns are copied from the base row.
    """
    class_counts = class_sizes(points)
    num_minority = min(class_counts)
    num_synthetic = max(class_counts) - min(class_counts)
    minority = points.filter(f"{LABEL} = {class_counts.index(num_minority)}")
    if num_minority < 2 or not num_synthetic:
        return minority.selectExpr(
            "*", "order_id AS base_id", "order_id AS neighbour_id", "0D AS step"
        ).limit(0)

    neighbours = checkpoint(
        find_neighbours(minority, count=NEIGHBOUR_COUNT, rows=num_minority)
    )
    sampled_bases = sample_with_replacement(
        _generate_copy_ids(points, num_synthetic),
        "_copy",
        neighbours,
        "order_id",
        seed,
        num_minority,
    )
    pairs = checkpoint(
        sampled_bases.selectExpr(
            *aliased_exprs(
                {
                    "order_id": serial_id("SYN_", "_copy", 1),
                    "base_id": "order_id",
                    "neighbour_id": f"neighbours[int({uniform_index('_copy', 'neighbour', seed, 'size(neighbours)')})]",
                    "step": uniform("_copy", "step", seed),
                }
            )
        )
    )
    with_base = salted_lookup(
        pairs, minority.withColumnRenamed("order_id", "base_id"), "base_id"
    )
    with_neighbour = salted_lookup(
        with_base,
        minority.selectExpr("order_id AS neighbour_id", "point AS _to"),
        "neighbour_id",
    )
    should_interpolate = (
        "true" if interpolated_indexes is None else is_in("place", interpolated_indexes)
    )
    point_expr = f"transform(point, (origin, place) -> IF({should_interpolate}, origin + step * (_to[place] - origin), origin))"
    return with_sql_columns(with_neighbour, {"point": point_expr}).select(
        *points.columns, "base_id", "neighbour_id", "step"
    )

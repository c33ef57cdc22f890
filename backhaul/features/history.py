"""Point-in-time history features by customer, category or other grouping.

Model versions define "earlier" differently, and mixing definitions causes label leakage, so each has its own function:

* ``strict_history``: orders with strictly earlier timestamps. Orders with the same timestamp exclude each other.
* ``with_row_exclusive_history`` and ``with_lifetime_history``: all preceding rows ordered by (order_date, order_id).
* ``with_shifted_history``: the trailing window of the *previous* order, regardless of its age.
* ``with_known_return_history``: like ``strict_history``, but a return only counts once it is known.
* ``with_lagged_label_history``: each order in the window contributes the previous order's label.

Every function preserves all input rows and columns. Orders with a null date have no history and are excluded from
the history of other orders.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from backhaul.functions.dates import MICROS_PER_DAY, to_micros, whole_days
from backhaul.functions.numbers import from_cents, ratio, ratio_or_zero, to_units
from backhaul.functions.sql import aliased_exprs, flag, with_sql_columns
from backhaul.operators.running import RunningTotal, running_totals
from backhaul.operators.skew import HotKeys
from backhaul.operators.timeline import EVENT_ORDER, TIME, Past, with_lookback_totals
from backhaul.roles import LABEL, WINDOW_DAYS
from backhaul.runtime import run_concurrently, fits_broadcast

CUSTOMER_KEY = "customer_id"

# Grouping keys for the prior return rate features, by column prefix.
PRIOR_GROUPINGS = {
    "cust": ("customer_id",),
    "sku": ("product_id",),
    "brand": ("brand",),
    "cat": ("category",),
    "province": ("province",),
    "pay": ("payment_method",),
    "channel": ("channel_type",),
    "courier": ("courier_name",),
    "cat_pay": ("category", "payment_method"),
    "cat_channel": ("category", "channel_type"),
    "brand_channel": ("brand", "channel_type"),
    "courier_province": ("courier_name", "province"),
}
_HIGH_CARDINALITY_GROUPINGS = ("cust", "sku")

LIFETIME_COLUMNS = (
    "prior_orders",
    "prior_returns",
    "prior_return_rate",
    "days_since_prior_order",
    "bought_before",
)

_EARLIER_ROWS, _EARLIER_TIMES = 0, 1

# Each order's contribution to the history aggregates.
_METRIC_EXPRS = {
    "_orders": "1",
    "_returns": flag(f"{LABEL} = 1"),
    "_cents": to_units("total_amount", 2),
}
_COUNT_METRICS = ("_orders", "_returns")


def _with_time_and_metrics(
    orders: DataFrame, metrics: Sequence[str] = tuple(_METRIC_EXPRS)
) -> DataFrame:
    return with_sql_columns(
        orders,
        {TIME: to_micros("order_date"), "_asks": "true"}
        | {name: _METRIC_EXPRS[name] for name in metrics},
    )


def _prefilter_history(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Filter ``history`` to the customers in ``orders`` before the shuffle, if their keys fit in a broadcast."""
    customers = orders.select(CUSTOMER_KEY)
    return (
        history.join(customers, CUSTOMER_KEY, "left_semi")
        if fits_broadcast(customers)
        else history
    )


def _build_timeline(orders: DataFrame, history: DataFrame | None) -> DataFrame:
    """Build the event timeline. If ``history`` is given, union it with ``orders`` and take metrics only from it."""
    if history is None:
        return _with_time_and_metrics(orders)
    history_events = _with_time_and_metrics(history).selectExpr(
        CUSTOMER_KEY, *EVENT_ORDER, *_METRIC_EXPRS
    )
    return _with_time_and_metrics(orders, ()).unionByName(
        history_events, allowMissingColumns=True
    )


def _select_features(
    timeline: DataFrame, orders: DataFrame, features: Mapping[str, str]
) -> DataFrame:
    return timeline.filter("_asks").selectExpr(
        *aliased_exprs({name: name for name in orders.columns} | dict(features))
    )


def _sum_aggregates(
    suffix: str,
    min_age: int,
    metrics: Sequence[str] = tuple(_METRIC_EXPRS),
    within: tuple = (),
) -> list[Past]:
    return [Past(f"{name}_{suffix}", name, min_age, within=within) for name in metrics]


def _window_aggregates(
    min_age: int, windows: Sequence[int], metrics: Sequence[str] = tuple(_METRIC_EXPRS)
) -> list[Past]:
    """Return lifetime sums and, for each window, sums over the events older than that window."""
    expired = [
        agg
        for days in windows
        for agg in _sum_aggregates(f"{days}d", days * MICROS_PER_DAY + 1, metrics)
    ]
    return _sum_aggregates("ever", min_age, metrics) + expired


def _last_event_aggregates(min_age: int) -> list[Past]:
    return [
        Past("_last_order", TIME, min_age, "max"),
        Past("_last_return", f"IF(_returns = 1, {TIME}, NULL)", min_age, "max"),
    ]


def _lifetime_total(amount: str) -> str:
    return f"coalesce({amount}_ever, 0)"


def _window_total(amount: str, days: int) -> str:
    return f"({_lifetime_total(amount)} - coalesce({amount}_{days}d, 0))"


def _days_since(event_time: str, default: int) -> str:
    return f"coalesce({whole_days(f'{TIME} - {event_time}')}, {default})"


def _summary_features(
    prefix: str, suffix: str, orders: str, returns: str, cents: str
) -> dict[str, str]:
    return {
        f"{prefix}_order_count{suffix}": orders,
        f"{prefix}_return_count{suffix}": returns,
        f"{prefix}_return_rate{suffix}": ratio_or_zero(returns, orders),
        f"{prefix}_spend_sum{suffix}": from_cents(cents),
    }


def _window_features(
    windows: Sequence[int], prefix: str = "hist", returns: str = "_returns"
) -> dict[str, str]:
    features = {}
    for days in windows:
        features |= _summary_features(
            prefix,
            f"_{days}d",
            *(_window_total(name, days) for name in ("_orders", returns, "_cents")),
        )
    return features


def window_columns(
    windows: Sequence[int] = WINDOW_DAYS, prefix: str = "hist"
) -> tuple[str, ...]:
    """Return the order count, return count, return rate and spend column names for each window."""
    return tuple(_window_features(windows, prefix))


def with_strict_window_history(
    orders: DataFrame, windows: Sequence[int] = WINDOW_DAYS, prefix: str = "hist"
) -> DataFrame:
    """Add the ``window_columns`` over the customer's orders in [order_date - N days, order_date)."""
    timeline = with_lookback_totals(
        _with_time_and_metrics(orders),
        CUSTOMER_KEY,
        _window_aggregates(_EARLIER_TIMES, windows),
    )
    return _select_features(timeline, orders, _window_features(windows, prefix))


def strict_history(
    orders: DataFrame,
    windows: Sequence[int] = WINDOW_DAYS,
    history: DataFrame | None = None,
) -> DataFrame:
    """Add the ``with_strict_window_history`` columns, lifetime ``hist_*`` totals and recency features.

    Recency is the number of calendar days since the last order or return, or 999 if there is none.
    With ``history`` this is an as-of join: only its rows are aggregated, and ``orders`` needs only ids and a date.
    """
    events = _build_timeline(
        orders, None if history is None else _prefilter_history(history, orders)
    )
    timeline = with_lookback_totals(
        events,
        CUSTOMER_KEY,
        _window_aggregates(_EARLIER_TIMES, windows)
        + _last_event_aggregates(_EARLIER_TIMES),
    )
    recency = {
        f"days_since{last_event}": f"coalesce({whole_days(TIME)} - {whole_days(last_event)}, 999)"
        for last_event in ("_last_order", "_last_return")
    }
    return _select_features(
        timeline,
        orders,
        _summary_features("hist", "", *map(_lifetime_total, _METRIC_EXPRS))
        | recency
        | _window_features(windows),
    )


def with_row_exclusive_history(
    orders: DataFrame, windows: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Add lifetime totals, recency features and the ``window_columns`` over the customer's preceding rows.

    Recency is the number of full 24-hour periods since the last order or return, or 999 if there is none.
    """
    timeline = with_lookback_totals(
        _with_time_and_metrics(orders),
        CUSTOMER_KEY,
        _window_aggregates(_EARLIER_ROWS, windows)
        + _last_event_aggregates(_EARLIER_ROWS),
    )
    recency = {
        f"days_since{last_event}": _days_since(last_event, 999)
        for last_event in ("_last_order", "_last_return")
    }
    return _select_features(
        timeline,
        orders,
        _summary_features("hist", "", *map(_lifetime_total, _METRIC_EXPRS))
        | recency
        | _window_features(windows),
    )


def with_lifetime_history(
    orders: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add the ``LIFETIME_COLUMNS`` over the customer's preceding rows. With none, ``days_since_prior_order`` is -1."""
    same_product = Past(
        "_same_product", flag("product_id IS NOT NULL"), within=("product_id",)
    )
    aggregates = [
        *_sum_aggregates("ever", _EARLIER_ROWS, _COUNT_METRICS),
        *_last_event_aggregates(_EARLIER_ROWS),
        same_product,
    ]
    features = {
        "prior_orders": _lifetime_total("_orders"),
        "prior_returns": _lifetime_total("_returns"),
        "prior_return_rate": ratio_or_zero("_returns_ever", "_orders_ever"),
        "days_since_prior_order": _days_since("_last_order", -1),
        "bought_before": flag("_same_product > 0"),
    }
    return _select_features(
        with_lookback_totals(
            _with_time_and_metrics(orders, _COUNT_METRICS),
            CUSTOMER_KEY,
            aggregates,
            hot=hot_keys,
        ),
        orders,
        features,
    )


def with_behavior_history(orders: DataFrame) -> DataFrame:
    """Add the customer's prior average discount and quantity, and their return history in the order's category."""
    aggregates = [
        *_sum_aggregates("ever", _EARLIER_ROWS, _COUNT_METRICS),
        *_sum_aggregates(
            "in_category", _EARLIER_ROWS, _COUNT_METRICS, within=("category",)
        ),
        Past("_discount_ever", to_units("total_discount_pct", 4)),
        Past("_quantity_ever", "quantity"),
    ]
    category_orders = "IF(category IS NULL, 0, coalesce(_orders_in_category, 0))"
    features = {
        "cust_avg_discount_before": ratio_or_zero(
            "_discount_ever", "_orders_ever * 10000D"
        ),
        "cust_avg_quantity_before": ratio_or_zero("_quantity_ever", "_orders_ever"),
        "cust_category_orders_before": category_orders,
        "cust_category_return_rate_pti": ratio_or_zero(
            "_returns_in_category", category_orders
        ),
        "is_high_risk_customer_pti": flag("5 * _returns_ever > _orders_ever"),
    }
    return _select_features(
        with_lookback_totals(
            _with_time_and_metrics(orders, _COUNT_METRICS), CUSTOMER_KEY, aggregates
        ),
        orders,
        features,
    )


def _with_shifted_windows(
    orders: DataFrame,
    key: str,
    windows: Sequence[int],
    metrics: Sequence[str],
    extra_aggregates: Sequence[Past] = (),
) -> DataFrame:
    """Add ``<metric>_shifted_<N>d``: the sum over the previous order and the orders less than N days before it."""
    aggregates = [*_sum_aggregates("ever", _EARLIER_ROWS, metrics), *extra_aggregates]
    aggregates += [
        agg
        for days in windows
        for agg in _sum_aggregates(f"{days}d", days * MICROS_PER_DAY, metrics)
    ]
    inclusive_totals = {
        f"{name}_shifted_{days}d": f"{_window_total(name, days)} + {name}"
        for days in windows
        for name in metrics
    }
    return with_lookback_totals(
        _with_time_and_metrics(orders, metrics),
        key,
        aggregates,
        previous=inclusive_totals,
    )


def with_shifted_history(orders: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Add lifetime counts over all preceding rows, and the ``window_columns`` of the customer's previous order."""
    timeline = _with_shifted_windows(
        orders,
        CUSTOMER_KEY,
        windows,
        tuple(_METRIC_EXPRS),
        _last_event_aggregates(_EARLIER_ROWS),
    )
    features = {
        "total_orders_before": _lifetime_total("_orders"),
        "total_returns_before": _lifetime_total("_returns"),
        "customer_return_ratio": ratio_or_zero("_returns_ever", "_orders_ever"),
        "days_since_last_return": _days_since("_last_return", -1),
        "is_first_order": flag("_orders_ever IS NULL"),
        "is_high_risk_customer": flag("5 * _returns_ever > _orders_ever"),
    }
    for days in windows:
        features |= _summary_features(
            "hist",
            f"_{days}d",
            *(f"coalesce({name}_shifted_{days}d, 0)" for name in _METRIC_EXPRS),
        )
    return _select_features(timeline, orders, features)


def with_category_history(
    orders: DataFrame, fallback_rate: float, days: int = 90
) -> DataFrame:
    """Add ``window_orders`` and ``return_rate_by_category`` over the trailing window of the category's previous order.

    Orders with no previous order or a null category get ``fallback_rate``.
    """
    timeline = _with_shifted_windows(orders, "category", [days], _COUNT_METRICS)
    order_count = f"IF(category IS NULL, 0, coalesce(_orders_shifted_{days}d, 0))"
    rate = f"coalesce({ratio(f'_returns_shifted_{days}d', order_count)}, {fallback_rate!r}D)"
    return _select_features(
        timeline,
        orders,
        {"window_orders": order_count, "return_rate_by_category": rate},
    )


def _with_known_returns(
    timeline: DataFrame,
    history: DataFrame,
    date_column: str,
    windows: Sequence[int],
    aggregates: Sequence[Past],
) -> DataFrame:
    """Apply ``with_lookback_totals`` with an extra ``_known`` metric: known returns, windowed by ``date_column``.

    A return is known once both its order date and return date have passed. It expires one window length after
    ``date_column``, but never before it is known, so it is exploded into one event per distinct start time.
    """
    returned_orders = history.filter(
        f"{LABEL} = 1 AND order_date IS NOT NULL AND return_date IS NOT NULL"
    ).selectExpr(
        CUSTOMER_KEY,
        "order_id",
        f"{to_micros('greatest(order_date, return_date)')} AS known",
        f"{to_micros(date_column)} AS dated",
    )
    start_times = {"_known": "known"} | {
        f"_ageing_{days}d": f"greatest(dated, known - {days * MICROS_PER_DAY})"
        for days in windows
    }
    events = returned_orders.selectExpr(
        "*",
        f"explode(array_distinct(array({', '.join(start_times.values())}))) AS {TIME}",
    )
    event_flags = {
        name: flag(f"{TIME} = {start}") for name, start in start_times.items()
    }
    events = events.selectExpr(
        CUSTOMER_KEY,
        *EVENT_ORDER,
        f"IF({TIME} = known, dated, NULL) AS _dated",
        *aliased_exprs(event_flags),
    )
    return_aggregates = [
        Past("_known_ever", "_known", _EARLIER_TIMES),
        Past("_last_known", "_dated", _EARLIER_TIMES, "max"),
        *(
            Past(f"_known_{days}d", f"_ageing_{days}d", days * MICROS_PER_DAY + 1)
            for days in windows
        ),
    ]
    return with_lookback_totals(
        timeline.unionByName(events, allowMissingColumns=True),
        CUSTOMER_KEY,
        [*aggregates, *return_aggregates],
    )


def with_known_return_history(
    orders: DataFrame,
    windows: Sequence[int] = WINDOW_DAYS,
    history: DataFrame | None = None,
) -> DataFrame:
    """Add the ``window_columns`` with returns windowed by return date, and ``days_since_last_return`` (-1 if none).

    These features use only data available at order time, so use them for scoring. A rate can exceed 1, since a
    recent return can belong to an old order. ``history`` works as in ``strict_history``.
    """
    history = None if history is None else _prefilter_history(history, orders)
    aggregates = _window_aggregates(_EARLIER_TIMES, windows, ("_orders", "_cents"))
    source = orders if history is None else history
    timeline = _with_known_returns(
        _build_timeline(orders, history), source, "return_date", windows, aggregates
    )
    features = _window_features(windows, returns="_known") | {
        "days_since_last_return": _days_since("_last_known", -1)
    }
    return _select_features(timeline, orders, features)


def with_unknown_return_history(
    orders: DataFrame, windows: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Add ``counted_returns_<N>d``, the returns counted by ``with_strict_window_history``, and
    ``unknown_returns_<N>d``, the subset not yet known at order time."""
    aggregates = _window_aggregates(_EARLIER_TIMES, windows, ["_returns"])
    timeline = _with_known_returns(
        _with_time_and_metrics(orders, ["_returns"]),
        orders,
        "order_date",
        windows,
        aggregates,
    )
    features = {}
    for days in windows:
        return_count = _window_total("_returns", days)
        known_count = _window_total("_known", days)
        features |= {
            f"counted_returns_{days}d": return_count,
            f"unknown_returns_{days}d": f"{return_count} - {known_count}",
        }
    return _select_features(timeline, orders, features)


def with_lagged_label_history(orders: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Add ``lagged_order_count_<N>d`` and ``lagged_return_rate_<N>d`` (null if there are no labels).

    The window covers the current order and those less than N days before it, with labels lagged by one order.
    This is equivalent to using the labels of the window's preceding orders and of the last order before the window.
    """
    aggregates = _sum_aggregates("ever", _EARLIER_ROWS, _COUNT_METRICS)
    features = {}
    for days in windows:
        last_expired = f"_before_{days}d"
        aggregates += _sum_aggregates(f"{days}d", days * MICROS_PER_DAY, _COUNT_METRICS)
        aggregates.append(
            Past(
                last_expired,
                f"struct({', '.join(EVENT_ORDER)}, _returns)",
                days * MICROS_PER_DAY,
                "max",
            )
        )
        label_count = (
            f"{_window_total('_orders', days)} + {flag(f'{last_expired} IS NOT NULL')}"
        )
        return_count = (
            f"{_window_total('_returns', days)} + coalesce({last_expired}._returns, 0)"
        )
        features[f"lagged_order_count_{days}d"] = label_count
        features[f"lagged_return_rate_{days}d"] = ratio(return_count, label_count)
    return _select_features(
        with_lookback_totals(
            _with_time_and_metrics(orders, _COUNT_METRICS), CUSTOMER_KEY, aggregates
        ),
        orders,
        features,
    )


def with_order_gaps(orders: DataFrame) -> DataFrame:
    """Add ``gap_days``: full 24-hour periods since the customer's preceding row, or null if there is none."""
    timeline = with_lookback_totals(
        _with_time_and_metrics(orders, ()),
        CUSTOMER_KEY,
        [Past("_last_order", TIME, combine="max")],
    )
    return _select_features(
        timeline, orders, {"gap_days": whole_days(f"{TIME} - _last_order")}
    )


def prior_columns(groupings: Sequence[str] = tuple(PRIOR_GROUPINGS)) -> tuple[str, ...]:
    """Return the column names that ``with_multi_key_history`` adds for the given groupings."""
    suffixes = (
        "orders_before",
        "returns_before",
        "return_rate_pti",
        "avg_amount_before",
    )
    return tuple(f"{prefix}_{suffix}" for prefix in groupings for suffix in suffixes)


def with_multi_key_history(
    orders: DataFrame, groupings: Sequence[str] = tuple(PRIOR_GROUPINGS)
) -> DataFrame:
    """Add the ``prior_columns`` over all preceding rows with the same keys, or 0 where a key is null.

    In low-cardinality groupings such as payment method or category every key is hot, so the table is partitioned
    by time and these groupings share one shuffle. Customers and products have too many keys to carry running
    totals across partitions, so they are aggregated on per-key timelines over a narrow projection.
    """
    timeline_keys = {
        prefix: PRIOR_GROUPINGS[prefix][0]
        for prefix in groupings
        if prefix in _HIGH_CARDINALITY_GROUPINGS
    }
    aggregates, features = [], {}
    for prefix in groupings:
        keys = PRIOR_GROUPINGS[prefix]
        if prefix not in timeline_keys:
            aggregates += [
                RunningTotal(f"{name}_{prefix}", f"IF({TIME} IS NULL, 0, {name})", keys)
                for name in _METRIC_EXPRS
            ]
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
        count, returns, cents = (
            f"IF({keys_not_null}, coalesce({name}_{prefix}, 0), 0)"
            for name in _METRIC_EXPRS
        )
        exprs = (
            count,
            returns,
            ratio_or_zero(returns, count),
            ratio_or_zero(cents, f"100D * {count}"),
        )
        features |= dict(zip(prior_columns([prefix]), exprs))

    def compute_lookback_totals(prefix: str) -> DataFrame:
        key = timeline_keys[prefix]
        lookback_aggregates = _sum_aggregates(prefix, _EARLIER_ROWS)
        events = _with_time_and_metrics(orders).select(
            key, *EVENT_ORDER, *_METRIC_EXPRS
        )
        return with_lookback_totals(events, key, lookback_aggregates).select(
            "order_id", *[agg.name for agg in lookback_aggregates]
        )

    totals_df, *lookback_dfs = run_concurrently(
        orders.sparkSession,
        lambda: running_totals(_with_time_and_metrics(orders), EVENT_ORDER, aggregates),
        *[partial(compute_lookback_totals, prefix) for prefix in timeline_keys],
    )
    for lookback_df in lookback_dfs:
        totals_df = totals_df.join(lookback_df, "order_id")
    return _select_features(totals_df, orders, features)

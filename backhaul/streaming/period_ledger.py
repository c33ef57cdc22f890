"""Executor-side stateful processor for the history of one customer's orders within one period."""

from collections.abc import Iterator

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# State schema of an order, with fields in sort-key order. Nulls arrive as 0, or as an empty string for ``product``.
_ORDER_SCHEMA = {
    "moment": "long",
    "order_id": "string",
    "returned": "int",
    "product": "string",
}
ENTRY_SCHEMA = (
    {"customer_id": "string", "is_dated": "boolean", "period": "long"}
    | _ORDER_SCHEMA
    | {
        "orders_before": "long",
        "returns_before": "long",
        "previous": "long",
        "is_repeat": "boolean",
    }
)


class PeriodLedger(StatefulProcessor):
    """Stores each key's orders and emits an ``ENTRY_SCHEMA`` row for each new order and every order sorted after it.

    An entry holds the order's history within its period. Redelivered orders don't change the result. Undated orders
    have no history and need no state. Most keys have only one or two orders, so this uses the Row API: building a
    pandas DataFrame per key would dominate the cost.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._orders = handle.getListState(
            "orders",
            ", ".join(
                f"{name} {data_type}" for name, data_type in _ORDER_SCHEMA.items()
            ),
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        new_orders, make_entry = {
            tuple(row[name] for name in _ORDER_SCHEMA) for row in rows
        }, Row(*ENTRY_SCHEMA)
        _, is_dated, _ = key
        if not is_dated:
            yield from (
                make_entry(*key, *order, 0, 0, 0, False) for order in new_orders
            )
            return
        known_orders = (
            set(map(tuple, self._orders.get())) if self._orders.exists() else set()
        )
        if new_orders := new_orders - known_orders:
            self._orders.appendList(list(new_orders))
            yield from (
                make_entry(*values)
                for values in self._entries(
                    key, sorted(known_orders | new_orders), min(new_orders)
                )
            )

    def close(self) -> None:
        pass

    @staticmethod
    def _entries(
        key: tuple, orders: list[tuple], changed_from: tuple
    ) -> Iterator[tuple]:
        returns_before = 0
        previous_micros = 0
        seen_products = set()
        for orders_before, order in enumerate(orders):
            order_micros, _, returned, product = order
            if order >= changed_from:
                yield *key, *order, orders_before, returns_before, previous_micros, product in seen_products
            returns_before = returns_before + returned
            previous_micros = order_micros
            seen_products.add(product)

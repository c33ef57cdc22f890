"""A small shop dataset of edge cases. All names, numbers and corrupt values are synthetic test data.

The data is skewed: one customer places a third of the orders. Timestamps fall on a coarse grid to produce ties
and orders exactly one window length apart. Every nullable column contains occasional nulls.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from backhaul.sources.schemas import (
    ORDER_HISTORY_SCHEMA,
    TABLE_SCHEMAS,
    HISTORY_COLUMN_NAMES,
)
from tests.support import write_table

RESELLER_ID = "C00"
START_TIME = datetime(2024, 3, 10, 2, 30)

_VALUES_BY_COLUMN = {
    "customer_name": [
        "Ann Other",
        'Bo "Quote" Lee',
        "back\\slash",
        "two\nlines",
        "cr\r\nlf",
        "ลูกค้า",
        " pad ",
        "None",
        "",
    ],
    "gender": ["Female", "Male", "female", ""],
    "age": [-3, 0, 18, 20, 24, 25, 35, 50, 55, 120, 121],
    "membership_tier": ["Bronze", "Silver", "Gold", "Platinum", "Staff"],
    "province": [
        "Bangkok",
        "Bangkok",
        "Phuket",
        " Phuket",
        "Chiang Mai",
        "Remote_Area",
        "L'Île ${x}",
        "😀",
        "ｚ",
        "",
    ],
    "customer_age_days": [0, 1, 365, 366, 1095, 3650, 4000],
    "product_id": ["P0", "P0", "P1", "P2", "P3", "P404"],
    "category": ["Fashion", "Fashion", "Fashion ", "Electronics", "Supplement", ""],
    "brand": [f"Brand {i}" for i in range(14)],
    "product_rating": [
        Decimal(text)
        for text in ("0.0", "1.5", "3.5", "3.8", "4.0", "4.6", "5.0", "5.1", "9.9")
    ],
    "supplier_id": ["S0", "S1", "S404"],
    "courier_id": ["K0", "K1", "K404"],
    "courier_type": ["Eco", "Express"],
    "promo_id": ["PROMO_NONE", "PROMO_1", "PROMO_404"],
    "channel_type": ["TV_Show", "TikTok", "Shopee", "tv_show"],
    "payment_method": [
        "COD",
        "COD",
        " COD",
        "cod",
        "Credit_Card",
        "Bank_Transfer",
        "Bank card",
        "",
    ],
    "order_hour": [0, 8, 10, 11, 21, 23],
    "is_repurchased_item": [0, 1],
    "days_since_last_order": [-1, 0, 7, 8, 999],
    "hist_return_rate": [0.0, 0.2, 0.25, 0.3333, 0.5, 1.0, 1.5],
    "return_reason": [
        "Defective",
        "Wrong Item",
        "Changed Mind",
        "Not Returned",
        'said "no", twice\nrang back',
    ],
    "risk_tier": ["Low", "Medium", "High", "low"],
    "shap_values": [
        '{"a": 0.1, "b": -2}',
        "{'a': -0.5}",
        '{"a": null, "B": 1e-2}',
        "{}",
        "[]",
        '{"a": 0.1, "b',
    ],
}
_VALUES_BY_TYPE = {
    "string": ["x", "y", "X", ""],
    "int": [0, 1, 2, 3, 5],
    "double": [0.0, 0.01, 0.05, 0.25, 3.5],
    "boolean": [True, False],
    "date": [date(2020, 2, 29), date(2024, 3, 10), date(2026, 1, 1)],
    "decimal(5,4)": [
        Decimal(text)
        for text in ("0", "0.05", "0.10", "0.15", "0.20", "0.2001", "0.5", "0.93")
    ],
}
_CORRUPT_CELLS = [
    None,
    "",
    "  ",
    "nan",
    "None",
    "NaN",
    "1,250.00",
    "12 pcs",
    "1e3",
    ".5",
    "2.0",
    "2.5",
    "-7",
    "999",
    "0.125",
    "0.00005",
    "2023-02-30",
    "2023-01-01 24:00:00",
    "2023-01-01T10:00:00",
    "2023-1-1",
    "2023-06-01",
    "Not Returned",
]


class _RowGenerator:
    def __init__(self):
        self.random = random.Random(7)

    def moment(self) -> datetime:
        days = self.random.choice(
            [0, 1, 7, 14, 30, 31, 60, 90, 120, 180, 210, 365, 366, 395]
        )
        offset = self.random.choice(
            [timedelta(), timedelta(), timedelta(microseconds=1), timedelta(hours=-2.5)]
        )
        return START_TIME + timedelta(days=days) + offset

    def cell(self, column: str):
        data_type = ORDER_HISTORY_SCHEMA[column]
        if self.random.random() < 0.08:
            return None
        if data_type == "timestamp_ntz":
            return self.moment()
        if data_type == "decimal(10,2)":
            return (
                Decimal(
                    self.random.choice([0, 9950, self.random.randrange(-500, 500_000)])
                )
                / 100
            )
        return self.random.choice(
            _VALUES_BY_COLUMN.get(column) or _VALUES_BY_TYPE[data_type]
        )

    def row(self, table: str, **overrides) -> dict:
        return {
            column: self.cell(HISTORY_COLUMN_NAMES.get(column, column))
            for column in TABLE_SCHEMAS[table]
        } | overrides

    def keyed(self, table: str, keys) -> list[dict]:
        return [
            self.row(table, **{next(iter(TABLE_SCHEMAS[table])): key}) for key in keys
        ]

    def order(self, table: str, order_number: int, labels) -> dict:
        customer_id = (
            RESELLER_ID
            if self.random.random() < 1 / 3
            else f"C{self.random.randrange(1, 30):02d}"
        )
        return self.row(
            table,
            order_id=f"O{order_number:03d}",
            customer_id=customer_id,
            is_returned=self.random.choice(labels),
        )

    def about_orders(self, table: str, key_prefix: str) -> list[dict]:
        rows = self.keyed(table, [f"{key_prefix}{i}" for i in range(90)])
        return self.resent(
            [
                row | {"order_id": f"O{self.random.randrange(280, 390):03d}"}
                for row in rows
            ]
        )

    def resent(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.sample(rows, 8) + [rows[0]] * (len(rows) // 2)

    def exported(self, row: dict) -> dict:
        def to_dirty_string(value) -> str | None:
            if self.random.random() < 0.15:
                return self.random.choice(_CORRUPT_CELLS)
            return (
                None
                if value is None
                else self.random.choice(["{}", "{}", " {}\t", "\xa0{}　"]).format(value)
            )

        return {column: to_dirty_string(value) for column, value in row.items()}


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    generator = _RowGenerator()
    history_rows = [generator.order("order_history", i, [0, 0, 1]) for i in range(300)]
    export_rows = generator.resent(
        [generator.exported(row) for row in history_rows[:100] + history_rows[:20]]
    )
    promo_periods = {
        "PROMO_NONE": (date(2015, 1, 1), date(2039, 12, 31)),
        "PROMO_1": (date(2024, 3, 10), date(2024, 4, 9)),
        "PROMO_2": (date(2024, 3, 11), date(2025, 3, 10)),
        "PROMO_3": (date(2024, 1, 1), None),
        "PROMO_4": (date(2024, 9, 1), date(2024, 3, 1)),
    }
    feature_names = [
        "age",
        "age_group",
        "age_group_<20",
        "risk_tier",
        "risk_tier_High",
        "delay_days",
        "order_id",
        "is_returned",
        "hist_spend_sum_30d",
        "dataset_split",
        "registration_date",
        "Brand",
        "a_b",
        "axb_c",
        "a%",
        "zzz",
    ]
    return {
        "order_history": history_rows,
        "order_export": [row | {"line_no": 3 * i} for i, row in enumerate(export_rows)],
        "shop_orders": generator.resent(
            [generator.order("shop_orders", i, [0, 1, None]) for i in range(280, 380)]
        ),
        "order_returns": generator.about_orders("order_returns", "R"),
        "risk_scores": generator.about_orders("risk_scores", "X"),
        "shop_customers": generator.keyed(
            "shop_customers", [f"C{i:02d}" for i in range(26)]
        ),
        "shop_products": generator.keyed(
            "shop_products", ["P0", "P1", "P2", "P3", "P4"]
        ),
        "shop_suppliers": generator.keyed("shop_suppliers", ["S0", "S1"]),
        "couriers": generator.keyed("couriers", ["K0", "K1"]),
        "promotions": [
            generator.row(
                "promotions", promo_id=promo_id, start_date=start, end_date=end
            )
            for promo_id, (start, end) in promo_periods.items()
        ],
        "feature_lists": [
            {"model_version": version, "stage": stage, "feature": name}
            for version, num_stages in {"m1": 2, "m2": 3, "m3": 3}.items()
            for stage in ("clean", "engineered", "used")[:num_stages]
            for name in generator.random.choices(feature_names, k=16)
        ],
        "model_scores": [
            {
                "order_id": f"O{i:03d}",
                "customer_id": RESELLER_ID,
                "model_version": version,
                "dataset_split": generator.random.choice(splits),
                "y_true": generator.random.choice(labels),
                "probability": generator.random.choice(scores),
            }
            for version, (splits, labels, scores) in {
                "on_thresholds": (
                    ["validation", "test"],
                    [0, 1],
                    [0.0, 0.07, 0.29, 0.5, 0.57, 0.58, 0.5699999999999999, 1.0],
                ),
                "constant": (["validation", "test"], [0, 1], [0.3]),
                "no_returns": (["validation", "test"], [0], [0.1, 0.9]),
                "test_only": (["test"], [0, 1], [i / 97 for i in range(97)]),
            }.items()
            for i in range(240, 320)
        ],
        "events": [
            {
                "event_id": i % 90,
                "ts": (
                    datetime(2024, 3, 4) + timedelta(hours=6 * (i % 90))
                    if i % 11
                    else None
                ),
                "user_id": generator.random.choice([0, 0, 1, 2, None]),
                "event_type": generator.random.choice(
                    ["purchase", "Purchase", "view", None]
                ),
            }
            for i in range(200)
        ],
    }


def write_edge_case_tables(spark: SparkSession, data_dir: Path) -> None:
    """Write each edge-case table to a Parquet file in ``data_dir``."""
    for name, rows in make_edge_case_tables().items():
        write_table(spark, data_dir / f"{name}.parquet", name, rows)

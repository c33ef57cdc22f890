"""Encoders that are fitted on one table, saved, and applied unchanged to others.

The categorical encoders store their vocabulary as a table and apply it with a join, so it can be of any size.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.functions.sql import literal, aliased_columns, recode, with_sql_columns
from backhaul.functions.text import UNKNOWN, sanitize_name
from backhaul.operators.joins import lookup
from backhaul.operators.quantiles import exact_medians
from backhaul.operators.running import with_row_number
from backhaul.operators.segments import level_counts, overall_return_rate
from backhaul.roles import LABEL
from backhaul.runtime import (
    checkpoint,
    run_concurrently,
    fits_broadcast,
    create_local_df,
)
from backhaul.sources.store import Store

MISSING = "__MISSING__"
SMOOTHING = 10
TIER_ORDINALS = {"Bronze": 1, "Silver": 2, "Gold": 3, "Platinum": 4}

_RATES_SCHEMA = "column_name string, value string, rate double"


def _level(column: str, null_as: str) -> str:
    return f"coalesce({column}, {literal(null_as)})"


def with_codes(
    df: DataFrame,
    vocabulary: DataFrame,
    columns: Sequence[str],
    null_as: str,
    code_expr: str,
) -> DataFrame:
    """Add ``_<column>`` with the vocabulary's ``code_expr`` for each row's value, or null for unseen values.

    All columns share one lookup table, so a small one is broadcast only once. For a large one, a single aggregation
    of ``df`` finds the hot keys of all columns.
    """
    join_keys = {
        column: f"concat({literal(f'{column}=')}, {_level(column, null_as)})"
        for column in columns
    }
    codes = vocabulary.selectExpr("concat(column_name, '=', value)", code_expr)
    if not columns or fits_broadcast(codes):
        for column, key in join_keys.items():
            df = df.join(
                codes.toDF(f"_level_{column}", f"_{column}"),
                F.expr(f"{key} = _level_{column}"),
                "left",
            )
        return df.drop(*(f"_level_{column}" for column in columns))
    counts = checkpoint(
        level_counts(df, join_keys).selectExpr(
            "column_name", "value AS _level", "frequency AS count"
        )
    )
    for column, key in join_keys.items():
        key_counts = counts.filter(f"column_name = {literal(column)}")
        df = lookup(
            with_sql_columns(df, {"_level": key}),
            codes.toDF("_level", f"_{column}"),
            "_level",
            counts=key_counts,
        )
    return df.drop("_level")


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes a category as its return rate, smoothed towards the overall rate (by ten orders' weight by default)."""

    columns: Sequence[str]
    overall_rate: float
    rates: DataFrame

    @classmethod
    def fit(
        cls, orders: DataFrame, columns: Sequence[str], smoothing: float = SMOOTHING
    ) -> "TargetEncoder":
        """Compute the smoothed return rate of each category in ``columns``, treating null as its own category."""
        prior = overall_return_rate(orders)
        if not columns:
            return cls(
                [], prior, create_local_df(orders.sparkSession, [], _RATES_SCHEMA)
            )
        counts = level_counts(
            orders,
            {name: _level(name, MISSING) for name in columns},
            {"returns": f"sum({LABEL})"},
        )
        rate_expr = f"(returns + {literal(smoothing * prior)}) / (frequency + {smoothing}) AS rate"
        return cls(columns, prior, counts.selectExpr("column_name", "value", rate_expr))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_enc``. Unseen values get the overall rate."""
        encoded = [
            f"coalesce(_{name}, {literal(self.overall_rate)}) AS {name}_enc"
            for name in self.columns
        ]
        return with_codes(df, self.rates, self.columns, MISSING, "rate").selectExpr(
            *df.columns, *encoded
        )

    def save(self, store: Store, name: str) -> None:
        """Save the encoder as ``name``, overwriting any existing one."""
        store.write(
            name,
            self.rates,
            document={"columns": self.columns, "overall_rate": self.overall_rate},
        )

    @classmethod
    def load(cls, store: Store, name: str) -> "TargetEncoder":
        """Load the encoder last saved as ``name``."""
        return cls(rates=store.read(name), **store.read_document(name))


@dataclass(frozen=True)
class SlotEncoder:
    """One-hot encoder. Each category seen during fitting gets a slot index, ordered by column and then by value."""

    columns: Sequence[str]
    slot_count: int
    slots: DataFrame

    @classmethod
    def fit(cls, orders: DataFrame, columns: Sequence[str]) -> "SlotEncoder":
        """Assign a zero-based index to each category in ``columns``, treating null as 'Unknown'."""
        categories = checkpoint(
            level_counts(orders, {name: _level(name, UNKNOWN) for name in columns})
        )
        slot_count = categories.count()
        with_position = with_sql_columns(
            categories,
            {
                "place": recode(
                    "column_name", {name: i for i, name in enumerate(columns)}
                )
            },
        )
        numbered = with_row_number(
            with_position, ["place", "value"], "number", rows=slot_count
        )
        name_expr = sanitize_name("concat(column_name, '_', value)")
        return cls(
            columns,
            slot_count,
            numbered.selectExpr(
                "int(number - 1) AS slot",
                "column_name",
                "value",
                f"{name_expr} AS name",
            ),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``slot_count``, the sorted ``active_slots`` and their ``active_names``. Unseen values get no slot."""
        active_expr = (
            f"array_compact(array({', '.join(f'_{name}' for name in self.columns)}))"
        )
        return with_codes(
            df, self.slots, self.columns, UNKNOWN, "struct(slot, name)"
        ).selectExpr(
            *df.columns,
            f"{self.slot_count} AS slot_count",
            f"{active_expr}.slot AS active_slots",
            f"{active_expr}.name AS active_names",
        )

    def save(self, store: Store, name: str) -> None:
        """Save the encoder and its slot table as ``name``, overwriting any existing one."""
        store.write(
            name,
            self.slots,
            document={"columns": self.columns, "slot_count": self.slot_count},
        )

    @classmethod
    def load(cls, store: Store, name: str) -> "SlotEncoder":
        """Load the encoder last saved as ``name``."""
        return cls(slots=store.read(name), **store.read_document(name))


@dataclass(frozen=True)
class ColumnScale:
    """Imputation and standardisation parameters for one numeric column."""

    fill: float
    mean: float
    deviation: float
    is_whole: bool

    def filled(self, column: str) -> str:
        """Return a SQL expression that casts the column to double and imputes nulls."""
        return f"coalesce(double({column}), {literal(self.fill)})"

    def standardized(self, column: str) -> str:
        """Return a SQL expression for the z-score of the imputed column."""
        return f"({self.filled(column)} - {literal(self.mean)}) / {literal(self.deviation)}"


@dataclass(frozen=True)
class Scaler:
    """Imputes nulls with the exact median, then scales by the result's mean and population standard deviation."""

    scales: dict[str, ColumnScale]

    @classmethod
    def fit(cls, orders: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Compute the imputation and scaling parameters of each column."""
        if not columns:
            return cls({})
        unpivoted = orders.select(
            F.posexplode(F.array(*[F.col(name).cast("double") for name in columns]))
        )
        summary = (
            unpivoted.toDF("place", "value")
            .groupBy("place")
            .agg(
                *aliased_columns(
                    {
                        "size": "count(1)",
                        "filled": "count(value)",
                        "mean": "avg(value)",
                        "variance": "var_pop(value)",
                        "lowest": "min(value)",
                        "highest": "max(value)",
                        "is_whole": "every(value = rint(value))",
                    }
                )
            )
        )
        stats, medians = run_concurrently(
            orders.sparkSession, summary.collect, lambda: exact_medians(orders, columns)
        )
        moments = {columns[row.place]: row for row in stats if row.filled}

        def compute_scale(name: str) -> ColumnScale:
            row = moments.get(name)
            if row is None or row.lowest == row.highest:
                constant = 0.0 if row is None else row.lowest
                return ColumnScale(constant, constant, 1.0, True)
            median = medians[name]
            non_null_rate = row.filled / row.size
            variance = non_null_rate * (
                row.variance + (1 - non_null_rate) * (median - row.mean) ** 2
            )
            return ColumnScale(
                median,
                row.mean + (1 - non_null_rate) * (median - row.mean),
                math.sqrt(variance) or 1.0,
                row.is_whole,
            )

        return cls({name: compute_scale(name) for name in columns})

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the z-score of each fitted column as ``<column>_z``."""
        return with_sql_columns(
            df,
            {
                f"{name}_z": scale.standardized(name)
                for name, scale in self.scales.items()
            },
        )

    def save(self, store: Store, name: str) -> None:
        """Save the scaler as ``name``, overwriting any existing one."""
        store.write_document(name, asdict(self)["scales"])

    @classmethod
    def load(cls, store: Store, name: str) -> "Scaler":
        """Load the scaler last saved as ``name``."""
        return cls(
            {
                column: ColumnScale(**fields)
                for column, fields in store.read_document(name).items()
            }
        )

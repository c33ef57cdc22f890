"""SQL expressions for safe division, clipping, currency amounts and binning."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from backhaul.functions.sql import case_when, flag, literal


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is 0 or null."""
    return f"(double({numerator}) / nullif(double({denominator}), 0D))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning 0 if the result is undefined."""
    return f"coalesce({ratio(numerator, denominator)}, 0D)"


def decimal_ratio(numerator: str, denominator: str) -> str:
    """Divide two counts to 24 decimal places (0 if undefined), avoiding floating-point error in comparisons."""
    quotient = f"try_divide(CAST({numerator} AS decimal(14,0)), CAST({denominator} AS decimal(23,0)))"
    return f"CAST(coalesce({quotient}, 0) AS decimal(25,24))"


def clip(value: str, lower=None, upper=None) -> str:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    bounds = [
        (op, literal(bound))
        for op, bound in (("<", lower), (">", upper))
        if bound is not None
    ]
    branches = " ".join(
        f"WHEN {value} {op} {bound} THEN {bound}" for op, bound in bounds
    )
    return f"CASE {branches} ELSE {value} END" if branches else value


def log_amount(value: str) -> str:
    """Compute ln(1 + value), treating null and negative amounts as 0."""
    return f"log1p(greatest(double({value}), 0D))"


def to_units(value: str, scale: int) -> str:
    """Convert a fixed-point value to integer minor units for fast, exact sums. Null becomes 0."""
    return f"coalesce(bigint(rint(double({value}) * {10 ** scale})), 0L)"


def from_cents(cents: str) -> str:
    """Convert cents to a decimal currency amount."""
    return f"CAST(CAST({cents} AS decimal(20,0)) * 0.01 AS decimal(20,2))"


def count_nulls(columns: Iterable[str]) -> str:
    """Count the nulls across ``columns`` in each row."""
    return " + ".join(flag(f"{name} IS NULL") for name in columns)


@dataclass(frozen=True)
class Bins:
    """Contiguous right-inclusive bins, given as ``{label: upper edge}`` in ascending order."""

    upper_edges: Mapping[object, float]
    start: float = 0
    includes_start: bool = True

    def label(self, value: str) -> str:
        """Return the bin label for ``value``, or null if the value is null or out of range."""
        label_expr = case_when(
            {label: f"{value} <= {edge}" for label, edge in self.upper_edges.items()}
        )
        return f"IF({value} {'>=' if self.includes_start else '>'} {self.start}, {label_expr}, NULL)"

"""Helpers for building SQL literals and conditionals and applying SQL expressions to DataFrames."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(value) -> str:
    """Format a Python value as a SQL literal. Strings are escaped, so values read from data are safe to pass."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        )
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    return f"({value})"


def literal_list(values: Iterable) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def is_in(value: str, options: Iterable) -> str:
    """Build a ``value IN (...)`` predicate, or ``false`` if ``options`` is empty."""
    in_list = literal_list(options)
    return f"({value} IN ({in_list}))" if in_list else "false"


def flag(condition: str) -> str:
    """Build an indicator that is 1 if the condition is true and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def case_when(cases: Mapping[object, str], default=None) -> str:
    """Build a CASE expression that returns the first key of ``cases`` whose condition is true, else ``default``."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(result)}"
        for result, condition in cases.items()
    )
    return (
        f"CASE {branches} ELSE {literal(default)} END" if branches else literal(default)
    )


def recode(value: str, mapping: Mapping, default=None) -> str:
    """Map ``value`` through a small lookup table, using ``default`` for null and unmapped values."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(result)}" for key, result in mapping.items()
    )
    return (
        f"CASE {value} {branches} ELSE {literal(default)} END"
        if branches
        else literal(default)
    )


def aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns for ``agg``."""
    return [F.expr(expression) for expression in aliased_exprs(expressions)]


def aliased_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Build aliased expressions for ``selectExpr``."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection. Expressions resolve against the original columns of ``df``."""
    columns = {name: f"`{name}`" for name in df.columns} | dict(
        zip(expressions, aliased_exprs(expressions))
    )
    return df.selectExpr(*columns.values())


def stack_expr(rows: Mapping[object, str | Iterable[str]], *names: str) -> str:
    """Build an unpivot expression that emits one row per entry: its key followed by its expression(s)."""
    structs = []
    for key, values in rows.items():
        fields = [literal(key), *([values] if isinstance(values, str) else values)]
        structs.append(
            "struct("
            + ", ".join(f"{f} AS {n}" for f, n in zip(fields, names, strict=True))
            + ")"
        )
    return f"inline(array({', '.join(structs)}))"

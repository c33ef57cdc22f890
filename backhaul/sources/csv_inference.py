"""Type inference for string columns, based on a full scan.

Each value is classified as exactly one kind, and a column's type is inferred from the kinds it contains. Counts are
summed across tasks and files, so a single nonconforming value widens the type and no value is lost in the cast.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from backhaul.functions.sql import (
    case_when,
    is_in,
    literal,
    aliased_columns,
    with_sql_columns,
)
from backhaul.functions.text import missing_as_null, is_missing, parse_time, trimmed
from backhaul.sources.schemas import TIMESTAMP_TYPE

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"

# Each trimmed value is classified by the first condition it matches.
_CONDITIONS = {
    "missing": f"cell IS NULL OR {is_missing('cell')}",
    "boolean": f"octet_length(cell) <= 5 AND {is_in('lower(cell)', ('true', 'false'))}",
    "integer": f"cell RLIKE {literal(_INTEGER_PATTERN)} AND try_cast(cell AS bigint) IS NOT NULL",
    "decimal": f"cell RLIKE {literal(_DECIMAL_PATTERN)}",
    "date": f"octet_length(cell) = 10 AND {parse_time('cell')} IS NOT NULL",
    "time": f"{parse_time('cell')} IS NOT NULL",
}
CELL_KINDS = (*_CONDITIONS, "text")

# A column is assigned the first type that covers every kind of value it contains.
_TYPES = {
    "boolean": {"boolean"},
    "bigint": {"integer"},
    "date": {"date"},
    "double": {"integer", "decimal"},
    TIMESTAMP_TYPE: {"date", "time"},
}


@dataclass(frozen=True)
class ColumnTypeStats:
    """A column's value counts by kind. ``is_tidy`` is true if no value needs trimming or is a null placeholder."""

    column: str
    cells: Mapping[str, int]
    is_tidy: bool = False

    @property
    def inferred_type(self) -> str:
        """The narrowest type that fits all non-missing values, or string if there are none."""
        observed_kinds = {kind for kind, count in self.cells.items() if count} - {
            "missing"
        }
        return next(
            (
                dtype
                for dtype, kinds in _TYPES.items()
                if observed_kinds and observed_kinds <= kinds
            ),
            "string",
        )


def collect_type_stats(raw_df: DataFrame) -> list[ColumnTypeStats]:
    """Classify every value of an all-string DataFrame in one pass, with code size independent of the column count.

    Duplicate values in a column are counted within each Arrow batch and classified only once.
    """

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, column in enumerate(batch.columns):
                values, counts = column.value_counts().flatten()
                yield pa.record_batch(
                    {
                        "place": pa.repeat(index, len(counts)),
                        "spelling": values,
                        "cells": counts,
                    }
                )

    value_counts_df = _rename_columns_by_position(raw_df).mapInArrow(
        count_values, "place long, spelling string, cells long"
    )
    classified_df = value_counts_df.selectExpr(
        "*", f"{trimmed('spelling')} AS cell"
    ).selectExpr(
        "place",
        "cells",
        f"{case_when(_CONDITIONS, 'text')} AS kind",
        f"spelling <=> {missing_as_null('cell')} AS tidy",
    )
    rows = (
        classified_df.groupBy("place", "kind")
        .agg(*aliased_columns({"cells": "sum(cells)", "tidy": "every(tidy)"}))
        .collect()
    )
    counts = {(row.place, row.kind): row.cells for row in rows}
    dirty_indices = {row.place for row in rows if not row.tidy}
    return [
        ColumnTypeStats(
            column,
            {kind: counts.get((index, kind), 0) for kind in CELL_KINDS},
            index not in dirty_indices,
        )
        for index, column in enumerate(raw_df.columns)
    ]


def cast_to_inferred_types(
    raw_df: DataFrame, type_stats: list[ColumnTypeStats]
) -> DataFrame:
    """Trim values, replace missing values with null and cast each column to its inferred type."""
    positional_df = _rename_columns_by_position(raw_df)
    dirty_columns = [
        name
        for name, stats in zip(positional_df.columns, type_stats)
        if not stats.is_tidy
    ]
    trimmed_df = with_sql_columns(
        positional_df, {name: trimmed(name) for name in dirty_columns}
    )
    cleaned_df = with_sql_columns(
        trimmed_df, {name: missing_as_null(name) for name in dirty_columns}
    )
    cast_exprs = [
        f"CAST({name} AS {stats.inferred_type})"
        for name, stats in zip(cleaned_df.columns, type_stats, strict=True)
    ]
    return cleaned_df.selectExpr(*cast_exprs).toDF(*raw_df.columns)


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"cell{index}" for index in range(len(df.columns))))

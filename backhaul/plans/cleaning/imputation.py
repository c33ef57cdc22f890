"""Missing value imputation for model inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from backhaul.functions.numbers import count_nulls
from backhaul.functions.sql import literal, with_sql_columns
from backhaul.functions.text import UNKNOWN
from backhaul.operators.cleaning import fill_gaps
from backhaul.operators.quantiles import exact_medians
from backhaul.operators.segments import most_frequent
from backhaul.runtime import run_concurrently
from backhaul.sources.tables import read_history


def impute(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Impute ``numeric_cols`` with the exact median and ``categorical_cols`` with the mode; add ``filled_cells``."""
    medians, modes = run_concurrently(
        df.sparkSession,
        lambda: exact_medians(df, numeric_cols),
        lambda: most_frequent(df, categorical_cols),
    )
    fill_values = medians | dict.fromkeys(categorical_cols, UNKNOWN) | modes
    with_null_counts = with_sql_columns(df, {"filled_cells": count_nulls(fill_values)})
    return fill_gaps(
        with_null_counts, {name: literal(value) for name, value in fill_values.items()}
    )


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight key model inputs per order with missing values imputed. Existing values are unchanged."""
    numeric_cols = ("age", "product_rating", "total_amount", "hist_return_rate")
    categorical_cols = ("gender", "province", "category", "payment_method")
    return impute(
        read_history(spark, data_dir).selectExpr(
            "order_id", *numeric_cols, *categorical_cols
        ),
        numeric_cols,
        categorical_cols,
    )

"""Loading the shop tables and ingesting incoming CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from backhaul.functions.sql import (
    aliased_exprs,
    flag,
    literal,
    aliased_columns,
    with_sql_columns,
)
from backhaul.functions.text import parse_flag, parse_number, parse_time
from backhaul.operators.cleaning import normalize_text
from backhaul.operators.joins import lookup, union_all, fill_missing_keys
from backhaul.runtime import checkpoint, create_local_df
from backhaul.sources.csv_files import read_csv_as_text, read_delivered_csv
from backhaul.sources.csv_inference import (
    CELL_KINDS,
    collect_type_stats,
    cast_to_inferred_types,
)
from backhaul.sources.schemas import NOT_RETURNED, SHOP_SCHEMAS, TABLE_SCHEMAS
from backhaul.sources.store import Store
from backhaul.sources.tables import read_table

# Parent tables referenced by each table. Each foreign key has the same name as its parent's primary key.
PARENT_TABLES = {
    "shop_orders": ("shop_customers", "shop_products", "couriers", "promotions"),
    "shop_products": ("shop_suppliers",),
    "order_returns": ("shop_orders",),
    "risk_scores": ("shop_orders",),
}


def _key(table: str) -> str:
    return next(iter(SHOP_SCHEMAS[table]))


def _keys_and_orphans(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per key of a table, with its row count and whether it references a missing parent."""
    foreign_keys = {parent: _key(parent) for parent in PARENT_TABLES.get(name, ())}
    key_counts = tables[name].groupBy(_key(name), *foreign_keys.values()).count()
    orphan_conditions = ["false"]
    for parent, join_key in foreign_keys.items():
        parent_keys = (
            tables[parent]
            .select(join_key)
            .distinct()
            .selectExpr(join_key, f"true AS in_{parent}")
        )
        key_counts = lookup(
            key_counts,
            parent_keys,
            join_key,
            _key(name),
            counts=tables[name].groupBy(join_key).count(),
        )
        orphan_conditions.append(f"{join_key} IS NOT NULL AND in_{parent} IS NULL")
    return key_counts.selectExpr(
        "count",
        *aliased_exprs(
            {"table_name": literal(name), "is_orphan": " OR ".join(orphan_conditions)}
        ),
    )


def load_shop_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the warehouse copies of the eight shop tables, preserving values and decimal types.

    Returns each table's counts of rows, distinct keys and orphans (rows with a foreign key missing from the parent).
    """
    tables = Store(spark, out_dir).write_all(
        {name: read_table(spark, data_dir, name) for name in SHOP_SCHEMAS}
    )
    key_counts = union_all(_keys_and_orphans(name, tables) for name in tables)
    agg_exprs = {
        "row_count": "sum(count)",
        "distinct_keys": "count(1)",
        "orphan_rows": "sum(IF(is_orphan, count, 0))",
    }
    report = key_counts.groupBy("table_name").agg(*aliased_columns(agg_exprs))
    return fill_missing_keys(
        report, zip(tables), "table_name string", dict.fromkeys(agg_exprs, 0)
    )


def read_order_files(spark: SparkSession, path: str) -> DataFrame:
    """Read incoming order CSV files in the export schema, with all order fields as strings."""
    return read_delivered_csv(spark, path, TABLE_SCHEMAS["order_export"])


def type_order_lines(raw_orders: DataFrame) -> DataFrame:
    """Parse raw order rows into typed columns. No rows are dropped: malformed values become null and are counted in
    ``bad_cells``, and a missing label or fragile flag defaults to 0."""
    parsers = dict.fromkeys(
        ("order_date", "registration_date", "return_date"), parse_time
    )
    parsers |= dict.fromkeys(("total_amount", "is_returned"), parse_number)
    normalized = normalize_text(
        raw_orders.select("line_no", "order_id", "customer_id", "is_fragile", *parsers)
    )
    normalized = with_sql_columns(
        normalized, {"return_date": f"nullif(return_date, {literal(NOT_RETURNED)})"}
    )
    parsed = with_sql_columns(
        normalized, {f"_{name}": parse(name) for name, parse in parsers.items()}
    )
    output_exprs = {name: f"_{name}" for name in parsers if name != "is_returned"} | {
        "is_fragile": parse_flag("is_fragile"),
        "is_returned": "coalesce(try_cast(_is_returned AS int), 0)",
        "bad_cells": " + ".join(
            flag(f"{name} IS NOT NULL AND _{name} IS NULL") for name in parsers
        ),
    }
    return parsed.selectExpr(
        "line_no", "order_id", "customer_id", *aliased_exprs(output_exprs)
    )


def ingest_order_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the order CSV files in ``data_dir`` into the typed table ``ingested_orders``."""
    return Store(spark, out_dir).write(
        "ingested_orders", type_order_lines(read_order_files(spark, data_dir))
    )


def load_csv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, name: str = "table"
) -> DataFrame:
    """Load a directory of CSV files with headers into the table ``name``, inferring the schema.

    Each column's type is inferred from all of its values. Returns the inferred types with the cell counts per kind.
    """
    raw_df = checkpoint(read_csv_as_text(spark, data_dir))
    type_stats = collect_type_stats(raw_df)
    Store(spark, out_dir).write(name, cast_to_inferred_types(raw_df, type_stats))
    rows = [
        (name, stats.column, ordinal, stats.inferred_type, *stats.cells.values())
        for ordinal, stats in enumerate(type_stats, 1)
    ]
    base_schema = (
        "table_name string, column_name string, ordinal int, inferred_type string"
    )
    return create_local_df(
        spark,
        rows,
        ", ".join([base_schema, *(f"{kind}_cells bigint" for kind in CELL_KINDS)]),
    )

"""Publishing and querying the warehouse's catalog tables for analysts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from backhaul.features.history import CUSTOMER_KEY
from backhaul.functions.sql import literal, literal_list
from backhaul.operators.joins import union_all
from backhaul.runtime import checkpoint, map_concurrently
from backhaul.sources.schemas import SHOP_SCHEMAS
from backhaul.sources.store import Store
from backhaul.sources.tables import read_table
from backhaul.sources.warehouse import DEFAULT_NAMESPACE, Warehouse

PUBLISHED_TABLES = ("order_history", *SHOP_SCHEMAS)

# Tables bucketed by customer, mapped to the columns that sort each customer's rows.
CUSTOMER_BUCKET_SORT_COLUMNS = {
    "order_history": ("order_date", "order_id"),
    "shop_orders": ("order_date", "order_id"),
    "shop_customers": (),
}


def _column_listing(name: str, df: DataFrame) -> DataFrame:
    non_null_counts = ", ".join(f"count(`{column}`)" for column in df.columns)
    name_expr, type_expr = (
        f"array({literal_list(values)})[place]" for values in zip(*df.dtypes)
    )
    counts = df.selectExpr(
        "count(1) AS row_count", f"array({non_null_counts}) AS filled"
    )
    return counts.selectExpr(
        "row_count", "posexplode(filled) AS (place, cells)"
    ).selectExpr(
        f"{literal(name)} AS table_name",
        f"{name_expr} AS column_name",
        "place + 1 AS ordinal",
        f"{type_expr} AS data_type",
        "row_count",
        "row_count - cells AS null_count",
    )


def publish_named_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Publish the order history and the eight shop tables, unchanged, as catalog tables.

    Existing tables with the same names are overwritten. Order and customer tables are bucketed by customer. Returns
    each table's columns with their data types and null counts, as read back from the catalog.
    """
    warehouse = Warehouse(Store(spark, out_dir).within("tables"), namespace)

    def publish_table(name: str) -> DataFrame:
        bucket_spec = (
            (CUSTOMER_KEY, CUSTOMER_BUCKET_SORT_COLUMNS[name])
            if name in CUSTOMER_BUCKET_SORT_COLUMNS
            else ()
        )
        return checkpoint(
            _column_listing(
                name,
                warehouse.publish(
                    name, read_table(spark, data_dir, name), *bucket_spec
                ),
            )
        )

    return union_all(map_concurrently(spark, publish_table, PUBLISHED_TABLES))


def query_warehouse(
    spark: SparkSession,
    data_dir: str,
    statement: str = "SHOW TABLES",
    parameters: Mapping[str, object] | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Run SQL with bound ``:parameters`` against the tables that ``publish_named_warehouse`` wrote to ``data_dir``."""
    warehouse = Warehouse(
        Store(spark, data_dir).within("tables"), namespace
    ).attach_all()
    return warehouse.sql(statement, **(parameters or {}))


def customer_orders(warehouse: Warehouse, customer_id: str) -> DataFrame:
    """Return one customer's rows from the published order history. Bucket pruning limits the scan to one bucket."""
    return warehouse.sql(
        "SELECT * FROM order_history WHERE customer_id = :customer",
        customer=customer_id,
    )

"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from backhaul.sources.schemas import TABLE_SCHEMAS, to_ddl


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(
        table_path(data_dir, table_name)
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the denormalized order history table."""
    return read_table(spark, data_dir, "order_history")


def read_deduplicated(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read the primary key and ``columns`` (default: all), dropping exact duplicates redelivered by the feed.

    Duplicates are first removed map-side, so a row sent a million times is shuffled only a few times.
    """
    df = read_table(spark, data_dir, table_name)
    primary_key = next(iter(TABLE_SCHEMAS[table_name]))
    return (df.select(primary_key, *columns) if columns else df).distinct()

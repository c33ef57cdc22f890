"""Read and write database tables over JDBC. The JDBC driver JAR must be on the cluster's classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from backhaul.sources.schemas import TABLE_SCHEMAS

DEFAULT_CONNECTIONS = 8


def _cast_to_schema(df: DataFrame, schema_name: str) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in TABLE_SCHEMAS[schema_name].items()
        )
    )


def read_database_table(
    spark: SparkSession,
    jdbc_options: Mapping[str, str],
    table: str,
    schema_name: str,
    partition_spec: tuple[str, str, str],
    num_partitions: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Read ``table`` over JDBC and cast it to ``TABLE_SCHEMAS[schema_name]``.

    ``jdbc_options`` is passed to Spark's reader. ``partition_spec`` is a date or numeric column with its approximate
    lower and upper bounds. It only splits the read across connections; rows outside the bounds are still read.
    """
    partition_column, lower_bound, upper_bound = partition_spec
    reader = spark.read.format("jdbc").options(
        dbtable=table,
        partitionColumn=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        fetchsize=10_000,
        preferTimestampNTZ=True,
    )
    return _cast_to_schema(reader.options(**jdbc_options).load(), schema_name)


def write_database_table(
    df: DataFrame,
    jdbc_options: Mapping[str, str],
    table: str,
    schema_name: str,
    mode: str = "errorifexists",
    num_partitions: int = DEFAULT_CONNECTIONS,
) -> None:
    """Write ``df`` to ``table`` with the decimal types of ``TABLE_SCHEMAS[schema_name]``, using save mode ``mode``."""
    writer = _cast_to_schema(df, schema_name).write.format("jdbc").mode(mode)
    writer.options(
        dbtable=table, numPartitions=num_partitions, batchsize=10_000
    ).options(**jdbc_options).save()

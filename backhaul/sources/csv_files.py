"""Read and write RFC 4180 CSV (UTF-8, with a header), preserving special characters on a round trip."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from backhaul.sources.schemas import to_ddl

# Multiline CSV files are not splittable across tasks, so keep them small.
ROWS_PER_FILE = 250_000

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, path: str, byte_order_mark: bool = False) -> None:
    """Write ``df`` as CSV to the new directory ``path``. Nulls and empty strings both become empty fields.

    Set ``byte_order_mark`` to start each file with a BOM, so spreadsheet applications read it as UTF-8.
    """
    if byte_order_mark:
        df = df.withColumnRenamed(df.columns[0], f"\ufeff{df.columns[0]}")
    df.write.options(
        **_DIALECT, lineSep="\n", emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_exported_csv(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read files written by ``write_csv``, failing on any value that does not match its column type."""
    return (
        spark.read.schema(to_ddl(schema))
        .options(**_DIALECT, multiLine=True, lineSep="\n", mode="FAILFAST")
        .csv(path)
    )


def read_delivered_csv(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read CSV from external systems, accepting any line ending and an optional BOM. Malformed values become null.

    A file is rejected if its header does not have the selected columns in their declared positions.
    """
    return _delivered_csv_reader(spark).schema(to_ddl(schema)).csv(path)


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV like ``read_delivered_csv`` but without a schema: all columns are strings, named by the header."""
    return _delivered_csv_reader(spark).csv(path)


def _delivered_csv_reader(spark: SparkSession) -> DataFrameReader:
    # Omit the encoding so the parser detects a BOM instead of treating it as part of the first column name.
    dialect = {
        option: value for option, value in _DIALECT.items() if option != "encoding"
    }
    return spark.read.options(
        **dialect, multiLine=True, enforceSchema=False, mode="PERMISSIVE"
    )

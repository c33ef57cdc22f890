"""Column definitions and a reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from backhaul.sources.tables import table_path

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding", "label"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, selecting only the columns declared in ``COLUMNS``."""
    return spark.read.parquet(table_path(data_dir, name)).select(*COLUMNS[name])

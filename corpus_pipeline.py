"""Pipeline from raw documents to training tokens: filter, deduplicate, redact, mix and tokenize.

Each stage takes the session, the previous stage's output and the data directory. It selects the columns of the
``documents`` schema, drops any others, and returns an empty DataFrame for empty input. Texts of any length are
processed without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.llm.near_duplicates import MinMaxHash, drop_near_duplicates
from backhaul.llm.quality import drop_rejected
from backhaul.llm.queries import plan_standard_mix, tokenize_and_verify
from backhaul.llm.rows import checkpoint_and_release_shuffle
from backhaul.llm.secret_scan import redact_secrets
from backhaul.llm.tables import COLUMNS, read_corpus_table

_DOCUMENT_COLUMNS = COLUMNS["documents"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents, and the outliers in each stratum.

    A null language or source forms its own stratum, and identical rows are kept or dropped together.
    """
    return drop_rejected(docs.select(*_DOCUMENT_COLUMNS))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster linked by 80% five-word shingle similarity.

    Duplicate rows are kept once, null IDs rank last, and texts without words are never matched.
    """
    return drop_near_duplicates(
        docs.select(*_DOCUMENT_COLUMNS), MinMaxHash(shingle_words=5, similarity=0.8)
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for those rows. Other rows pass through unchanged."""
    redacted = redact_secrets(
        docs.select(*_DOCUMENT_COLUMNS, F.col("text").alias("original"))
    )
    n_chars = F.when(F.col("text") != F.col("original"), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).select(*_DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the standard mix, preserving its ID.

    A null source is weighted last, texts without words are never sampled, and identical rows count separately.
    """
    return (
        plan_standard_mix(docs.select(*_DOCUMENT_COLUMNS))
        .rows()
        .select(*_DOCUMENT_COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute token IDs and round-trip digests for every row, including duplicates. Null text is treated as empty."""
    return tokenize_and_verify(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_release_shuffle(stage(spark, docs, sf_dir))
    return docs

"""One job per corpus operator. Each runs over a full table and reports counts and digests that are cheap to compare."""

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.llm.batches import sanitize_text
from backhaul.llm.bpe import encode_texts, read_ranks
from backhaul.llm.chat import expand_replies, parse_turns, unescape
from backhaul.llm.embedding_duplicates import (
    GraphSearchConfig,
    find_embedding_components,
)
from backhaul.llm.main_text import extract_main_text, fit_weights
from backhaul.llm.mixing import Mix, plan_mix, assign_cyclic_weights
from backhaul.llm.near_duplicates import MinMaxHash, find_near_duplicate_components
from backhaul.llm.passages import remove_repeated_passages
from backhaul.llm.quality import score_documents
from backhaul.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from backhaul.llm.sharding import interleave_shards
from backhaul.llm.tables import read_corpus_table
from backhaul.llm.warc import write_archive
from backhaul.sources.store import Store

RANK_FILE = "byte_bpe_50k.tiktoken"


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Expand conversations into training examples, then parse their turns and trainable text back out."""
    examples = expand_replies(turns, keep_unanswered=True)
    loss_text = F.substring(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    parsed = examples.withColumn(
        "turns", F.when(F.col("is_whole"), parse_turns(F.col("text")))
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    replies = F.sort_array(
        F.collect_list(F.struct("n_turns", unescape(loss_text).alias("reply")))
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("turns_read"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.array_join(replies["reply"], "").alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return conversations.selectExpr(
        "conv_id",
        "turns_read AS n_turns",
        "turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
        "n_examples",
    )


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by row count."""
    text_bytes = sanitize_text("text").cast("binary")
    sharded = interleave_shards(read_corpus_table(spark, data_dir, "documents"), shards)
    entries = sharded.withColumns(
        {
            "size": F.length(text_bytes).cast("long") + 1,
            "text_crc32": F.crc32(text_bytes),
        }
    )
    return entries.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking documents with at least 80% word-bigram similarity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_components(
        docs, MinMaxHash(shingle_words=2, similarity=0.8)
    )


def plan_standard_mix(docs: DataFrame) -> Mix:
    """Plan a mix 1.5 times the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), budget=1.5, max_epochs=2.0
    )


def mixture_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word usage in the standard mix, its source's size and target, and its shards."""
    usage = plan_standard_mix(read_corpus_table(spark, data_dir, "documents")).usage()
    return usage.withColumn(
        "shards", F.array_join(F.col("shards").cast("array<string>"), ",")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed thresholds and the outlier test."""
    scores = score_documents(read_corpus_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scores.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def repeated_passage_removal(
    spark: SparkSession, data_dir: str, window_words: int = 35
) -> DataFrame:
    """Remove repeated passages and return each document's removed word count and a digest of the remaining words."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window_words
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def tokenize_and_verify(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the IDs and the decoded bytes.

    The vocabulary is read from ``RANK_FILE`` in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment
    variable.
    """
    ranks = read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    return encode_texts(docs.select("doc_id", "text"), ranks).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and the decoded bytes."""
    return tokenize_and_verify(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on the pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_weights(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Return each vector's degree and connected component among vectors with the same label."""
    return find_embedding_components(
        read_corpus_table(spark, data_dir, "embeddings"), GraphSearchConfig(threshold)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base-rule findings.

    A base-rule finding spans the full match, so an assignment's span starts at the name that triggered the rule.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(replace(rule, spans_lead=True) for rule in BASE_RULES), *FORMAT_RULES]
    return find_secrets(read_corpus_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages, look up each URL in the index, and report the records and payloads that are read back."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return (
        write_archive(pages, Store(spark, out_dir))
        .fetch(pages)
        .selectExpr(
            "page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
            "record_type",
            "refers_to",
        )
    )

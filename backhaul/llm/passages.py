"""Substring deduplication using Rabin-Karp fingerprints of fixed-size sliding windows of words.

Documents are hash-partitioned into blocks of bounded size. Each block routes its distinct fingerprints once through a
``Butterfly`` network to the buckets that count them, and receives responses indicating which also occur elsewhere.
It then merges the duplicate windows into maximal intervals. Window positions are never shuffled.

Two 32-bit hashes form the fingerprint and a third selects the bucket. The bucket count scales with the corpus, so the
collision probability per window stays at about 1 in 10^13 at any size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.llm.batches import iter_chunk_slices, sanitize_text
from backhaul.llm.butterfly import PACKETS, Butterfly, Tally
from backhaul.llm.words import TokenizedTexts
from backhaul.runtime import parallelism

# The three largest primes below 2^32, each with an arbitrary base for its polynomial.
_MODULI_AND_BASES = (
    (4_294_967_291, 2_654_435_761),
    (4_294_967_279, 2_246_822_519),
    (4_294_967_231, 3_266_489_917),
)
_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"
# Blocks may shrink to keep all cores busy, but by at most this factor so that their packets stay large.
_MAX_SHRINK_FACTOR = 4


def rolling_hashes(
    symbols: np.ndarray, width: int, modulus: int, base: int
) -> np.ndarray:
    """Compute the Rabin-Karp hash (the sum of ``symbols[i + j] * base**j``) of every window of ``width`` symbols.

    Each hash is the difference of two prefix sums, rescaled to start at power zero, so its cost is independent of
    the width.
    """
    n_windows = max(len(symbols) - width + 1, 0)
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(
        symbols % modulus * _powers(base, len(symbols), modulus) % modulus,
        out=prefix_sums[1:],
    )
    return (
        (prefix_sums[width:] - prefix_sums[:n_windows])
        % modulus
        * _powers(pow(base, -1, modulus), n_windows, modulus)
        % modulus
    )


def _powers(base: int, count: int, modulus: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate(
            [
                powers,
                powers[: count - len(powers)]
                * pow(base, len(powers), modulus)
                % modulus,
            ]
        )
    return powers[:count]


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    block_bytes: int = 6 << 20,
    fan_out: int = 512,
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once, within or across documents.

    For each row, returns ``doc_id``, ``n_words``, ``n_removed``, the maximal ``removed`` intervals (zero-based word
    indices, end exclusive) and the ``text`` without those intervals and their trailing whitespace. All occurrences
    are removed, and duplicates are detected on the original input. Each task holds about ``block_bytes`` of text and
    sends at most ``fan_out`` packets. With the defaults, fingerprints need one shuffle up to 3 GB, two up to 1.6 TB,
    and three beyond that.

    Null text is treated as empty, texts shorter than a window are unchanged, and long texts are not truncated. Ids
    may be null or duplicated; a duplicate row counts as another occurrence of its windows. Only ``doc_id`` and
    ``text`` are read, and empty input produces an empty result.
    """
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    id_ddl = f"doc_id {texts.dtypes[0][1]}"
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    min_blocks = math.ceil(total_bytes / block_bytes)
    target_blocks = max(
        1,
        min_blocks,
        min(parallelism(docs.sparkSession), _MAX_SHRINK_FACTOR * min_blocks),
    )
    network = Butterfly.spanning(target_blocks, fan_out)
    processor = _WindowProcessor(window_words, network)

    preaggregated = texts.mapInArrow(
        _preaggregate_duplicates, f"{id_ddl}, text string, copies long"
    )
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(network.places)).cast("int")
    blocks = network.dealt(preaggregated.withColumn("block", block_id), "block")
    packets = blocks.applyInArrow(
        lambda block: processor.tally(block).packets(), PACKETS
    )
    cleaned = blocks.cogroup(network.answers(packets)).applyInArrow(
        lambda block, responses: processor.cut(block, responses),
        f"{id_ddl}, copies long, {_RESULT_SCHEMA}",
    )
    return cleaned.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies"
    )


def _preaggregate_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count identical rows before the shuffle, since they would otherwise all be sent to the same block."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            grouped = pa.table(batch[chunk_slice]).group_by(
                ["doc_id", "text"], use_threads=False
            )
            yield from grouped.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "copies"}
            ).to_batches()


@dataclass(frozen=True)
class _WindowProcessor:
    """Fingerprints a block's windows and removes the duplicates once they have been counted."""

    width: int
    network: Butterfly

    def tally(self, block: pa.Table) -> Tally:
        """Compute the fingerprint and bucket of each window in the block, in text order."""
        texts = block["text"].combine_chunks()
        fingerprints = []
        buckets = []
        for chunk_slice in iter_chunk_slices(texts):
            words = TokenizedTexts(texts[chunk_slice])
            symbols, window_starts = words.hashes, np.flatnonzero(
                words.window_starts(self.width)
            )
            high, low, bucket_hash = (
                rolling_hashes(symbols, self.width, *hash_params)[window_starts]
                for hash_params in _MODULI_AND_BASES
            )
            fingerprints.append(high << np.uint64(32) | low)
            buckets.append(
                (bucket_hash % self.network.places).astype(
                    np.min_scalar_type(self.network.places)
                )
            )
        return Tally(
            self.network,
            0,
            block["block"][0].as_py(),
            np.concatenate(fingerprints),
            np.concatenate(buckets),
        )

    def cut(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Remove windows that are duplicated within the block or, according to ``responses``, in other blocks."""
        texts = block["text"].combine_chunks()
        duplicate_mask = self.tally(block).repeats(responses)
        is_duplicate_row = block["copies"].to_numpy() > 1
        results = []
        for chunk_slice in iter_chunk_slices(texts):
            words = TokenizedTexts(texts[chunk_slice])
            window_starts = np.flatnonzero(words.window_starts(self.width))
            chunk_mask, duplicate_mask = np.split(duplicate_mask, [len(window_starts)])
            duplicate_starts = window_starts[
                chunk_mask | is_duplicate_row[chunk_slice][words.owners[window_starts]]
            ]
            keys = {name: block[name][chunk_slice] for name in ("doc_id", "copies")}
            results.append(
                pa.table(
                    keys
                    | _remove_words(words, words.covered(duplicate_starts, self.width))
                )
            )
        return pa.concat_tables(results)


def _remove_words(
    words: TokenizedTexts, removal_mask: np.ndarray
) -> dict[str, pa.Array]:
    """Remove the words flagged in ``removal_mask`` and return the result columns."""
    continues_interval = np.zeros(len(words) + 1, bool)
    continues_interval[1:-1] = removal_mask[1:] & removal_mask[:-1]
    continues_interval[words.bounds] = False
    starts = np.flatnonzero(removal_mask & ~continues_interval[:-1])
    ends = np.flatnonzero(removal_mask & ~continues_interval[1:]) + 1
    text_indices = words.owners[starts]
    intervals = [starts - words.bounds[text_indices], ends - words.bounds[text_indices]]
    interval_offsets = np.searchsorted(starts, words.bounds).astype(np.int32)

    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.offsets[text_indices + 1]
    )
    run_lengths = np.diff(
        np.concatenate(
            [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
        )
    )
    retained_bytes = words.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    text_offsets = (
        words.offsets
        - np.concatenate([[0], np.cumsum(byte_ends - byte_starts)])[interval_offsets]
    ).astype(np.int32)
    return {
        "n_words": pa.array(words.counts),
        "n_removed": pa.array(words.count_per_text(removal_mask)),
        "removed": pa.ListArray.from_arrays(
            interval_offsets, pa.StructArray.from_arrays(intervals, ["start", "end"])
        ),
        "text": pa.StringArray.from_buffers(
            len(words.counts), pa.py_buffer(text_offsets), pa.py_buffer(retained_bytes)
        ),
    }

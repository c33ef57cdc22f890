"""Order and hash the turns of arbitrarily long conversations."""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.llm.batches import flatten_bytes, sanitize_text
from backhaul.llm.rows import digest
from backhaul.operators.running import with_row_number

EMPTY_SHA256 = hashlib.sha256().hexdigest()

# The tie-breakers for ``turn`` are bounded in size so that they can be used as range boundaries.
TURN_ORDER = ("turn", "role", "opening", "said")
_PREFIX_CHARS = 24


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``text`` and the ``TURN_ORDER`` columns for rows with a non-null ``conv_id``. ``said`` is a
    digest of the role and text. Null roles and texts become empty strings."""
    role = sanitize_text("role")
    text = sanitize_text("text")
    turn_digest = digest(F.concat_ws(":", F.octet_length(role), role, text))
    return turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.substring(text, 1, _PREFIX_CHARS).alias("opening"),
        turn_digest.alias("said"),
        text.alias("text"),
    )


def with_turn_position(
    normalized_turns: DataFrame, num_rows: int | None = None
) -> DataFrame:
    """Add each turn's 1-based ``position`` in its conversation. Long conversations are split across tasks.

    Turns are ordered by ``turn`` (nulls first), then by role, text prefix and the ``said`` digest.
    """
    return with_row_number(
        normalized_turns, TURN_ORDER, "position", ["conv_id"], num_rows
    ).drop("opening")


def hash_concatenated_by_key(
    df: DataFrame, key: str, order_by: Column, value: Column, separator: str
) -> DataFrame:
    """Compute the ``sha256`` of each key's values, joined in order by ``separator``. Keys and values must be non-null.

    SHA-256 is sequential, so all values for a key are streamed through one task without being buffered.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = hasher = None
        for batch in filter(len, batches):
            keys, (data, offsets), digests = (
                batch[key],
                flatten_bytes(batch["piece"]),
                {},
            )
            key_changes = (
                np.flatnonzero(
                    pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
                )
                + 1
            )
            starts = [0, *key_changes.tolist()]
            for group_key, (begin, end) in zip(
                keys.take(starts).to_pylist(), pairwise(offsets[[*starts, len(keys)]])
            ):
                if group_key != current_key:
                    if hasher:
                        digests[current_key] = hasher.hexdigest()
                    current_key = group_key
                    hasher = hashlib.sha256()
                    begin = begin + len(separator.encode())
                hasher.update(data[begin:end])
            if digests:
                yield pa.record_batch(
                    {
                        key: pa.array(list(digests), keys.type),
                        "sha256": list(digests.values()),
                    }
                )
        if hasher:
            yield pa.record_batch(
                {
                    key: pa.array([current_key], keys.type),
                    "sha256": [hasher.hexdigest()],
                }
            )

    values = df.select(
        key, order_by.alias("place"), F.concat(F.lit(separator), value).alias("piece")
    )
    ordered = values.repartition(key).sortWithinPartitions(key, "place")
    return ordered.mapInArrow(
        hash_partition, f"{key} {dict(values.dtypes)[key]}, sha256 string"
    )

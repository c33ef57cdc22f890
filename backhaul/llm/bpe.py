"""Byte-level BPE as a monoid: encode each half independently, then join them by re-encoding around the boundary.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair, because the
first merge across a boundary would also occur for that pair in isolation. So if re-encoding a window around the
boundary leaves its outermost tokens unchanged, all pairs are valid and no token outside the window can change.
Otherwise the window is doubled. Merges never cross a pre-token boundary, so joining there is plain concatenation.
"""

import base64
import heapq
import pickle
from array import array
from collections.abc import Callable, Iterator, Mapping, Sized
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.llm.batches import to_list_array, map_texts

# GPT-2's pre-tokenization pattern. Each pre-token (piece) is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The start of a whitespace run is always a pre-token boundary, regardless of context.
_SAFE_SPLIT_PATTERN = r"(?<=\S)\s"

_LEAF_CHARACTERS = 16_384
_LEAF_BYTES = 4
_LEAF_TOKENS = 4_096
_MAX_CACHED_LENGTH = 64
_MAX_CACHE_SIZE = 340_000
_NO_TOKEN = 1 << 31
_ENCODED_FIELDS = {
    "token_ids": "array<int>",
    "ids_sha256": "string",
    "decoded_sha256": "string",
}

Tokens = tuple[int, ...]


def read_ranks(path: str) -> dict[bytes, int]:
    """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: some single bytes have no token."
        )
    return ranks


class TreeCodec:
    """A tree-reduction BPE encoder and decoder that caches results for short pre-tokens, halves and windows."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._bytes_of = {rank: token for token, rank in ranks.items()}
        self._table = pa.array(
            [self._bytes_of.get(rank) for rank in range(max(self._bytes_of) + 1)],
            pa.binary(),
        )
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._next_boundary = regex.compile(_SAFE_SPLIT_PATTERN).search
        self._known_pieces = _BoundedCache(self._encode_piece)
        self._known_halves = _BoundedCache(self.encode_bytes)
        self._known_windows = _BoundedCache(self._reencode)

    def __reduce__(self):
        return TreeCodec, (self._ranks,)

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token IDs."""
        if len(text) > _LEAF_CHARACTERS and (
            boundary := self._next_boundary(text, len(text) // 2)
        ):
            return np.concatenate(
                [
                    self.encode(text[: boundary.start()]),
                    self.encode(text[boundary.start() :]),
                ]
            )
        pieces = self._pieces(text, concurrent=False)
        return np.frombuffer(
            b"".join(map(self._known_pieces.__getitem__, pieces)), np.int32
        )

    def decode(self, ids: pa.Array) -> bytes:
        """Decode token IDs to bytes. Raises an error if an ID is not in the vocabulary."""
        if len(ids) > _LEAF_TOKENS:
            return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])
        tokens = self._table.take(ids)
        if tokens.null_count:
            raise IndexError("A token id is null or not in the vocabulary.")
        return (
            tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
            if len(ids)
            else b""
        )

    def encode_bytes(self, data: bytes) -> Tokens:
        """Encode a span of one pre-token by recursively encoding and joining its halves."""
        if len(data) <= _LEAF_BYTES:
            return self.merge(data)
        # Split long spans at a multiple of the longest run a token covers, so repetitive text stays aligned.
        mid = (
            len(data) // 2
            if len(data) < 2 * _MAX_CACHED_LENGTH
            else len(data) // (2 * _MAX_CACHED_LENGTH) * _MAX_CACHED_LENGTH
        )
        return self.join(self._known_halves[data[:mid]], self._known_halves[data[mid:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine the encodings of two adjacent spans of a pre-token. The empty sequence is the identity."""
        n_left = n_right = 1
        while left and right:
            window = left[-n_left:] + right[:n_right]
            reencoded = self._known_windows[window]
            left_stable = n_left >= len(left) or reencoded[0] == window[0]
            right_stable = n_right >= len(right) or reencoded[-1] == window[-1]
            if left_stable and right_stable:
                return left[:-n_left] + reencoded + right[n_right:]
            n_left = n_left if left_stable else 2 * n_left
            n_right = n_right if right_stable else 2 * n_right
        return left + right

    def merge(self, data: bytes) -> Tokens:
        """Run standard BPE on a leaf or window: repeatedly merge the lowest-ranked adjacent pair, leftmost first."""
        if len(data) > _MAX_CACHED_LENGTH:
            return self._merge_by_queue(data)
        get_rank = self._ranks.get
        offsets = list(range(len(data) + 1))
        pair_ranks = [get_rank(data[i : i + 2], _NO_TOKEN) for i in offsets[:-2]]
        while pair_ranks and (min_rank := min(pair_ranks)) != _NO_TOKEN:
            i = pair_ranks.index(min_rank)
            del pair_ranks[i], offsets[i + 1]
            if i:
                pair_ranks[i - 1] = get_rank(
                    data[offsets[i - 1] : offsets[i + 1]], _NO_TOKEN
                )
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(data[offsets[i] : offsets[i + 2]], _NO_TOKEN)
        return tuple([get_rank(data[start:end]) for start, end in pairwise(offsets)])

    def _merge_by_queue(self, data: bytes) -> Tokens:
        """Run heap-based BPE on the rare large window, where scanning all pairs per merge would be quadratic."""
        get_rank, size = self._ranks.get, len(data)
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            mid = ends[start]
            if mid is None or ends[mid] != end:
                continue
            ends[start], ends[mid], prev_starts[end] = end, None, start
            for pair_start, pair_end in (prev_starts[start], end), (start, ends[end]):
                if (
                    pair_start >= 0
                    and pair_end <= size
                    and (rank := get_rank(data[pair_start:pair_end])) is not None
                ):
                    heapq.heappush(heap, (rank, pair_start, pair_end))
        return tuple(
            [
                self._ranks[data[start:end]]
                for start, end in enumerate(ends[:size])
                if end is not None
            ]
        )

    def _reencode(self, window: Tokens) -> Tokens:
        return self.merge(b"".join(map(self._bytes_of.__getitem__, window)))

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        return array(
            "i",
            (self._ranks[data],) if data in self._ranks else self.encode_bytes(data),
        ).tobytes()


class _BoundedCache(dict):
    """A memoization cache for short keys. It is cleared when full, which is cheaper than LRU eviction."""

    def __init__(self, func: Callable):
        self._compute = func

    def __missing__(self, key: Sized):
        result = self._compute(key)
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        if len(key) <= _MAX_CACHED_LENGTH:
            self[key] = result
        return result


class SerializableCodec:
    """A wrapper that pickles a ``TreeCodec`` by value and unpickles as that codec.

    A plain broadcast would pickle the class by reference. Workers reuse broadcast values, so the codec's caches
    persist across tasks.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._codec = cloudpickle.dumps(TreeCodec(ranks))

    def __reduce__(self):
        return pickle.loads, (self._codec,)


def encode_texts(docs_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Tokenize the full ``text`` into ``token_ids``, without special tokens, and add two checksum columns.

    ``ids_sha256`` hashes the IDs as little-endian 32-bit integers. The same task also decodes them, so
    ``decoded_sha256`` matches the hash of the text if the round trip is lossless. No shuffle is required.

    Null or empty text produces no tokens. Rows are encoded independently, so nulls in other columns, duplicate rows
    and empty DataFrames pass through. The three output columns are overwritten if present; all others are preserved.
    """
    codec_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        SerializableCodec(ranks)
    )

    def encode(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_broadcast.value
        for texts in chunks:
            encoded = [codec.encode(text) for text in texts.to_pylist()]
            id_lists = to_list_array(encoded)
            id_hashes = [sha256(ids.astype("<u4")).hexdigest() for ids in encoded]
            decoded_hashes = [
                sha256(codec.decode(ids.values)).hexdigest() for ids in id_lists
            ]
            yield pa.StructArray.from_arrays(
                [id_lists, id_hashes, decoded_hashes], list(_ENCODED_FIELDS)
            )

    result = map_texts(
        "text",
        encode,
        ", ".join(f"{name} {data_type}" for name, data_type in _ENCODED_FIELDS.items()),
    )
    return docs_df.withColumn("token_ids", result).withColumns(
        {name: F.col("token_ids")[name] for name in _ENCODED_FIELDS}
    )


def decode_tokens(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing one.

    A null or empty list decodes to empty bytes.
    """
    codec = encoded_df.sparkSession.sparkContext.broadcast(SerializableCodec(ranks))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield pa.array(
                [
                    codec.value.decode(ids.values) if ids.is_valid else b""
                    for ids in id_lists
                ],
                pa.binary(),
            )

    return encoded_df.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))

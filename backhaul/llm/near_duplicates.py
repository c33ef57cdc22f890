"""Near-duplicate detection using min-max hashing (Ji et al., 2013), verified against the full shingle sets.

Exact duplicates collapse into one vertex, and vertices whose signatures match in a band share an LSH bucket. Buckets
with the same minimum vertex (the head) form a candidate group. Every pair in a bucket is covered without
materializing all pairs:

1. Compare each vertex with a single neighbour, the most frequent head among its buckets. This connects a cluster of
   near duplicates of any size with one comparison per member.
2. Split oversized groups, in which many vertices remain unconnected (for example, when they share only a long
   passage), by their members' rarest shingles. This loses no matches (prefix and positional filtering; Xiao et al.,
   2008). The resulting subgroups are processed as candidate groups.
3. Partition groups that still span multiple components into tiles of bounded size. Within a tile, use signatures to
   select candidate pairs from different components, then verify them against the shingle sets. A group's largest
   component is not tiled against itself.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backhaul.llm.batches import (
    flatten_bytes,
    to_list_array,
    map_groups,
    map_texts,
    sanitize_text,
)
from backhaul.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    with_component_id,
    with_root,
)
from backhaul.llm.rows import digest, checkpoint_and_release_shuffle
from backhaul.llm.words import TokenizedTexts
from backhaul.operators.joins import lookup, salted_lookup

# Target load per chunk (one side of a tile). A vertex costs its shingle count plus a fixed overhead, which limits a
# chunk to about 500 vertices.
_CHUNK_LOAD = 2_000_000
_VERTEX_LOAD = 4_000
# A candidate group is oversized if it has more than this many chunks outside its largest component by load.
_CROWD_CHUNKS = 4
_TILE_KEYS = ("head", "low", "high")
_ALL_BANDS = -1
# Prune a pair only if its signature agreement is this many standard deviations below that expected of a true match.
_CANDIDATE_STDDEVS = 5
# 2^32 divided by the golden ratio (Fibonacci hashing); the top byte of the product depends on all input bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MinMaxHash:
    """Similarity threshold and signature scheme for near-duplicate detection.

    A text's shingle set holds the 64-bit hashes of its distinct n-grams of ``shingle_words`` words, after ASCII
    lowercasing; a shorter text is a single shingle. Two sets match if their Jaccard similarity is at least
    ``similarity``. A signature has ``bands`` bands of ``band_values`` values, each stored as one byte. Each permutation
    yields both a minimum and a maximum, so only half as many permutations as values are needed. With the defaults,
    the false negative rate for a pair exactly at the threshold is about three in a million.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 44
    band_values: int = 6
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.bands <= 64:
            raise ValueError("There must be 1 to 64 bands.")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        start_mask = words.window_starts(self.shingle_words)
        start_mask[words.bounds[:-1][words.counts > 0]] = True
        shingles = words.sequence_hashes(self.shingle_words)[start_mask].view(np.int64)
        sorted_shingles = map(
            np.sort,
            np.split(shingles, np.cumsum(words.count_per_text(start_mask))[:-1]),
        )
        return [
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            for hashes in sorted_shingles
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of signature bytes per set, minima followed by maxima. Empty sets get all zeros."""
        signature_length = self.bands * self.band_values
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
        shingles = np.concatenate(shingle_sets).astype(np.uint32)
        permutations = np.random.default_rng(self.seed).integers(
            2**32, size=(-(-signature_length // 2), 2), dtype=np.uint32
        )
        extremes = np.zeros((2, len(permutations), len(shingle_sets)), np.uint32)
        permuted = np.empty_like(shingles)
        for i, (factor, shift) in enumerate(permutations):
            np.multiply(shingles, factor | np.uint32(1), out=permuted)
            permuted += shift
            extremes[0, i, sizes > 0] = np.minimum.reduceat(permuted, offsets)
            extremes[1, i, sizes > 0] = np.maximum.reduceat(permuted, offsets)
        return (
            extremes.reshape(-1, len(shingle_sets))[:signature_length].T
            * _HASH_MULTIPLIER
            >> np.uint32(24)
        ).astype(np.uint8)

    def is_link(self, overlap, size, other_size):
        """Check whether two sets with ``overlap`` shingles in common meet the Jaccard threshold.

        Uses integer arithmetic and accepts scalars, arrays or columns.
        """
        threshold = Fraction(str(self.similarity))
        return (
            overlap * threshold.denominator
            >= (size + other_size - overlap) * threshold.numerator
        )

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching signature values required of a candidate pair."""
        expected = self.bands * self.band_values * self.similarity
        return expected - _CANDIDATE_STDDEVS * math.sqrt(
            expected * (1 - self.similarity)
        )


def find_near_duplicate_components(
    docs: DataFrame, hashing: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

    Texts without words (null, empty or blank) never match, and long texts are not truncated. Every input row
    produces an output row, including duplicate ids and duplicate rows. ``component_id`` is null only if all ids in
    the component are null. Only ``doc_id`` and ``text`` are read, and empty input produces an empty result.
    """
    signatures = _compute_signatures(docs, hashing)
    clusters = checkpoint_and_release_shuffle(
        _cluster_texts(docs, signatures, hashing).select(
            "digest", "component_id", "count"
        )
    )
    rows = signatures.drop("signature")
    joined = lookup(rows, clusters.drop("count"), "digest", salt_from="row_number")
    labelled = joined.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
    return labelled.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, hashing: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, preserving all columns.

    Texts without words are deduplicated only when both the id and the text are identical.
    """
    signatures = _compute_signatures(docs, hashing)
    representatives = (
        _cluster_texts(docs, signatures, hashing)
        .filter("leads")
        .select("digest", "first_id")
    )
    blank_docs = (
        signatures.filter("n_shingles = 0")
        .select("digest", F.col("doc_id").alias("first_id"))
        .distinct()
    )
    return _join_content(docs, representatives.union(blank_docs), F.struct("*")).select(
        "content.*"
    )


def _compute_signatures(docs: DataFrame, hashing: MinMaxHash) -> DataFrame:
    def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for shingle_sets in map(hashing.shingle_sets, batches):
            signatures = pa.array(
                [row.tobytes() for row in hashing.signatures(shingle_sets)]
            )
            yield pa.StructArray.from_arrays(
                [pa.array(map(len, shingle_sets)), signatures],
                ["n_shingles", "signature"],
            )

    sketch = map_texts("text", compute_sketches, "n_shingles long, signature binary")
    sketches = docs.select(
        "doc_id", digest(sanitize_text("text")).alias("digest"), sketch.alias("sketch")
    )
    return checkpoint_and_release_shuffle(
        sketches.select(
            "doc_id",
            "digest",
            "sketch.*",
            F.monotonically_increasing_id().alias("row_number"),
        )
    )


def _join_content(docs: DataFrame, doc_keys: DataFrame, content: Column) -> DataFrame:
    """Join each (``digest``, ``first_id``) key to the ``content`` of one matching row of ``docs``.

    Including the id in the join key spreads duplicate texts across partitions.
    """
    join_key = F.struct(
        digest(sanitize_text("text")).alias("digest"), F.col("doc_id").alias("first_id")
    )
    contents = docs.select(
        F.to_json(join_key).alias("address"), content.alias("content")
    ).dropDuplicates(["address"])
    return doc_keys.withColumn(
        "address", F.to_json(F.struct("digest", "first_id"))
    ).join(contents, "address")


def _cluster_texts(
    docs: DataFrame, signatures: DataFrame, hashing: MinMaxHash
) -> DataFrame:
    """Cluster the distinct non-blank texts into connected components.

    Returns each text's ``digest``, row ``count``, ``first_id``, ``component_id`` and representative flag (``leads``).
    """
    by_text = signatures.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "signature"
    )
    distinct_texts = by_text.agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("count")
    )
    vertices = checkpoint_and_release_shuffle(
        distinct_texts.withColumn("vertex", F.monotonically_increasing_id())
    )
    members = _build_candidate_groups(vertices, hashing)
    shingle_sets = _build_shingle_sets(
        docs, vertices.join(members.select("vertex").distinct(), "vertex"), hashing
    )

    initial_components, unresolved = _prune_candidate_groups(
        members, shingle_sets, hashing
    )
    tiles = _tiles(unresolved).join(vertices.select("vertex", "signature"), "vertex")
    schema = (
        "head long, low long, high long, vertex long, root long, partners array<long>"
    )
    candidates = checkpoint_and_release_shuffle(
        map_groups(tiles, _TILE_KEYS, partial(_generate_candidates, hashing), schema)
    )
    verified_edges = checkpoint_and_release_shuffle(
        map_groups(
            candidates.join(shingle_sets, "vertex"),
            _TILE_KEYS,
            partial(_verify_candidates, hashing),
            EDGE_SCHEMA,
        )
    )
    components = connected_components(initial_components.union(verified_edges))
    return with_component_id(
        vertices.select("vertex", "digest", "count", "first_id"), components
    )


def _build_candidate_groups(vertices: DataFrame, hashing: MinMaxHash) -> DataFrame:
    """Group vertices by the heads of their non-singleton LSH buckets.

    Returns one row per (``head``, ``vertex``) with the bucket count (``meetings``) and a bitmask of their ``bands``.
    """
    banded = vertices.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(hashing.bands - 1)))
    )
    band_bytes = F.substring(
        "signature", F.col("band") * hashing.band_values + 1, hashing.band_values
    )
    entries = banded.select(
        "vertex", "n_shingles", "band", F.xxhash64("band", band_bytes).alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("count"), F.min("vertex").alias("head")
    )
    shared_buckets = checkpoint_and_release_shuffle(buckets.filter("count > 1"))
    with_heads = lookup(
        entries,
        shared_buckets.drop("count"),
        "bucket",
        salt_from="vertex",
        counts=shared_buckets,
    )
    by_member = with_heads.filter("head IS NOT NULL").groupBy(
        "head", "vertex", "n_shingles"
    )
    return checkpoint_and_release_shuffle(
        by_member.agg(
            F.expr("bit_or(shiftleft(1L, band)) AS bands"),
            F.count("*").alias("meetings"),
        )
    )


def _build_shingle_sets(
    docs: DataFrame, vertices: DataFrame, hashing: MinMaxHash
) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (to_list_array(hashing.shingle_sets(texts)) for texts in batches)

    texts = _join_content(docs, vertices, F.col("text"))
    return checkpoint_and_release_shuffle(
        texts.select(
            "vertex",
            map_texts("content", compute_shingles, "array<long>").alias("shingles"),
        )
    )


def _link_to_heads(
    members: DataFrame, shingle_sets: DataFrame, hashing: MinMaxHash
) -> DataFrame:
    """Compare each vertex with its most frequent bucket head and return the matching pairs as edges."""
    by_vertex = members.filter("vertex != head").groupBy("vertex")
    candidates = checkpoint_and_release_shuffle(
        by_vertex.agg(F.expr("max_by(head, struct(meetings, -head)) AS root"))
    )
    head_sets = shingle_sets.selectExpr("vertex AS root", "shingles AS other")
    pairs = salted_lookup(
        candidates.join(shingle_sets, "vertex"),
        head_sets,
        "root",
        "vertex",
        counts=candidates.groupBy("root").count(),
    )
    sizes = [
        F.size(column).cast("long")
        for column in (F.array_intersect("shingles", "other"), "shingles", "other")
    ]
    return pairs.filter(hashing.is_link(*sizes)).select("vertex", "root")


def _prune_candidate_groups(
    members: DataFrame, shingle_sets: DataFrame, hashing: MinMaxHash
) -> tuple[DataFrame, DataFrame]:
    """Return the components found by comparing vertices with heads, and the members of groups still unresolved."""
    components = connected_components(_link_to_heads(members, shingle_sets, hashing))
    unresolved = _find_unresolved_members(members, components)
    is_oversized = F.col("light_chunks") > _CROWD_CHUNKS
    vertices_to_regroup = unresolved.filter(is_oversized).select("vertex").distinct()
    if vertices_to_regroup.isEmpty():
        return components, unresolved
    subgroups = _build_prefix_filter_groups(
        shingle_sets.join(vertices_to_regroup, "vertex", "left_semi"), hashing
    )
    components = connected_components(
        components.union(_link_to_heads(subgroups, shingle_sets, hashing))
    )
    # A vertex can head both an LSH group and a prefix filter group, so give the latter negative ids to avoid collisions.
    subgroup_unresolved = _find_unresolved_members(
        subgroups.withColumn("head", -1 - F.col("head")), components
    )
    return components, unresolved.filter(~is_oversized).unionByName(subgroup_unresolved)


def _build_prefix_filter_groups(
    shingle_sets: DataFrame, hashing: MinMaxHash
) -> DataFrame:
    """Build groups in the format of ``_build_candidate_groups`` such that every matching pair shares a group.

    With shingles ordered from rarest to most frequent, the overlap of two sets is bounded by either set's suffix
    length (``rest``) from their first common shingle. A set is added to a shingle's bucket only if that suffix is
    long enough to match the bucket's smallest set, which is the head.
    """
    entries = shingle_sets.selectExpr(
        "vertex", "bigint(size(shingles)) AS n_shingles", "explode(shingles) AS shingle"
    )
    shared_shingles = checkpoint_and_release_shuffle(
        entries.groupBy("shingle").count().filter("count > 1")
    )
    with_counts = lookup(
        entries, shared_shingles, "shingle", salt_from="vertex", counts=shared_shingles
    ).filter("count IS NOT NULL")
    reverse_rank = F.row_number().over(
        Window.partitionBy("vertex").orderBy(F.desc("count"), "shingle")
    )
    ranked = with_counts.withColumn("rest", reverse_rank.cast("long"))
    suffix_length = F.col("rest")
    size = F.col("n_shingles")
    prefixes = checkpoint_and_release_shuffle(
        ranked.filter(hashing.is_link(suffix_length, size, suffix_length)).drop("count")
    )

    smallest = F.min(F.struct("n_shingles", "vertex")).alias("smallest")
    buckets = checkpoint_and_release_shuffle(
        prefixes.groupBy("shingle")
        .agg(F.count("*").alias("count"), smallest)
        .filter("count > 1")
    )
    with_heads = lookup(
        prefixes, buckets.drop("count"), "shingle", salt_from="vertex", counts=buckets
    )
    eligible = with_heads.filter(
        hashing.is_link(suffix_length, size, F.col("smallest.n_shingles"))
    )
    by_member = eligible.groupBy(
        F.col("smallest.vertex").alias("head"), "vertex", "n_shingles"
    )
    return checkpoint_and_release_shuffle(
        by_member.agg(
            F.lit(_ALL_BANDS).cast("long").alias("bands"),
            F.count("*").alias("meetings"),
        )
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of groups that span multiple ``components``, with their ``root`` and the group's chunk counts."""
    members = checkpoint_and_release_shuffle(with_root(members, components))
    loads = members.groupBy("head", "root").agg(
        F.sum(F.col("n_shingles") + _VERTEX_LOAD).alias("load"),
        F.count("*").alias("count"),
    )
    group_stats = loads.groupBy("head").agg(
        F.sum("count").alias("count"),
        F.max_by("root", "load").alias("heaviest"),
        F.ceil(F.max("load") / _CHUNK_LOAD).alias("heavy_chunks"),
        F.ceil((F.sum("load") - F.max("load")) / _CHUNK_LOAD).alias("light_chunks"),
    )
    unresolved_groups = checkpoint_and_release_shuffle(
        group_stats.filter("light_chunks > 0")
    )
    return lookup(
        members, unresolved_groups, "head", salt_from="vertex", counts=unresolved_groups
    ).filter("heaviest IS NOT NULL")


def _tiles(unsettled: DataFrame) -> DataFrame:
    """Assign each unresolved member a ``chunk`` and replicate it to every tile (``low``, ``high``) of that chunk.

    Chunks of a group's heaviest component are numbered last and paired only with chunks of the other components.
    """
    is_heavy = F.col("root") == F.col("heaviest")
    light_chunks = F.col("light_chunks")
    heavy_chunks = F.col("heavy_chunks")
    vertex_hash = F.xxhash64("vertex")
    chunk = F.when(
        is_heavy, light_chunks + F.pmod(vertex_hash, heavy_chunks)
    ).otherwise(F.pmod(vertex_hash, light_chunks))
    paired_chunks = F.sequence(
        F.lit(0),
        F.when(is_heavy, light_chunks).otherwise(light_chunks + heavy_chunks) - 1,
    )
    replicated = unsettled.withColumn("chunk", chunk).withColumn(
        "met", F.explode(paired_chunks)
    )
    tiled = replicated.withColumns(
        {"low": F.least("chunk", "met"), "high": F.greatest("chunk", "met")}
    )
    return tiled.select(*_TILE_KEYS, "chunk", "bands", "vertex", "root", "n_shingles")


def _generate_candidates(hashing: MinMaxHash, tile: pa.RecordBatch) -> Iterator[tuple]:
    """Yield the tile's vertices whose shingle sets are needed for verification, with their candidate ``partners``.

    A pair is emitted only for its first matching band.
    """
    head, low, high = (tile[name][0].as_py() for name in _TILE_KEYS)
    chunks, bands, vertices, roots, sizes = (
        tile[name].to_numpy()
        for name in ("chunk", "bands", "vertex", "root", "n_shingles")
    )
    signatures = flatten_bytes(tile["signature"])[0].reshape(len(tile), -1)
    rows = np.flatnonzero(chunks == low)
    columns = np.flatnonzero(chunks == high)
    size = sizes[rows, None]
    other_size = sizes[columns]
    pair_mask = (roots[rows, None] != roots[columns]) & hashing.is_link(
        np.minimum(size, other_size), size, other_size
    )
    pair_mask = np.triu(pair_mask) if low == high else pair_mask

    partners = {}
    needs_shingles = np.zeros(len(tile), bool)
    for i in np.flatnonzero(pair_mask.any(axis=1)):
        row, other_rows = rows[i], columns[pair_mask[i]]
        value_matches = signatures[other_rows] == signatures[row]
        is_similar = (
            value_matches.sum(axis=1, dtype=np.uint16) >= hashing.least_agreement
        )
        first_band = (
            value_matches[is_similar]
            .reshape(-1, hashing.bands, hashing.band_values)
            .all(axis=2)
            .argmax(axis=1)
        )
        if len(
            candidate_rows := other_rows[is_similar][bands[row] >> first_band & 1 == 1]
        ):
            partners[row] = vertices[candidate_rows]
            needs_shingles[row] = needs_shingles[candidate_rows] = True
    for row in np.flatnonzero(needs_shingles):
        yield head, low, high, vertices[row], roots[row], partners.get(
            row, vertices[:0]
        )


def _verify_candidates(hashing: MinMaxHash, tile: pa.RecordBatch) -> Iterator[tuple]:
    """Yield edges for the tile's candidate pairs that meet the Jaccard threshold, skipping pairs already connected."""
    vertices = tile["vertex"].to_numpy()
    roots = tile["root"].to_numpy().copy()
    shingle_sets = [hashes.values.to_numpy() for hashes in tile["shingles"]]
    vertex_order = np.argsort(vertices)
    for row, partners in enumerate(tile["partners"]):
        for other_row in vertex_order[
            np.searchsorted(vertices, partners.values.to_numpy(), sorter=vertex_order)
        ]:
            if roots[other_row] != roots[row]:
                overlap = len(
                    np.intersect1d(
                        shingle_sets[row], shingle_sets[other_row], assume_unique=True
                    )
                )
                if hashing.is_link(
                    overlap, len(shingle_sets[row]), len(shingle_sets[other_row])
                ):
                    roots[roots == roots[other_row]] = roots[row]
                    yield vertices[row], vertices[other_row]

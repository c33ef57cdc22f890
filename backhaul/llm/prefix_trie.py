"""Build a trie of conversation prefixes, with subtree totals rolled up by depth band.

A node id is a 128-bit hash of the prefix's turns and their depths, so a plain aggregation groups identical prefixes.
Depths are split into fixed-height bands, and each node propagates its weights only to ancestors within its band. The
band roots form a shallower tree that is aggregated first, recursively; their totals are then added to the band above
as weights. Each row therefore explodes into at most ``band_height`` rows, and a trie of depth D takes
log(D) / log(band_height) rounds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backhaul.llm.rows import checkpoint_and_release_shuffle
from backhaul.llm.turns import (
    EMPTY_SHA256,
    with_turn_position,
    hash_concatenated_by_key,
    normalize_turns,
)
from backhaul.operators.joins import lookup
from backhaul.operators.running import RunningTotal, running_totals

_ROOT = "0:0"
_WEIGHTS = ("n_leaves", "saved_tokens")
_IDS_PER_PIECE_BITS = 14


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, band_height: int = 16
) -> DataFrame:
    """Return one row per distinct conversation prefix, including the empty root at depth 0.

    A node's members are the conversations that start with its prefix. The output has the minimum member id as
    ``conv_id``, ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, the subtree's leaf count (``n_leaves``),
    the UTF-8 bytes saved by prefix sharing in the subtree (``saved_tokens``), the number of members that end at the
    node (``n_ends``), and the hash of their comma-separated ids in ascending order (``ends_sha256``).

    If ``conversations`` is given, exactly its ids are included, even those with no turns. Turns are ordered by
    ``with_turn_position`` and compared by role and full text, treating null as empty; duplicate rows count as
    separate turns. Rows with a null ``conv_id`` and any extra columns are ignored. If there are no conversations, the
    result is empty, with no root row.
    """
    if band_height < 2:
        raise ValueError("A band must be at least two turns high.")
    paths = _build_paths(turns, conversations)
    node_stats = paths.groupBy("node", "parent", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    child_counts = node_stats.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    nodes = checkpoint_and_release_shuffle(
        node_stats.join(child_counts, "node", "left").fillna({"n_children": 0})
    )

    node_weights = nodes.selectExpr(
        "node",
        "bigint(n_children = 0) AS n_leaves",
        "(n_convs - 1) * size AS saved_tokens",
    )
    totals = _aggregate_subtrees(
        node_weights, paths, 1, band_height, nodes.agg(F.max("depth")).first()[0] or 0
    )
    parents = nodes.filter("n_children > 0").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    with_parents = lookup(
        nodes,
        parents,
        "parent",
        "node",
        nodes.selectExpr("node AS parent", "n_children AS count"),
    )
    enriched = with_parents.join(totals, "node").join(
        _aggregate_terminal_nodes(paths), "node", "left"
    )
    return enriched.fillna({"ends_sha256": EMPTY_SHA256, "n_ends": 0}).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *_WEIGHTS,
        "ends_sha256",
        "n_ends",
    )


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each conversation's ``node`` at every ``depth``, with its ``parent`` and its last turn's byte ``size``."""
    turn_metadata = checkpoint_and_release_shuffle(
        normalize_turns(turns)
        .withColumn("size", F.octet_length("text").cast("long"))
        .drop("text")
    )
    conv_ids = (
        (turn_metadata if conversations is None else conversations)
        .select("conv_id")
        .dropna()
        .distinct()
    )
    n_rows = turn_metadata.count()
    turn_hashes = {
        half: F.xxhash64(F.lit(half), "position", "said") for half in ("high", "low")
    }
    hashed_turns = checkpoint_and_release_shuffle(
        with_turn_position(turn_metadata, n_rows)
        .withColumns(turn_hashes)
        .select("conv_id", "position", "size", *turn_hashes)
    )
    if conversations is not None:
        conv_ids = checkpoint_and_release_shuffle(conv_ids)
        hashed_turns = checkpoint_and_release_shuffle(
            lookup(
                hashed_turns,
                conv_ids.withColumn("listed", F.lit(True)),
                "conv_id",
                "position",
            ).filter("listed")
        )

    running_xors = [
        RunningTotal(f"{half}_before", half, ("conv_id",), "bit_xor")
        for half in turn_hashes
    ]
    parent_hashes = {
        half: F.coalesce(f"{half}_before", F.lit(0)) for half in turn_hashes
    }
    non_root_nodes = running_totals(
        hashed_turns, ["conv_id", "position"], running_xors, n_rows
    ).select(
        "conv_id",
        F.col("position").alias("depth"),
        F.concat_ws(
            ":",
            *[
                F.hex(parent_hashes[half].bitwiseXOR(F.col(half)))
                for half in turn_hashes
            ],
        ).alias("node"),
        F.concat_ws(":", *map(F.hex, parent_hashes.values())).alias("parent"),
        "size",
    )
    return checkpoint_and_release_shuffle(
        non_root_nodes.union(
            conv_ids.selectExpr("conv_id", "0L", f"'{_ROOT}'", "NULL", "0L")
        )
    )


def _aggregate_subtrees(
    node_weights: DataFrame,
    paths: DataFrame,
    stride: int,
    band_height: int,
    max_depth: int,
) -> DataFrame:
    """Sum ``node_weights`` over each subtree of the tree formed by the nodes at every ``stride``-th depth."""

    def sum_weights(rows: DataFrame, node: Column) -> DataFrame:
        contributions = rows.select(node.alias("node"), *_WEIGHTS)
        return checkpoint_and_release_shuffle(
            contributions.groupBy("node").agg(
                *[F.sum(name).alias(name) for name in _WEIGHTS]
            )
        )

    ancestor_paths = _build_ancestor_paths(paths, stride, band_height)
    if max_depth < stride * band_height:
        return sum_weights(ancestor_paths.join(node_weights, "node"), F.explode("line"))
    ancestor_paths = checkpoint_and_release_shuffle(
        ancestor_paths.join(node_weights, "node")
    )
    band_nodes = ancestor_paths.filter("NOT is_below")
    child_band_roots = ancestor_paths.filter("is_below").drop(*_WEIGHTS)
    band_root_totals = _aggregate_subtrees(
        sum_weights(band_nodes, F.col("line")[0]),
        paths,
        stride * band_height,
        band_height,
        max_depth,
    )
    return sum_weights(
        band_nodes.unionByName(child_band_roots.join(band_root_totals, "node")),
        F.explode("line"),
    )


def _build_ancestor_paths(paths: DataFrame, stride: int, band_height: int) -> DataFrame:
    """Return the path (``line``) from each node's band root to the node itself. Each band root other than the trie
    root gets a second row, flagged ``is_below``, with its ancestors in the band above.
    """
    depth, span = F.col("depth"), stride * band_height
    is_below_flags = F.when(
        (depth > 0) & (depth % span == 0), F.lit([False, True])
    ).otherwise(F.lit([False]))
    strided_nodes = paths.filter(depth % stride == 0).withColumn(
        "is_below", F.explode(is_below_flags)
    )
    band_window = Window.partitionBy(
        "conv_id", F.expr(f"depth div {span} - int(is_below)")
    ).orderBy("depth")
    ancestor_path = F.collect_list(F.when(~F.col("is_below"), F.col("node"))).over(
        band_window
    )
    return strided_nodes.select(
        "node", "is_below", ancestor_path.alias("line")
    ).distinct()


def _aggregate_terminal_nodes(paths: DataFrame) -> DataFrame:
    """Count the conversations that end at each node and hash their ids, sorting one id range at a time."""
    terminal_nodes = paths.groupBy("conv_id").agg(
        F.max_by("node", "depth").alias("node")
    )
    ids_csv = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    by_id_range = terminal_nodes.groupBy(
        "node", F.shiftright("conv_id", _IDS_PER_PIECE_BITS).alias("range")
    )
    id_chunks = checkpoint_and_release_shuffle(
        by_id_range.agg(ids_csv.alias("ids"), F.count("*").alias("n_ends"))
    )
    digests = hash_concatenated_by_key(
        id_chunks, "node", F.col("range"), F.col("ids"), ","
    ).toDF("node", "ends_sha256")
    return digests.join(
        id_chunks.groupBy("node").agg(F.sum("n_ends").alias("n_ends")), "node"
    )

"""Task-local gradient boosting: feature binning, gradient histograms and split finding.

Gradients are quantised to integers before they are summed, so the histograms, and therefore the trees, do not depend
on how the rows are partitioned.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# At this block size and gradient resolution, one double holds a block's Hessian sum and row count exactly.
BLOCK_ROWS = 1 << 18
_RESOLUTION = 1 << 15
_COUNT_BITS = 19
# Wider bundles save additions but take longer to unbundle, so beyond ``_FEW_CODES`` each code must cover more rows.
_FEW_CODES = 256
_ROWS_PER_CODE = 24
_ROWS_PER_FURTHER_CODE = 128
# Batch size, in rows, that keeps array arithmetic within the CPU cache.
_CACHED_ROWS = 1 << 14
_MAX_TREES_PER_WAVE = 16
# Evaluating a split on all rows costs as much as ``_SPLIT_TEST_ROWS + rows / _TESTS_PER_STEP`` per-row traversal steps.
_SPLIT_TEST_ROWS, _TESTS_PER_STEP = 400, 40


@dataclass(frozen=True)
class Boosted:
    """Gradient-boosted tree hyperparameters. Each of the ``tree_count`` trees samples its own rows and columns.

    ``l1`` and ``l2`` regularise leaf values. A split must gain more than ``min_gain`` and leave each child at least
    ``min_leaf_rows`` rows and a Hessian sum of ``min_child_weight``.

    Trees can be trained concurrently: each pass over the data starts as many trees as have learning rates that sum to
    ``overlap``, and they use the predictions of their partially grown predecessors. With 0, trees grow one at a time.
    """

    tree_count: int = 520
    max_depth: int = 4
    learning_rate: float = 0.045
    subsample: float = 0.9
    column_share: float = 0.9
    min_leaf_rows: int = 100
    l1: float = 0.0
    l2: float = 1.0
    min_gain: float = 0.0
    min_child_weight: float = 1.0
    overlap: float = 0.4

    def __post_init__(self):
        if (
            min(self.l1, self.l2, self.min_gain, self.min_child_weight, self.overlap)
            < 0
            or self.learning_rate <= 0
        ):
            raise ValueError(
                f"Penalties and limits can't be negative, and the learning rate must be positive: {self}"
            )

    @property
    def wave(self) -> int:
        """The number of trees started in the same pass."""
        return min(max(1, int(self.overlap / self.learning_rate)), _MAX_TREES_PER_WAVE)

    def trees_to_start(self, num_finished: int, num_active: int) -> int:
        """Return the number of new trees to start in the next pass."""
        return (
            min(self.wave, self.tree_count - num_finished - num_active)
            if self.overlap or not num_active
            else 0
        )


def as_matrix(lists: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a 2D array with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


class Bins:
    """Assigns consecutive bin ids across all columns. A numeric column's bins are delimited by its ``edges``; a
    categorical column has one bin for values without an indicator, then one for each of its ``indicators``.

    A split at bin ``c`` sends a row right if its bin in column ``column[c]`` is one of the ``span[c]`` bins starting
    at ``c``. The first bin of each column has a span of 0, so bin 0 marks a leaf.
    """

    def __init__(self, edges: Sequence[Sequence[float]], indicators: Sequence[int]):
        self.edges = edges
        self.indicators = indicators
        self.places = len(edges) + sum(indicators)
        bin_counts = [len(column_edges) + 1 for column_edges in edges] + [
            size + 1 for size in indicators
        ]
        self.firsts = np.cumsum([0, *bin_counts])
        self.column = np.repeat(np.arange(len(bin_counts)), bin_counts)
        ids = np.arange(self.firsts[-1])
        is_numeric = self.column < len(edges)
        self.span = np.where(is_numeric, self.firsts[self.column + 1] - ids, 1) * (
            ids > self.firsts[self.column]
        )
        self.place = np.where(
            is_numeric, self.column, len(edges) - 1 + np.cumsum(self.span * ~is_numeric)
        )

    def cells(self, points: pa.Array, slots: pa.Array) -> np.ndarray:
        """Return the bin id of every value, as an array of shape (columns, rows)."""
        num_numeric = len(self.edges)
        bin_ids = np.empty(
            (len(self.firsts) - 1, len(points)), np.min_scalar_type(self.firsts[-1])
        )
        for column, values in enumerate(as_matrix(points).T):
            bin_ids[column] = self.firsts[column] + np.searchsorted(
                self.edges[column], values
            )
        for column, slot_ids in enumerate(as_matrix(slots).T, num_numeric):
            first_bin = self.firsts[column]
            bin_ids[column] = np.where(
                slot_ids < 0, first_bin, first_bin + slot_ids - self.place[first_bin]
            )
        return bin_ids


class Tree(NamedTuple):
    """Per-node arrays in level order: split bin, left child (the right child is next; a leaf points to itself), value,
    and ``sums`` of gradient, Hessian and row count. ``buds`` are the open leaves, which may still be split.
    """

    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    sums: np.ndarray
    depth: int
    buds: Sequence[int] = ()

    def leaves_of(self, bins: Bins, cells: np.ndarray) -> np.ndarray:
        """Return each row's leaf index. Small trees evaluate each split on a whole column to avoid lookups."""
        split_nodes = np.flatnonzero(self.cut).tolist()
        num_rows = cells.shape[1]
        if (
            len(split_nodes) * (_SPLIT_TEST_ROWS + num_rows / _TESTS_PER_STEP)
            > self.depth * num_rows
        ):
            return self._descend(bins, cells)
        subtree_leaves = list(
            np.arange(len(self.cut), dtype=np.min_scalar_type(len(self.cut)))
        )
        for node in reversed(split_nodes):
            split_bin = int(self.cut[node])
            child = self.left[node]
            bin_ids, (left, right) = (
                cells[bins.column[split_bin]],
                subtree_leaves[child : child + 2],
            )
            goes_right = (
                bin_ids == split_bin
                if bins.span[split_bin] == 1
                else bin_ids >= split_bin
            )
            subtree_leaves[node] = left ^ (left ^ right) * goes_right.view(np.uint8)
        return np.full(num_rows, subtree_leaves[0], np.intp)

    def _descend(self, bins: Bins, cells: np.ndarray) -> np.ndarray:
        """Compute ``leaves_of`` by traversing the tree from root to leaf for each row."""
        column = bins.column[self.cut]
        low = self.cut.astype(cells.dtype)
        span = bins.span[self.cut].astype(cells.dtype)
        # Bin ids are unsigned, so an id below ``low`` wraps around and exceeds every span.
        nodes = self.left[0] + (cells[column[0]] - low[0] < span[0])
        starts = column * cells.shape[1]
        rows = np.arange(cells.shape[1])
        for _ in range(1, self.depth):
            nodes = self.left.take(nodes) + (
                cells.take(starts.take(nodes) + rows) - low.take(nodes)
                < span.take(nodes)
            )
        return nodes

    def __reduce__(self) -> tuple:
        """Pickle the arrays as bytes, which is several times faster. Every pass serialises thousands of trees."""
        return _tree_from_bytes, (
            *(array.tobytes() for array in self[:4]),
            self.depth,
            self.buds,
        )


def _tree_from_bytes(
    cut: bytes, left: bytes, value: bytes, sums: bytes, depth: int, buds: Sequence[int]
) -> Tree:
    structure = np.frombuffer(cut, int), np.frombuffer(left, int)
    return Tree(
        *structure,
        np.frombuffer(value),
        np.frombuffer(sums).reshape(3, -1),
        depth,
        buds,
    )


def add_trees(
    log_odds: np.ndarray | float, trees: Sequence[Tree], bins: Bins, cells: np.ndarray
) -> np.ndarray:
    """Return the rows' log-odds after adding each tree's leaf values in order."""
    base_log_odds = np.broadcast_to(log_odds, cells.shape[1])
    return sum(
        (tree.value.take(tree.leaves_of(bins, cells)) for tree in trees), base_log_odds
    )


class GradientHistogram(NamedTuple):
    """Integer sums of gradient, Hessian and row count, per tree node and per bin of each open leaf."""

    nodes: np.ndarray
    cells: np.ndarray


def add_sums(some: GradientHistogram, others: GradientHistogram) -> tuple:
    """Merge two histograms by element-wise addition."""
    return tuple(np.add(a, b, dtype=np.int64) for a, b in zip(some, others))


@dataclass(frozen=True)
class BoostingConfig:
    """Everything besides the data that determines a model's trees. Each is a Newton step (Chen and Guestrin, 2016)."""

    bins: Bins
    settings: Boosted
    positive_weight: float
    seed: int

    @property
    def unit(self) -> float:
        """The quantised weight of a non-returned order. The higher-weighted class uses the full resolution."""
        return _RESOLUTION / max(1.0, self.positive_weight)

    def seedling(self) -> Tree:
        """Create a tree with only a root node."""
        root = np.zeros(1, int)
        return Tree(
            root,
            root,
            np.zeros(1),
            np.zeros((3, 1)),
            0,
            [0] if self.settings.max_depth else [],
        )

    def draws_rows(self, number: int, tickets: np.ndarray) -> np.ndarray:
        """Return the row sample mask for tree ``number``. It depends only on each row's sampling key in ``tickets``."""
        hashes = tickets * (
            self._random(number, 0).integers(2**64, dtype=np.uint64) | np.uint64(1)
        )
        return hashes <= min(int(self.settings.subsample * 2**64), 2**64 - 1)

    def deepen(self, number: int, tree: Tree, sums: GradientHistogram) -> Tree:
        """Update the node values of tree ``number`` from the global histogram ``sums`` and split its open leaves.

        A tree with no open leaves is finalised instead: splits that violate the constraints on these sums are pruned.
        """
        totals = sums.nodes.astype(np.int64)
        parents = np.flatnonzero(tree.cut)
        for _ in range(tree.depth):
            totals[:, parents] = (
                totals[:, tree.left[parents]] + totals[:, tree.left[parents] + 1]
            )
        if not tree.buds:
            return self._pruned(self._tree(tree.cut, tree.left, totals, tree.depth))

        open_leaves = np.array(tree.buds)
        candidates = self._offered_cuts(number)
        cumulative = np.zeros((3, len(open_leaves), sums.cells.shape[2] + 1), np.int64)
        np.cumsum(sums.cells, axis=2, out=cumulative[:, :, 1:])
        right = cumulative.take(
            candidates + self.bins.span[candidates], axis=2
        ) - cumulative.take(candidates, axis=2)
        left = totals[:, open_leaves, None] - right
        gains = self._allowed_gains(
            *map(self._in_weights, (totals[:, open_leaves, None], left, right))
        )
        to_split = np.flatnonzero(gains.max(axis=1) > 0)
        best = gains[to_split].argmax(axis=1)

        children = len(tree.cut) + np.arange(2 * len(to_split))
        child_totals = np.stack(
            [left[:, to_split, best], right[:, to_split, best]], axis=2
        ).reshape(3, -1)
        split_bins = np.r_[tree.cut, 0 * children]
        left_children = np.r_[tree.left, children]
        split_bins[open_leaves[to_split]], left_children[open_leaves[to_split]] = (
            candidates[best],
            children[::2],
        )
        grown = self._tree(
            split_bins,
            left_children,
            np.hstack([totals, child_totals]),
            tree.depth + bool(len(to_split)),
        )
        can_split = self._suffices(grown.sums[:, children] / 2) & (
            grown.depth < self.settings.max_depth
        )
        return grown._replace(buds=children[can_split].tolist())

    def gains(self, tree: Tree) -> np.ndarray:
        """Return the gain (loss reduction) of each node's split, or 0 for a leaf."""
        child_sums = [
            tree.sums.take(tree.left + side, axis=1, mode="clip") for side in (0, 1)
        ]
        return self._allowed_gains(tree.sums, *child_sums) * (tree.cut > 0)

    def _random(self, number: int, stream_id: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, number, stream_id])

    def _offered_cuts(self, number: int) -> np.ndarray:
        """Return the candidate splits: bin 0 (no split) and the split bins of the tree's sampled columns."""
        num_cols = len(self.bins.firsts) - 1
        sampled = self._random(number, 1).permutation(num_cols) < max(
            1, round(self.settings.column_share * num_cols)
        )
        return np.r_[
            0, np.flatnonzero(sampled[self.bins.column] & (self.bins.span > 0))
        ]

    def _in_weights(self, totals: np.ndarray) -> tuple:
        return totals[0] / self.unit, totals[1] / self.unit, totals[2]

    def _newton(self, sums: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient after L1 soft-thresholding, and the Newton step to subtract."""
        l1 = self.settings.l1
        gradient = sums[0] - sums[0].clip(-l1, l1) if l1 else sums[0]
        return gradient, gradient / np.maximum(
            sums[1] + self.settings.l2, 1 / self.unit
        )

    def _suffices(self, sums: Sequence[np.ndarray]) -> np.ndarray:
        return (sums[1] >= self.settings.min_child_weight) & (
            sums[2] >= max(1, self.settings.min_leaf_rows)
        )

    def _allowed_gains(
        self, parent: Sequence, left: Sequence, right: Sequence
    ) -> np.ndarray:
        parent_score, *child_scores = (
            np.multiply(*self._newton(sums)) for sums in (parent, left, right)
        )
        gains = child_scores[0] + child_scores[1] - parent_score
        return gains * (
            self._suffices(left)
            & self._suffices(right)
            & (gains > self.settings.min_gain)
        )

    def _tree(
        self, cut: np.ndarray, left: np.ndarray, totals: np.ndarray, depth: int
    ) -> Tree:
        sums = np.array(self._in_weights(totals))
        return Tree(
            cut, left, -self.settings.learning_rate * self._newton(sums)[1], sums, depth
        )

    def _pruned(self, tree: Tree) -> Tree:
        keep_split = self.gains(tree) > 0
        if np.array_equal(keep_split, tree.cut > 0):
            return tree
        reachable = np.arange(len(keep_split)) == 0
        for _ in range(tree.depth):
            left_children = tree.left[reachable & keep_split]
            reachable[left_children] = reachable[left_children + 1] = True
        new_ids = reachable.cumsum() - 1
        split_bins = tree.cut * keep_split
        left = np.where(keep_split, new_ids[tree.left], new_ids)
        return Tree(
            split_bins[reachable],
            left[reachable],
            tree.value[reachable],
            tree.sums[:, reachable],
            tree.depth,
        )


class Block(NamedTuple):
    """Up to ``BLOCK_ROWS`` binned rows with their labels and random sampling keys (``tickets``).

    Columns with few distinct bin combinations are bundled, so one addition per row covers them all. ``codes`` holds
    each row's combination in each bundle. A column belongs to bundle ``homes[column]``, and ``legend[column]`` maps
    that bundle's codes to bins. The codes containing bin ``filled[i]`` are listed starting at ``members[starts[i]]``.
    """

    cells: np.ndarray
    labels: np.ndarray
    tickets: np.ndarray
    codes: np.ndarray
    homes: np.ndarray
    legend: np.ndarray
    filled: np.ndarray
    starts: np.ndarray
    members: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray, labels: np.ndarray, tickets: np.ndarray) -> "Block":
        """Build a block by bundling the binned columns from ``Bins.cells``."""
        bundles = _bundle_features(cells)
        members = []
        member_bins = []
        width = max(size for *_, size in bundles)
        bundle_ids = np.empty(len(cells), int)
        code_to_bin = np.zeros((len(cells), width), cells.dtype)
        for bundle_id, (columns, bundle_codes, size) in enumerate(bundles):
            example_rows = np.empty(size, np.intp)
            example_rows[bundle_codes] = np.arange(len(bundle_codes))
            bundle_ids[columns], code_to_bin[columns, :size] = (
                bundle_id,
                cells[np.ix_(columns, example_rows)],
            )
            members.append(np.tile(bundle_id * width + np.arange(size), len(columns)))
            member_bins.append(code_to_bin[columns, :size].ravel())
        order = np.concatenate(member_bins).argsort(kind="stable")
        nonempty_bins, starts = np.unique(
            np.concatenate(member_bins)[order], return_index=True
        )
        codes = np.array(
            [bundle_codes for _, bundle_codes, _ in bundles], np.min_scalar_type(width)
        )
        bundle_fields = (
            codes,
            bundle_ids,
            code_to_bin,
            nonempty_bins,
            starts,
            np.concatenate(members)[order],
        )
        return cls(cells, labels == 1, tickets.view(np.uint64), *bundle_fields)

    def stowed(self) -> tuple:
        """Return the arrays to cache between passes. Omits ``cells``, which dominates the size and can be rebuilt."""
        return self[1:]

    @classmethod
    def restored(cls, arrays: Sequence[np.ndarray]) -> "Block":
        """Rebuild a block from the arrays returned by ``stowed``."""
        block = cls(None, *arrays)
        bin_ids = np.empty((len(block.homes), len(block.labels)), block.legend.dtype)
        for bundle_id, bundle_codes in enumerate(block.codes):
            codes = bundle_codes.astype(np.intp)
            for column in np.flatnonzero(block.homes == bundle_id):
                block.legend[column].take(codes, out=bin_ids[column], mode="clip")
        return block._replace(cells=bin_ids)

    def all_sums(
        self,
        config: BoostingConfig,
        first: int,
        active_trees: Sequence[Tree],
        log_odds: np.ndarray,
    ) -> Iterator[GradientHistogram]:
        """Yield a histogram per active tree, numbered from ``first``. Each uses the predictions of earlier trees."""
        for i, tree in enumerate(active_trees):
            if tree.buds and not tree.depth and i + 1 < len(active_trees):
                yield from self.seedling_sums(
                    config, range(first + i, first + len(active_trees)), log_odds
                )
                return
            leaves = tree.leaves_of(config.bins, self.cells)
            yield self.sums(config, first + i, tree, leaves, log_odds)
            log_odds = log_odds + tree.value.take(leaves)

    def sums(
        self,
        config: BoostingConfig,
        number: int,
        tree: Tree,
        leaves: np.ndarray,
        log_odds: np.ndarray,
    ) -> GradientHistogram:
        """Sum the derivatives of the weighted logistic loss at ``log_odds`` over the tree's sampled rows."""
        packed = self._derivatives(
            config, log_odds, config.draws_rows(number, self.tickets)
        )
        return self._summed(config, tree, leaves, packed)

    def seedling_sums(
        self, config: BoostingConfig, tree_ids: Sequence[int], log_odds: np.ndarray
    ) -> Iterator[GradientHistogram]:
        """Yield histograms for trees that start together: the full histogram minus each tree's few unsampled rows."""
        tree = config.seedling()
        packed = self._derivatives(config, log_odds, np.ones(len(log_odds), bool))
        roots = np.zeros(len(packed), np.intp)
        total = self._summed(config, tree, roots, packed)
        for tree_id in tree_ids:
            unsampled = np.flatnonzero(~config.draws_rows(tree_id, self.tickets))
            subset = self._replace(codes=self.codes.take(unsampled, axis=1))
            yield GradientHistogram(
                *map(
                    np.subtract,
                    total,
                    subset._summed(config, tree, roots[unsampled], packed[unsampled]),
                )
            )

    def _derivatives(
        self, config: BoostingConfig, log_odds: np.ndarray, sampled: np.ndarray
    ) -> np.ndarray:
        # Pack each row's gradient, Hessian and a count of one into a single complex number.
        packed = np.empty(len(log_odds), complex)
        weight_indexes = (self.labels.view(np.uint8) + 1) * sampled
        weight_table = np.array([0, 1, config.positive_weight - 1.0 + 1]) * config.unit
        for start in range(0, len(packed), _CACHED_ROWS):
            batch = slice(start, start + _CACHED_ROWS)
            probs = 0.5 + 0.5 * np.tanh(log_odds[batch] * 0.5)
            weights = weight_table.take(weight_indexes[batch])
            packed.real[batch] = np.rint(weights * (probs - self.labels[batch]))
            packed.imag[batch] = (
                np.rint(weights * probs * (1 - probs)) * (1 << _COUNT_BITS)
                + sampled[batch]
            )
        return packed

    def _summed(
        self, config: BoostingConfig, tree: Tree, leaves: np.ndarray, packed: np.ndarray
    ) -> GradientHistogram:
        node_sums = np.zeros(len(tree.cut), complex)
        bin_sums = np.zeros((len(tree.buds) + 1, len(config.bins.column)), complex)
        if tree.buds:
            # Histogram row 0 is shared by all leaves that can no longer be split.
            hist_rows = np.zeros(len(tree.cut), np.min_scalar_type(len(bin_sums)))
            hist_rows[tree.buds] = np.arange(1, len(bin_sums))
            self._add_to_cells(bin_sums, hist_rows.take(leaves), packed)
            node_sums[tree.buds] = bin_sums[1:, : config.bins.firsts[1]].sum(axis=1)
        if len(tree.buds) < np.count_nonzero(tree.cut == 0):
            node_sums[:] = 0
            np.add.at(node_sums, leaves, packed)
        dtype = np.int32 if len(self.labels) * _RESOLUTION < 1 << 31 else np.int64
        return GradientHistogram(
            _unpack_sums(node_sums, dtype), _unpack_sums(bin_sums[1:], dtype)
        )

    def _add_to_cells(
        self, bin_sums: np.ndarray, hist_rows: np.ndarray, packed: np.ndarray
    ) -> None:
        """Add each row to its leaf's bins. With many leaves, skip bundles, as unbundling would outweigh the savings."""
        if (len(bin_sums) - 1) * len(self.members) > self.cells.size:
            _accumulate_histograms(
                [bin_sums] * len(self.cells), hist_rows, self.cells, packed
            )
            return
        code_sums = np.zeros(
            (len(self.codes), len(bin_sums), self.legend.shape[1]), complex
        )
        _accumulate_histograms(code_sums, hist_rows, self.codes, packed)
        for hist_row in range(1, len(bin_sums)):
            bin_sums[hist_row, self.filled] = np.add.reduceat(
                code_sums[:, hist_row].take(self.members), self.starts
            )


def _accumulate_histograms(
    histograms: Sequence[np.ndarray],
    hist_rows: np.ndarray,
    columns: np.ndarray,
    packed: np.ndarray,
) -> None:
    """Add the packed derivatives to each column's histogram in place. Narrow dtypes speed up the index arithmetic."""
    offsets = (
        hist_rows.astype(np.min_scalar_type(histograms[0].size))
        * histograms[0].shape[1]
    )
    for histogram, codes in zip(histograms, columns):
        np.add.at(histogram.reshape(-1), (offsets + codes).astype(np.intp), packed)


def _unpack_sums(packed: np.ndarray, dtype: type) -> np.ndarray:
    hessian_and_count = packed.imag.astype(np.int64)
    return np.array(
        [
            packed.real,
            hessian_and_count >> _COUNT_BITS,
            hessian_and_count & (1 << _COUNT_BITS) - 1,
        ],
        dtype,
    )


def _ranks(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each value's zero-based dense rank and the number of distinct values."""
    ranks = np.cumsum(np.bincount(values) > 0)
    return (ranks - 1).astype(np.min_scalar_type(ranks[-1])).take(values), int(
        ranks[-1]
    )


def _bundle_features(cells: np.ndarray) -> list[tuple[list[int], np.ndarray, int]]:
    """Return the columns, row codes and cardinality of each bundle. In descending order of cardinality, each column is
    greedily added to the bundle it enlarges least."""
    num_rows, (ranks, cardinalities), bundles = (
        cells.shape[1],
        zip(*map(_ranks, cells)),
        [],
    )
    limit = max(
        min(_FEW_CODES, num_rows // _ROWS_PER_CODE), num_rows // _ROWS_PER_FURTHER_CODE
    )

    def combine_codes(
        codes: np.ndarray, column: int, first: int = num_rows
    ) -> np.ndarray:
        return (
            codes[:first].astype(np.intp) * cardinalities[column]
            + ranks[column][:first]
        )

    for column in sorted(range(len(cells)), key=lambda column: -cardinalities[column]):
        candidates = []
        for bundle_id, (_, codes, size) in enumerate(bundles):
            # Checking the first rows cheaply rules out most bundles that would exceed the limit.
            if (
                size <= limit
                and np.count_nonzero(
                    np.bincount(combine_codes(codes, column, _CACHED_ROWS))
                )
                <= limit
            ):
                if (
                    combined_size := np.count_nonzero(
                        np.bincount(combine_codes(codes, column))
                    )
                ) <= limit:
                    candidates.append((combined_size / size, bundle_id))
        if candidates:
            columns, codes, _ = bundles[bundle_id := min(candidates)[1]]
            bundles[bundle_id] = [*columns, column], *_ranks(
                combine_codes(codes, column)
            )
        else:
            bundles.append(([column], ranks[column], cardinalities[column]))
    return bundles

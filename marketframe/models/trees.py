"""Histogram-based tree ensembles, grown level by level on the flattened windows.

Multiple fits, such as the candidates and folds in model selection, share each pass over the data.
"""

import io
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from marketframe.models.base import FitSpec, Model
from marketframe.models.histograms import (
    BINS_PER_PASS,
    BlockDataset,
    Ensemble,
    EnsembleState,
    HistogramRequest,
    grid,
    in_blocks,
)
from marketframe.models.settings import Forest, SubsampledBoosting, TreeSetting
from marketframe.operators.windows import Samples, WindowShape
from marketframe.sources import files

NODES_FILE = "nodes.npy"

# In a full-size bootstrap (sampling with replacement), each sample's count is about Poisson(1).
BOOTSTRAP_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(16)])


@dataclass(frozen=True, eq=False)
class TreeModel(Model):
    """A fitted forest or boosted ensemble. See :class:`Ensemble` for the layout of ``nodes``."""

    nodes: np.ndarray

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, setting: TreeSetting, shape: WindowShape
    ) -> "TreeModel":
        """Load the parameters written by ``save``, or an MLlib ensemble saved under ``trees``."""
        if files.exists(spark, f"{folder}/trees"):
            return cls(
                setting, shape, _read_mllib_nodes(spark, f"{folder}/trees", setting)
            )
        return cls(
            setting,
            shape,
            np.load(io.BytesIO(files.read(spark, f"{folder}/{NODES_FILE}"))),
        )

    def _predictor(self) -> tuple[Ensemble, np.ndarray]:
        return Ensemble(self.setting.trees, self.setting.depth), self.nodes

    def _save_parameters(self, spark: SparkSession, folder: str) -> None:
        buffer = io.BytesIO()
        np.save(buffer, self.nodes)
        files.create(spark, f"{folder}/{NODES_FILE}", buffer.getvalue())


def fit_trees(samples: Samples, fits: Sequence[FitSpec]) -> list[TreeModel]:
    """Fit all the ensembles together on one cached copy of the sample rows."""
    if samples.shape.horizons > 1:
        raise ValueError(
            "A tree ensemble has one output; only networks fit several horizons"
        )
    with in_blocks(
        samples, sorted({fold for fit in fits for fold in fit.train_folds})
    ) as blocks:
        builders = [_EnsembleBuilder(fit, blocks) for fit in fits]
        while active := [builder for builder in builders if builder.buds]:
            states = [
                builder.next_pass(BINS_PER_PASS // len(active)) for builder in active
            ]
            histograms = iter(blocks.tally(states))
            for builder in active:
                builder.grow(histograms)
    return [
        TreeModel(b.fit.setting, samples.shape, np.array(b.nodes)) for b in builders
    ]


class _Bud(NamedTuple):
    """A candidate leaf to split. ``place`` is its heap index: root 1, children 2p and 2p + 1."""

    tree: int
    node: int
    place: int = 1
    # If set, the sibling's histogram is the parent's minus this node's, so the pass can skip it.
    sibling: "_Bud | None" = None
    parent_tally: np.ndarray | None = None

    @property
    def depth(self) -> int:
        return self.place.bit_length() - 1


class _EnsembleBuilder:
    """Builds one ensemble. Forest trees are grown concurrently, boosted trees sequentially."""

    def __init__(self, fit: FitSpec, blocks: BlockDataset) -> None:
        self.fit, setting = fit, fit.setting
        counts = sum(blocks.level_counts[fold] for fold in set(fit.train_folds))
        if not np.any(counts):
            raise ValueError("There are no samples to train on")
        self.edges = [
            _compute_bin_edges(feature_counts, setting.bins)
            for feature_counts in counts
        ]
        self.thresholds = [grid()[edges] for edges in self.edges] * blocks.shape.steps
        self.is_forest = isinstance(setting, Forest)
        self.seed = setting.seed % 2**64
        self.repeat_chances = np.zeros(1)
        self.min_gain = 0.0
        colsample = 1.0
        if self.is_forest:
            self.repeat_chances = BOOTSTRAP_POISSON_CDF
            colsample = setting.feature_share
        elif isinstance(setting, SubsampledBoosting):
            self.repeat_chances = np.array([1 - setting.row_share])
            colsample = setting.feature_share
            self.min_gain = setting.min_gain
        self.columns_per_node = math.ceil(colsample * len(self.thresholds))
        self.nodes = [_make_leaf(root, 0.0) for root in range(setting.trees)]
        self.buds = [
            _Bud(root, root) for root in range(setting.trees if self.is_forest else 1)
        ]
        self.finished, self.probed = 0, {}

    def next_pass(self, max_bins: int) -> EnsembleState:
        """Pop the newest candidate leaves that fit in ``max_bins`` and request their histograms."""
        setting, self.probed = self.fit.setting, defaultdict(list)
        max_leaves = max(1, max_bins // (self.columns_per_node * setting.bins))
        for leaf in self.buds[-max_leaves:]:
            self.probed[leaf.tree].append(leaf)
        del self.buds[-max_leaves:]
        requests = [
            HistogramRequest(
                tree,
                max(x.depth for x in leaves),
                {x.node: self._columns(x) for x in leaves},
            )
            for tree, leaves in self.probed.items()
        ]
        return EnsembleState(
            np.array(self.nodes),
            Ensemble(self.finished, setting.depth),
            requests,
            self.fit.train_folds,
            self.edges,
            setting.bins,
            self.repeat_chances,
            self.seed,
        )

    def grow(self, histograms: Iterator[np.ndarray]) -> None:
        """Split this pass's leaves using the next histograms, and start a new tree if needed."""
        for leaves in self.probed.values():
            for leaf, histogram in zip(leaves, histograms):
                self._split(leaf, histogram)
                if leaf.sibling:
                    self._split(leaf.sibling, leaf.parent_tally - histogram)
        if (
            not (self.buds or self.is_forest)
            and self.finished + 1 < self.fit.setting.trees
        ):
            self.finished += 1
            self.buds.append(_Bud(self.finished, self.finished))

    def _split(self, leaf: _Bud, histogram: np.ndarray) -> None:
        """Apply the split that most reduces the residual variance, if it meets the minimum gain."""
        (count, total), weight = histogram[:, 0].sum(axis=1), self._weight(leaf.tree)
        self.nodes[leaf.node] = _make_leaf(leaf.node, weight * total / max(count, 1))
        left_counts, left_sums = histogram.cumsum(axis=2)
        counts = np.stack([left_counts, count - left_counts])
        means = np.stack([left_sums, total - left_sums]) / np.maximum(counts, 1)
        gains = counts.prod(axis=0) * ((means[0] - means[1]) / max(count, 1)) ** 2
        col_idx, edge = np.unravel_index(gains.argmax(), gains.shape)
        max_depth = self.fit.setting.depth
        gain = gains[col_idx, edge]
        if leaf.depth == max_depth or gain == 0 or gain < self.min_gain:
            return
        column = self._columns(leaf)[col_idx]
        left = len(self.nodes)
        self.nodes[leaf.node] = (column, self.thresholds[column][edge], left, 0.0)
        self.nodes += [
            _make_leaf(left + side, weight * means[side, col_idx, edge])
            for side in (0, 1)
        ]
        if leaf.depth + 1 < max_depth:
            sides = counts[:, col_idx, edge].argsort().tolist()
            smaller, larger = (
                _Bud(leaf.tree, left + side, 2 * leaf.place + side) for side in sides
            )
            if self.columns_per_node < len(self.thresholds):
                self.buds += [smaller, larger]
            else:
                self.buds.append(
                    smaller._replace(sibling=larger, parent_tally=histogram.copy())
                )

    def _columns(self, leaf: _Bud) -> np.ndarray:
        rng = np.random.default_rng([self.seed, leaf.tree, leaf.place])
        return np.sort(rng.permutation(len(self.thresholds))[: self.columns_per_node])

    def _weight(self, tree: int) -> float:
        if self.is_forest:
            return 1 / self.fit.setting.trees
        # The first tree fits the labels. The gradient of the squared error is twice the residual.
        return 2 * self.fit.setting.learning_rate if tree else 1.0


def _make_leaf(node: int, value: float) -> tuple:
    return 0, math.inf, node, value


def _compute_bin_edges(counts: np.ndarray, bins: int) -> np.ndarray:
    """Return a feature's quantile bin edges as grid levels, each midway between observed levels."""
    points, observed = grid(), np.flatnonzero(counts)
    bin_ends = np.arange(len(observed) - 1)
    if len(observed) > bins:
        cum_counts = counts[observed].cumsum()
        quantiles = cum_counts.searchsorted(cum_counts[-1] * np.arange(1, bins) / bins)
        bin_ends = np.unique(quantiles.clip(0, bin_ends[-1]))
    return (
        points.searchsorted(
            (points[observed[bin_ends]] + points[observed[bin_ends + 1]]) / 2
        )
        - 1
    )


def _read_mllib_nodes(
    spark: SparkSession, folder: str, setting: TreeSetting
) -> np.ndarray:
    rows = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*").collect()
    rows_by_id = {(row.treeID, row.id): row for row in rows}
    nodes = []
    bfs_order = [(tree, 0) for tree in range(setting.trees)]
    while len(nodes) < len(bfs_order):
        row = rows_by_id[bfs_order[len(nodes)]]
        if row.leftChild >= 0:
            (threshold,) = row.split.leftCategoriesOrThreshold
            nodes.append((row.split.featureIndex, threshold, len(bfs_order), 0.0))
            bfs_order += [(row.treeID, row.leftChild), (row.treeID, row.rightChild)]
        elif isinstance(setting, Forest):
            nodes.append(_make_leaf(len(nodes), row.prediction / setting.trees))
        else:
            weight = setting.learning_rate if row.treeID else 1.0
            nodes.append(_make_leaf(len(nodes), weight * row.prediction))
    return np.array(nodes)

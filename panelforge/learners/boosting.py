"""Softmax gradient boosting of histogram trees, one Spark task per fit.

Each boosting round adds one tree whose leaves hold a value per class (Newton
steps on the softmax loss with a diagonal Hessian). Rows arrive binned, so a
level of a tree needs only sums of gradients and Hessians per node, feature and
bin, which NumPy forms for all nodes at once.

The stack needs a fit per learner and fold, and they do not depend on each
other. Each is one task on the labelled rows, of which a fit uses at most
``MAX_FIT_ROWS``: beyond that, a share of every class and split is drawn by a
hash of the key. Binning, out-of-fold scoring and batch scoring run over all
rows on the cluster. A lost task is simply run again, with the same result.

Scoring runs the finished trees inside ``mapInPandas`` (see
``panelforge.learners.stack.score_wide``): the model is a handful of small
arrays, broadcast once, and each Arrow batch is routed through all trees.
"""

from __future__ import annotations

import json
import math
import sys
import time
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import metrics as _metrics
from panelforge.operators.metrics import EPS_PROB, kappa_from_confusion

HESSIAN_FLOOR = 1e-16
MAX_FIT_ROWS = 50_000
ROWS_AT_ONCE = 16384  # that one pass through the trees scores
TREES_AT_ONCE = 8
ROUNDING = 1e-8  # more than sums taken in another order can change a gain, as a share of it


@dataclass(frozen=True)
class BoostingSettings:
    """Settings of one boosted-tree learner."""

    name: str
    max_depth: int
    learning_rate: float
    l1: float = 0.0
    l2: float = 1.0
    max_leaves: int | None = None
    colsample: float = 1.0
    colsample_per_level: bool = False
    max_rounds: int = 1000
    patience: int = 100
    min_child_rows: int = 1
    min_child_hessian: float = 1e-3
    seed: int = 2022


# Preset A: depth 5, at most 31 leaves, rate 0.1, L1 1, L2 1, 60% of columns per tree, 1000 rounds.
PRESET_A = BoostingSettings("a", max_depth=5, learning_rate=0.1, l1=1.0, l2=1.0, max_leaves=31, colsample=0.6,
                            max_rounds=1000, patience=100, min_child_rows=20)
# Preset B: depth 6, rate 0.05, L2 5, 60% of columns per level, 2000 rounds.
PRESET_B = BoostingSettings("b", max_depth=6, learning_rate=0.05, l2=5.0, colsample=0.6, colsample_per_level=True,
                            max_rounds=2000, patience=100, min_child_rows=1)


@dataclass(frozen=True)
class FitSpec:
    """One fit: its learner settings and the fold it leaves out (None: the whole train split)."""

    learner: str
    fold: int | None
    settings: BoostingSettings


@dataclass
class Tree:
    """One round's tree: per level, node -> (feature, threshold bin); final node -> class values."""

    splits: list[dict[int, tuple[int, int]]] = field(default_factory=list)
    leaves: dict[int, list[float]] = field(default_factory=dict)


@dataclass
class FitResult:
    spec: FitSpec
    trees: list[Tree]
    history: list[dict]
    best_iteration: int
    last_iteration: int


@dataclass
class Forest:
    """A finished fit as arrays: ``feat[t, l, node]`` (-1 = no split), ``thr``, ``leaf[t, node, k]``."""

    feat: np.ndarray
    thr: np.ndarray
    leaf: np.ndarray

    @property
    def depth(self) -> int:
        return self.feat.shape[1]

    @staticmethod
    def from_trees(trees: list[Tree], depth: int, classes: int) -> "Forest":
        n_nodes = 1 << depth
        feat = np.full((len(trees), depth, n_nodes), -1, dtype=np.int32)
        thr = np.zeros((len(trees), depth, n_nodes), dtype=np.int32)
        leaf = np.zeros((len(trees), n_nodes, classes), dtype=np.float64)
        for t, tree in enumerate(trees):
            for level, splits in enumerate(tree.splits[:depth]):
                for node, (f, b) in splits.items():
                    feat[t, level, node] = f
                    thr[t, level, node] = b
            for node, values in tree.leaves.items():
                leaf[t, node, :] = values
        return Forest(feat, thr, leaf)

    def trimmed(self, depth: int) -> "Forest":
        """The same forest with empty trailing levels dropped, so its leaves sit at ``depth``."""
        if depth >= self.depth:
            return self
        if (self.feat[:, depth:, :] >= 0).any():
            raise ValueError(f"the forest has splits below level {depth}")
        n = 1 << depth
        return Forest(self.feat[:, :depth, :n], self.thr[:, :depth, :n], self.leaf[:, :n, :])

    @cached_property
    def tests(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature and threshold of every distinct test, and each node's test (after the last: no split)."""
        codes = np.where(self.feat >= 0, self.feat.astype(np.int64) << 32 | self.thr, -1)
        distinct = np.unique(codes[codes >= 0])
        place = np.where(codes >= 0, np.searchsorted(distinct, codes), len(distinct))
        return distinct >> 32, (distinct & 0xFFFFFFFF).astype(np.int16), place

    def margins(self, bins: np.ndarray) -> np.ndarray:
        """Sum of leaf values of all trees for a (rows x features) bin matrix.

        Each distinct test is done once for all rows and kept as one bit a row, so that a
        level of a tree sends 64 rows to their next nodes in one operation.
        """
        out = np.zeros((bins.shape[0], self.leaf.shape[2]))
        for start in range(0, bins.shape[0], ROWS_AT_ONCE):
            total = out[start:start + ROWS_AT_ONCE]
            passed = self._passed(bins[start:start + ROWS_AT_ONCE])
            for first in range(0, len(self.leaf), TREES_AT_ONCE):
                ends = self._ends(passed, slice(first, first + TREES_AT_ONCE))
                for leaf, node in zip(self.leaf[first:first + TREES_AT_ONCE], ends):
                    total += leaf.take(node[:len(total)], axis=0)
        return out

    def _passed(self, bins: np.ndarray) -> np.ndarray:
        """Per test, the rows whose bin exceeds its threshold as bits; a last line without any stands for no split."""
        feature, threshold, _ = self.tests
        passed = np.zeros((len(feature) + 1, -(-len(bins) // 64) * 8), dtype=np.uint8)
        by_feature = np.ascontiguousarray(bins.T, dtype=np.int16)
        for f in np.unique(feature):
            mine = slice(*np.searchsorted(feature, [f, f + 1]))
            bits = np.packbits(by_feature[f] > threshold[mine, None], axis=1)
            passed[mine, :bits.shape[1]] = bits
        return passed.view(np.uint64)

    def _ends(self, passed: np.ndarray, trees: slice) -> np.ndarray:
        """The leaf that each row reaches in each of these trees."""
        place = self.tests[2][trees]
        here = np.full((len(place), 1, passed.shape[1]), ~np.uint64(0))
        ends = np.zeros((len(place), passed.shape[1] * 64), dtype=np.min_scalar_type((1 << self.depth) - 1))
        for level in range(self.depth):
            right = here & passed[place[:, level, :1 << level]]
            turned = np.bitwise_or.reduce(right, axis=1)
            ends = 2 * ends + np.unpackbits(turned.view(np.uint8), axis=1)
            here = np.stack([here ^ right, right], axis=2).reshape(len(place), -1, passed.shape[1])
        return ends


def softmax_np(m: np.ndarray) -> np.ndarray:
    z = np.exp(m - m.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


# Stopping ------------------------------------------------------------------------------

def kappa_score(label: np.ndarray, probability: np.ndarray) -> float | None:
    """Unweighted Cohen's kappa of the most probable class, the lowest on ties."""
    k = probability.shape[1]
    confusion = np.bincount(label * k + probability.argmax(axis=1), minlength=k * k).reshape(k, k)
    return kappa_from_confusion(confusion)


def mean_log_loss(label: np.ndarray, probability: np.ndarray) -> float | None:
    """Mean of ``-ln(max(p_true, 1e-15))``."""
    if not len(label):
        return None
    return float(-np.log(np.maximum(probability[np.arange(len(label)), label], EPS_PROB)).mean())


@dataclass(frozen=True)
class StopMetric:
    """What early stopping watches on the validation rows: ``score(label, probability)`` and its direction."""

    name: str
    score: Callable[[np.ndarray, np.ndarray], float | None]
    higher_is_better: bool


KAPPA = StopMetric("kappa", kappa_score, True)
LOG_LOSS = StopMetric("logloss", mean_log_loss, False)


class EarlyStopping:
    """Keeps the earliest round with the best validation score; stops after ``patience`` rounds without a gain."""

    def __init__(self, patience: int, max_rounds: int):
        self.patience = patience
        self.max_rounds = max_rounds
        self.best_score = -math.inf
        self.best_round = -1
        self.last_round = -1

    def update(self, rnd: int, score: float | None) -> bool:
        """Records a round's score; returns whether training should go on."""
        value = -math.inf if score is None else score
        if value > self.best_score:
            self.best_score, self.best_round = value, rnd
        self.last_round = rnd
        return rnd - self.best_round < self.patience and rnd + 1 < self.max_rounds


# Growing trees ------------------------------------------------------------------------

def _shrunk(g: np.ndarray, l1: float) -> np.ndarray:
    return np.sign(g) * np.maximum(np.abs(g) - l1, 0.0) if l1 else g


def _columns(settings: BoostingSettings, n_features: int, rnd: int, level: int) -> np.ndarray:
    """The features a level may split on: the same for every fit of one learner in the same round."""
    if settings.colsample >= 1:
        return np.arange(n_features)
    draw = np.random.default_rng([settings.seed, rnd, level if settings.colsample_per_level else 0])
    return np.sort(draw.choice(n_features, max(1, round(settings.colsample * n_features)), replace=False))


def _sums(cell: np.ndarray, weights: list[np.ndarray | None], shape: tuple[int, int]) -> np.ndarray:
    """Each weight (None: one a row) summed by cell, rows in their order."""
    return np.stack([np.bincount(cell, weight, shape[0] * shape[1]) for weight in weights]).reshape(-1, *shape)


def _gains(sums: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    """The gain of a split after each bin (last axis), from sums of rows, gradients and Hessians; -inf where a side is too small."""
    sums, classes = sums.cumsum(axis=-1), len(sums) // 2
    counts = sums[0]
    gain, hessian = np.zeros(counts.shape), np.zeros(counts.shape)
    worth = lambda a, b: _shrunk(a, settings.l1) ** 2 / (b + settings.l2)
    for k in range(classes):
        sg, sh = sums[1 + k], sums[1 + classes + k]
        tg, th = sg[..., -1:], sh[..., -1:]
        gain += worth(sg, sh) + worth(tg - sg, th - sh) - worth(tg, th)
        hessian += sh
    all_counts, all_hessian = counts[..., -1:], hessian[..., -1:]
    allowed = ((counts >= settings.min_child_rows) & (all_counts - counts >= settings.min_child_rows)
               & (hessian >= settings.min_child_hessian) & (all_hessian - hessian >= settings.min_child_hessian))
    return np.where(allowed, gain, -np.inf)


def grow_tree(bins: np.ndarray, g: np.ndarray, h: np.ndarray, settings: BoostingSettings, rnd: int) -> tuple[Tree, np.ndarray]:
    """One tree on gradients and Hessians (rows x classes); also returns the leaf each row ends in.

    A split sends bins above its threshold to the right. A node is split where
    the summed gain over the classes is largest, if both sides keep the least
    number of rows and Hessian. When the leaves would exceed their limit, the
    splits with the largest gains are made.

    Of two sibling nodes only the smaller is summed; the other is the rest of their
    parent. Since that rounds differently, the features whose gain comes within
    ``ROUNDING`` of a node's best are summed again from its rows, and these sums decide.
    """
    n, n_features = bins.shape
    n_bins, classes = int(bins.max(initial=0)) + 1, g.shape[1]
    node = np.zeros(n, dtype=np.int64)
    every = [None, *g.T.copy(), *h.T.copy()]
    of_rows = lambda rows: [None if weight is None else weight[rows] for weight in every]
    open_nodes, leaves, tree = [0], 1, Tree()
    above, place_above, slot_above = None, {}, None
    for level in range(settings.max_depth):
        columns = _columns(settings, n_features, rnd, level)
        slot_of = np.full(1 << level, -1)
        slot_of[open_nodes] = np.arange(len(open_nodes))
        slot = slot_of[node]
        rows = np.flatnonzero(slot >= 0)
        rows = rows[np.argsort(slot[rows].astype(np.int16), kind="stable")]
        sizes = np.bincount(slot[rows], minlength=len(open_nodes))
        ends = sizes.cumsum()
        shape = (len(open_nodes), n_bins)
        sums = np.empty((len(every), len(open_nodes), len(columns), n_bins))
        if level:
            small = np.arange(0, len(open_nodes), 2) + (sizes[1::2] < sizes[::2])
            parents = slot_above[np.array(open_nodes[::2]) // 2]
            few = np.concatenate([rows[ends[s] - sizes[s]:ends[s]] for s in small])
            few_start, few_weights = np.repeat(np.arange(len(small)) * n_bins, sizes[small]), of_rows(few)
        start, weights = slot[rows] * n_bins, None
        # One feature at a time: its sums and row weights stay in the processor's cache.
        for i, column in enumerate(columns):
            if column in place_above:
                part = _sums(few_start + bins[:, column][few], few_weights, (len(small), n_bins))
                sums[:, small, i] = part
                sums[:, small ^ 1, i] = above[:, parents, place_above[column]] - part
            else:
                weights = weights or of_rows(rows)
                sums[:, :, i] = _sums(start + bins[:, column][rows], weights, shape)
        above, place_above, slot_above = sums, {column: i for i, column in enumerate(columns)}, slot_of

        near = _gains(sums, settings).max(axis=2)
        top = near.max(axis=1, keepdims=True)
        slack = ROUNDING * (1 + np.abs(top))
        at, which = np.nonzero((near >= top - slack) & (top > -slack) & (top != 0))
        feature, threshold = np.full(1 << level, -1), np.zeros(1 << level, dtype=np.int64)
        gains, found = np.full(len(open_nodes), -np.inf), {}
        if len(at):
            again = np.concatenate([rows[ends[s] - sizes[s]:ends[s]] for s in at])
            cell = np.repeat(np.arange(len(at)) * n_bins, sizes[at]) + bins[again, np.repeat(columns[which], sizes[at])]
            exact = _gains(_sums(cell, of_rows(again), (len(at), n_bins)), settings)
            for s, column, b, gain in zip(at, columns[which], exact.argmax(axis=1), exact.max(axis=1)):
                if gain > gains[s]:
                    gains[s], found[s] = gain, (int(column), int(b))
        chosen = [i for i in np.argsort(-gains, kind="stable") if gains[i] > 1e-12]
        if settings.max_leaves is not None:
            chosen = chosen[:max(settings.max_leaves - leaves, 0)]
        for i in chosen:
            feature[open_nodes[i]], threshold[open_nodes[i]] = found[i]
        tree.splits.append({open_nodes[i]: found[i] for i in chosen})
        f = feature[node]
        node = 2 * node + ((f >= 0) & (bins[np.arange(n), np.maximum(f, 0)] > threshold[node]))
        leaves += len(chosen)
        open_nodes = sorted(child for i in chosen for child in (2 * open_nodes[i], 2 * open_nodes[i] + 1))
        if not open_nodes:
            node <<= settings.max_depth - level - 1
            break
    size = 1 << settings.max_depth
    totals = [(np.bincount(node, g[:, k], size), np.bincount(node, h[:, k], size)) for k in range(classes)]
    values = np.stack([-settings.learning_rate * _shrunk(a, settings.l1) / np.maximum(b + settings.l2, HESSIAN_FLOOR) for a, b in totals], axis=1)
    tree.leaves = {int(i): values[i].tolist() for i in np.unique(node)}
    return tree, node


def fit_one(spec: FitSpec, label: np.ndarray, bins: np.ndarray, fold: np.ndarray, valid: np.ndarray, n_classes: int,
            metric: StopMetric = KAPPA) -> FitResult:
    """Trains one fit: on the training rows outside its fold, stopped early by the validation rows."""
    mine = ~valid & (fold != spec.fold if spec.fold is not None else True)
    bins, label, valid = np.concatenate([bins[mine], bins[valid]]), np.concatenate([label[mine], label[valid]]), np.repeat([False, True], [mine.sum(), valid.sum()])
    train = int(mine.sum())
    bins = np.asfortranarray(bins)  # trees are grown feature by feature
    margin = np.zeros((len(label), n_classes))
    hot = np.eye(n_classes)[label[:train]]
    stop = EarlyStopping(spec.settings.patience, spec.settings.max_rounds)
    trees, history, start, rnd, going = [], [], time.time(), 0, True
    while going:
        p = softmax_np(margin[:train])
        tree, node = grow_tree(bins[:train], p - hot, np.maximum(p * (1 - p), HESSIAN_FLOOR), spec.settings, rnd)
        grown = Forest.from_trees([tree], spec.settings.max_depth, n_classes)
        margin[:train] += grown.leaf[0, node]
        margin[train:] += grown.margins(bins[train:])
        trees.append(tree)
        p = softmax_np(margin)
        parts = {"train": (label[:train], p[:train]), "valid": (label[train:], p[train:])}
        history.append({"iteration": rnd, **{f"{name}_{m.name.replace('logloss', 'loss')}": m.score(*rows) for name, rows in parts.items() for m in (KAPPA, LOG_LOSS)},
                        "elapsed_ms": int((time.time() - start) * 1000), "watched": metric.score(*parts["valid"])})
        watched = history[-1]["watched"]
        going = stop.update(rnd, watched if watched is None or metric.higher_is_better else -watched)
        rnd += 1
    best = max(stop.best_round, 0)
    return FitResult(spec, trees[:best + 1], history, best, stop.last_round)


def bounded_rows(data: DataFrame, key: str, max_rows: int) -> DataFrame:
    """The training and validation rows, or an even share of each class and split when there are more than ``max_rows``."""
    rows = data.filter(F.col("split").isin("train", "valid"))
    total = rows.count()
    if total <= max_rows:
        return rows
    place = F.pmod(F.xxhash64(F.lit("fit rows"), key), F.lit(1 << 30)) / float(1 << 30)
    share = 0.98 * max_rows / total  # a little less, since a hash meets its share only nearly
    return rows.filter(place < share)


def train_concurrently(spark: SparkSession, data: DataFrame, fits: list[FitSpec], n_features: int, n_classes: int, key: str,
                       log: Callable[[str], None] | None = None, max_rows: int = MAX_FIT_ROWS,
                       metrics: list[StopMetric] | None = None) -> list[FitResult]:
    """Trains every fit as one Spark task on the same bounded, broadcast rows.

    ``data`` has the key, ``label`` (0-based class index), ``bins`` (int array),
    ``split`` ('train', 'valid', ...) and ``fold`` (for train rows). ``metrics``
    gives the metric that stops each fit; the default is validation kappa.
    """
    rows = bounded_rows(data, key, max_rows).select(key, "label", "bins", "split", "fold").toPandas().sort_values(key)
    bins = np.stack(rows["bins"].to_numpy()).astype(np.int16) if len(rows) else np.zeros((0, n_features), np.int16)
    shared = spark.sparkContext.broadcast((rows["label"].to_numpy(np.int64), bins, rows["fold"].fillna(-1).to_numpy(np.int64),
                                           (rows["split"] == "valid").to_numpy()))
    watched = metrics or [KAPPA] * len(fits)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cloudpickle.register_pickle_by_value(_metrics)
    if log:
        log(f"training {len(fits)} fits on {len(rows)} rows")

    # Tasks start in this order, so with fewer cores than fits the longest fit isn't left to the end.
    order = sorted(range(len(fits)), key=lambda i: -fits[i].settings.max_rounds * fits[i].settings.max_depth)

    def train(batches):
        for batch in batches:
            for i in (order[at] for at in batch["id"]):
                r = fit_one(fits[i], *shared.value, n_classes, watched[i])
                trees = [[[[n, *split] for n, split in level.items()] for level in t.splits] for t in r.trees]
                leaves = [[[n, v] for n, v in t.leaves.items()] for t in r.trees]
                yield pd.DataFrame({"id": [i], "fit": [json.dumps([trees, leaves, r.history, r.best_iteration, r.last_iteration])]})

    done = spark.range(0, len(fits), 1, len(fits)).mapInPandas(train, "id long, fit string").collect()
    results = []
    for row in sorted(done, key=lambda r: r["id"]):
        trees, leaves, history, best, last = json.loads(row["fit"])
        built = [Tree([{n: (f, t) for n, f, t in level} for level in splits], dict(map(tuple, values))) for splits, values in zip(trees, leaves)]
        results.append(FitResult(fits[row["id"]], built, history, best, last))
    return results


# Scoring ----------------------------------------------------------------------------

def history_frame(spark: SparkSession, results: list[FitResult]) -> DataFrame:
    rows = []
    for r in results:
        for h in r.history:
            rows.append((r.spec.learner, r.spec.fold, h["iteration"], h["train_kappa"], h["train_loss"],
                         h["valid_kappa"], h["valid_loss"], h["elapsed_ms"]))
    schema = ("learner string, fold int, iteration int, train_kappa double, train_loss double, "
              "valid_kappa double, valid_loss double, elapsed_ms bigint")
    return spark.createDataFrame(rows, schema)


def with_settings(base: BoostingSettings, **changes) -> BoostingSettings:
    return replace(base, **changes)


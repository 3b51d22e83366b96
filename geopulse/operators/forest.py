"""A compact regression forest for the many small per-key fits.

MLlib fits one model per job, so fitting a forest for each of hundreds of
countries would run hundreds of jobs one after another.  Instead each
country's rows (one per day, so a few hundred) go to one task through a
grouped pandas function, and this vectorised NumPy forest fits there.

Trees are CART regression trees on squared error, grown on bootstrap
samples.  All trees of a chunk grow together, one depth level at a time:
each feature column is sorted once per level with samples grouped by their
node, so every candidate split of every node of every tree is scored by one
set of cumulative sums.  Every leaf predicts the mean of its training
targets, so predictions always lie within the training range.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np

_TREE_CHUNK = 25


@dataclass(frozen=True)
class ForestParams:
    n_trees: int = 200
    max_depth: int | None = 4  # None: as deep as the other limits allow
    min_samples_leaf: int = 1
    min_samples_split: int = 2
    max_features: float | int | str = 1.0  # fraction, count, "all", "onethird", "sqrt" or "log2"
    bootstrap: bool = True


def key_seed(key: str, base: int = 42) -> int:
    """A seed derived from a key, stable across runs and machines."""
    return (int(hashlib.md5(str(key).encode()).hexdigest()[:8], 16) ^ base) & 0x7FFFFFFF


def _n_features(p: int, spec) -> int:
    if spec in ("all", None):
        return p
    if spec == "onethird":
        return max(1, int(np.ceil(p / 3.0)))
    if spec == "sqrt":
        return max(1, int(np.ceil(np.sqrt(p))))
    if spec == "log2":
        return max(1, int(np.log2(p)))
    if isinstance(spec, float):
        return max(1, min(p, int(np.ceil(spec * p))))
    return max(1, min(p, int(spec)))


def _grow(Xb: np.ndarray, yb: np.ndarray, params: ForestParams, rng: np.random.Generator):
    """Grow one chunk of trees on bootstrap samples ``Xb`` (T x n x p), ``yb`` (T x n).

    Nodes are numbered as they appear, level by level; the two children of a
    node stand side by side.  Returns arrays of shape (T, M): split feature (-1
    for leaves), threshold, node value, impurity decrease, left child and rows.
    """
    T, n, p = Xb.shape
    D = n if params.max_depth is None else min(params.max_depth, n)
    M = min(2 ** (min(D, 40) + 1) - 1, 2 * n - 1)
    leaf = max(1, params.min_samples_leaf)
    feature = np.full((T, M), -1, dtype=np.int64)
    threshold = np.zeros((T, M))
    value = np.zeros((T, M))
    gain = np.zeros((T, M))
    k = _n_features(p, params.max_features)
    child = np.zeros((T, M), dtype=np.int64)
    rows = np.zeros((T, M), dtype=np.int64)
    rows[:, 0] = n
    level, used = np.zeros(T, dtype=np.int64), np.ones(T, dtype=np.int64)  # where this level begins, nodes so far
    value[:, 0] = yb.mean(axis=1)
    # Samples are numbered through all trees, and so are nodes.
    yf = yb.ravel()
    yf2 = yf * yf
    first_node = (np.arange(T) * M)[:, None]
    node = np.zeros((T, n), dtype=np.int64)
    flat = (first_node + node).ravel()
    sums, counts = np.bincount(flat, weights=yf, minlength=T * M), np.bincount(flat, minlength=T * M)
    # Every column's samples in the order of their nodes and values, without
    # those at the front that ended in a leaf; ``carry`` is the sum of these.
    X = np.ascontiguousarray(Xb.transpose(2, 0, 1))
    order = np.argsort(X, axis=2, kind="stable") + (np.arange(T) * n)[:, None]
    xs = np.take(X.reshape(p, -1), order + (np.arange(p) * T * n)[:, None, None])
    carry = np.zeros((p, T))
    for depth in range(D):
        m = order.shape[2]
        width = int((used - level).max())
        # A sample's place among the nodes of this level, 0 if it ended in a leaf.
        place = np.maximum(node - level[:, None] + 1, 0).astype(np.uint8 if width < 255 else np.uint16 if width < 65_535 else np.int64).ravel()
        if depth:
            # A stable radix sort of small numbers keeps the value order inside a node.
            lin = np.argsort(np.take(place, order), axis=2, kind="stable")
            lin += (np.arange(p * T) * m).reshape(p, T, 1)
            order, xs = np.take(order, lin), np.take(xs, lin)
        cs = np.empty((p, T, m + 1))
        cs[:, :, 0] = carry
        np.take(yf, order, out=cs[:, :, 1:])
        np.cumsum(cs, axis=2, out=cs)
        seg = np.take(place, order[0])
        flag = np.ones((T, m), dtype=bool)
        flag[:, 1:] = seg[:, 1:] != seg[:, :-1]
        start = np.flatnonzero(flag)
        size = np.diff(np.append(start, T * m))
        at_level = seg.ravel()[start].astype(np.int64) - 1
        active = (at_level >= 0) & (size >= params.min_samples_split) & (size >= 2 * leaf)
        allowed = np.argsort(rng.random((T, width, p)), axis=2) < k if k < p else None
        if not active.any():
            break
        start, size, at_level = start[active], size[active], at_level[active]
        tree = start // m
        # All places where a node can be split with enough samples on both sides.
        places = size - 2 * leaf + 1
        begin = np.cumsum(places) - places
        of = np.repeat(np.arange(len(start)), places)
        nl = np.arange(len(of)) - begin[of] + leaf
        nr = size[of] - nl
        at = start[of] + nl - 1
        columns = np.arange(p)[:, None] if allowed is None else np.nonzero(allowed[tree, at_level])[1].reshape(-1, k).T
        cs_at = columns * (T * (m + 1)) + start + tree  # the sum before each node
        before = np.take(cs, cs_at)
        total = np.take(cs, cs_at + size) - before
        rises = np.zeros((p, T, m), dtype=bool)
        np.greater(xs[:, :, 1:], xs[:, :, :-1], out=rises[:, :, :-1])
        ls = np.take(cs, np.take(cs_at, of, axis=1) + nl) - np.take(before, of, axis=1)
        # A node's squared error after a split is its total sum of squares minus
        # ls^2/nl + rs^2/nr, so the best split maximises that score.
        rs = np.take(total, of, axis=1) - ls
        score = ls * ls / nl + rs * rs / nr
        in_column = columns if allowed is None else np.take(columns, of, axis=1)
        score[~np.take(rises, in_column * (T * m) + at)] = -np.inf
        row_max = score.max(axis=0)
        seg_max = np.maximum.reduceat(row_max, begin)
        first = np.minimum.reduceat(np.where(row_max == seg_max[of], np.arange(len(of)), len(of)), begin)
        number = tree * M + level[tree] + at_level
        squares = np.bincount(flat, weights=yf2, minlength=T * M)[number]
        parent_sse = squares - sums[number] ** 2 / np.maximum(counts[number], 1)
        best_sse = squares - seg_max
        split = np.isfinite(seg_max) & (best_sse < parent_sse) & (parent_sse > 0)
        if not split.any():
            break
        first, t_idx, number = first[split], tree[split], number[split]
        j_idx = score[:, first].argmax(axis=0)
        if allowed is not None:
            j_idx = columns[j_idx, np.flatnonzero(split)]
        x_at = j_idx * (T * m) + at[first]
        lo_x, hi_x = np.take(xs, x_at), np.take(xs, x_at + 1)
        thr = 0.5 * (lo_x + hi_x)
        feature.ravel()[number] = j_idx
        threshold.ravel()[number] = np.where(thr < hi_x, thr, lo_x)
        gain.ravel()[number] = parent_sse[split] - best_sse[split]
        n_splits = np.bincount(t_idx, minlength=T)
        rank = np.arange(len(t_idx)) - (np.cumsum(n_splits) - n_splits)[t_idx]
        child.ravel()[number] = left = used[t_idx] + 2 * rank
        # Samples before the first node of this level, in every tree, are needed no more.
        ended = int((seg == 0).sum(axis=1).min())
        if ended:
            carry, order, xs = cs[:, :, ended], order[:, :, ended:], xs[:, :, ended:]
        level, used = used, used + 2 * n_splits
        # Move the samples of split nodes to their children.
        f_node = np.take(feature, flat)
        moving = np.flatnonzero(f_node >= 0)
        from_node = flat[moving]
        right = np.take(X, f_node[moving] * (T * n) + moving) > np.take(threshold, from_node)
        node.ravel()[moving] = np.take(child, from_node) + right
        flat = (first_node + node).ravel()
        sums, counts = np.bincount(flat, weights=yf, minlength=T * M), np.bincount(flat, minlength=T * M)
        children = np.concatenate([t_idx * M + left, t_idx * M + left + 1])
        value.ravel()[children] = sums[children] / np.maximum(counts[children], 1)
        rows.ravel()[children] = counts[children]
    return feature, threshold, value, gain, child, rows


class Forest:
    """A fitted forest: ``predict`` averages the trees; ``importances`` sum to 1."""

    def __init__(self, chunks: list[tuple], n_features: int):
        self.chunks = chunks
        self.n_features = n_features

    def predict(self, X: np.ndarray) -> np.ndarray:
        trees = sum(len(chunk[0]) for chunk in self.chunks)
        return self.pruned_predictions(X, [trees], [None], [0])[trees, None, 0]

    def pruned_predictions(self, X: np.ndarray, n_trees: list[int], depths: list[int | None],
                           min_splits: list[int]) -> dict[tuple, np.ndarray]:
        """Predictions of all smaller forests inside this one, by ``(trees, depth, rows to split)``.

        A tree with a lower depth or more rows to split a node is this tree cut
        off earlier, and fewer trees are the first ones, so none of them has to
        be fitted by itself.
        """
        X = np.asarray(X, dtype=float)
        column = np.arange(len(X))[None, :]
        votes: dict[tuple, list] = {(d, s): [] for d in depths for s in min_splits}
        for feature, threshold, value, _, child, rows in self.chunks:
            tix = np.arange(len(feature))[:, None]
            for s in min_splits:
                node, depth = np.zeros((len(feature), len(X)), dtype=np.int64), 0
                last = max((d for d in depths if d is not None), default=0)
                while True:
                    inner = (feature[tix, node] >= 0) & (rows[tix, node] >= s)
                    if depth in depths:
                        votes[depth, s].append(value[tix, node])
                    if not inner.any() or (None not in depths and depth >= last):
                        break
                    right = X[column, np.maximum(feature[tix, node], 0)] > threshold[tix, node]
                    node = np.where(inner, child[tix, node] + right, node)
                    depth += 1
                # Whatever is deeper than the trees are ends at the leaves.
                for d in depths:
                    if d is None or d > depth:
                        votes[d, s].append(value[tix, node])
        out = {}
        for (d, s), values in votes.items():
            sums = np.cumsum(np.concatenate(values), axis=0)
            out |= {(t, d, s): sums[t - 1] / t for t in n_trees}
        return out

    def importances(self) -> np.ndarray:
        imp = np.zeros(self.n_features)
        for feature, _, _, gain, *_ in self.chunks:
            inner = feature >= 0
            np.add.at(imp, feature[inner], gain[inner])
        s = imp.sum()
        return imp / s if s > 0 else imp


def fit_forest(X: np.ndarray, y: np.ndarray, params: ForestParams, seed: int) -> Forest:
    """Fit ``params.n_trees`` trees on bootstrap samples of (X, y), in chunks of trees."""
    X = np.asarray(X, dtype=float)
    y = np.asarray(y, dtype=float)
    rng = np.random.default_rng(seed)
    n = len(y)
    chunks = []
    left = params.n_trees
    while left > 0:
        T = min(_TREE_CHUNK, left)
        boot = rng.integers(0, n, (T, n)) if params.bootstrap else np.tile(np.arange(n), (T, 1))
        chunks.append(_grow(X[boot], y[boot], params, rng))
        left -= T
    return Forest(chunks, X.shape[1])

"""Boosted trees and forests, many fits at once.

Folds, bags, feature sets and parameter draws are separate fits over the same
rows.  Rows that fall in the same bins of all columns get the same prediction from
every tree, so a fit needs only their number and the sum of their labels.  A table
of at most ``WHOLE_ROWS`` rows, or of at most ``BRANCH_ROWS`` different ones, is sent
to all tasks, and each fit is grown to its end in one of them.  On a larger table all
fits share passes over the data:

* tasks place their rows in the trees grown so far and sum the residuals by
  (tree, node, feature bin);
* one shuffle on (tree, node group) adds the sums up, and the best split of
  each node is found there;
* a node with at most ``BRANCH_ROWS`` rows sends them through the same shuffle
  instead, and one task grows the whole branch below it, with the same splits
  (the scheme of PLANET, Panda et al. 2009);
* only splits and branches reach Spark's driver, which extends the trees.

The trees of a forest do not wait for each other, so its passes follow the depth
alone.  Residuals are multiples of 2**-20, whose sums are exact in any order: the
same rows give the same trees on either way and however they are partitioned.
"""

from __future__ import annotations

import math
import pickle
import time
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import delete_folder, materialize, scratch_path

LABEL = "relevance"
PREDICTION = "prediction"
MAX_BINS = 255
WHOLE_ROWS = 2_000_000    # a table of so many rows, about 100 MB, is sent to all tasks
BRANCH_ROWS = 200_000     # so many rows of a larger table, about 10 MB, are grown to the end in one task
BLOCK_ROWS = 8192         # rows that are packed together
JOINED_BINS = 2048        # columns with so many combinations of bins are added up together
NODES_IN_GROUP = 256      # nodes whose sums one task holds at a time
PASSES_PER_SAVE = 40      # passes between two writes of the residuals
TREES_HELD = 2000         # trees of a large table that the driver holds while it measures errors
STEP = 2.0 ** -20         # residuals are multiples of this

STATE = "frame int, bins binary, counts binary, draws binary, residuals binary"
# Sums of a node group, or (node_group < 0) the rows of one small node.
SUMS = "tree int, node_group int, cells binary, counts binary, sums binary"
SPLITS = "tree int, node_group int, found binary, gains binary, levels int"
NODE = np.dtype([("column", "i2"), ("cut", "i2"), ("left", "i4"), ("value", "f8")])
SPLIT = np.dtype([("column", "i2"), ("cut", "i2"), ("gain", "f8"), ("count", "f8"),
                  ("total", "f8"), ("left_count", "f8"), ("left_total", "f8")])


@dataclass(frozen=True)
class TreeFit:
    """One fit: ``rows`` names a column saying how often a row counts (0: left out).

    A forest grows ``rounds`` trees, each on rows drawn with replacement by their ``id``.
    """
    cols: tuple[str, ...]
    rows: str
    frame: int = 0
    rounds: int = 100
    depth: int = 6
    rate: float = 0.1
    min_leaf: int = 1
    forest: bool = False
    seed: int = 42


PARAMETERS = {"n_estimators": "rounds", "max_iter": "rounds", "max_depth": "depth",
              "learning_rate": "rate", "min_samples_leaf": "min_leaf", "seed": "seed"}


def fit_parameters(params: dict) -> dict:
    """Fields of a fit from the parameter names that the tree models share."""
    unknown = sorted(set(params) - set(PARAMETERS))
    if unknown:
        raise ValueError(f"parameters that tree models do not have: {unknown}")
    return {PARAMETERS[k]: float(v) if k == "learning_rate" else int(v) for k, v in params.items()}


@dataclass
class Tree:
    """Nodes as arrays; a node's right child follows its left one, leaves have column -1."""
    nodes: np.ndarray = field(default_factory=lambda: np.array([(-1, 0, 0, 0.0)], NODE))
    levels: int = 0

    def step(self, node: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """The nodes one level below ``node``, or the same ones where they are leaves."""
        own, leaf = np.arange(len(self.nodes)), self.nodes["column"] < 0
        column = np.where(leaf, 0, self.nodes["column"]).astype(np.int64)
        cut = np.where(leaf, MAX_BINS, self.nodes["cut"]).astype(np.uint8)     # no bin is above: the rows stay
        at = column.take(node)
        at += np.arange(0, bins.size, bins.shape[1])
        child = np.where(leaf, own, self.nodes["left"]).take(node)
        child += bins.reshape(-1).take(at) > cut.take(node)
        return child

    def leaf(self, bins: np.ndarray) -> np.ndarray:
        node = np.zeros(len(bins), np.int64)
        for _ in range(self.levels):
            node = self.step(node, bins)
        return node

    def values(self, bins: np.ndarray) -> np.ndarray:
        return self.nodes["value"][self.leaf(bins)]

    def split(self, nodes: np.ndarray, found: np.ndarray, rate: float):
        """Split ``nodes`` as found; returns the children and their row counts."""
        parents, found = nodes[found["column"] >= 0], found[found["column"] >= 0]
        left = len(self.nodes) + 2 * np.arange(len(parents), dtype=np.int32)
        count = np.column_stack([found["left_count"], found["count"] - found["left_count"]])
        total = np.column_stack([found["left_total"], found["total"] - found["left_total"]])
        for name, values in (("column", found["column"]), ("cut", found["cut"]), ("left", left)):
            self.nodes[name][parents] = values
        children = np.zeros(count.size, NODE)
        children["column"] = -1
        children["value"] = (rate * total / count).ravel()
        self.nodes = np.concatenate([self.nodes, children])
        return np.column_stack([left, left + 1]).ravel(), count.ravel()

    def graft(self, node: int, branch: np.ndarray) -> None:
        """Put the nodes of a finished branch in the place of ``node``."""
        branch = branch.copy()
        branch["left"] += len(self.nodes) - 1
        self.nodes[node] = branch[0]
        self.nodes = np.concatenate([self.nodes, branch[1:]])


@dataclass
class TreeModel:
    cols: tuple[str, ...]
    edges: list[np.ndarray]
    forest: bool = False
    trees: list[Tree] = field(default_factory=list)
    gains: list[np.ndarray] = field(default_factory=list)
    seconds: float = 0.0      # spent on fitting, without waiting for others

    def predict(self, values: pd.DataFrame) -> np.ndarray:
        return self.from_bins(_binned(values, self.cols, self.edges))

    def from_bins(self, bins: np.ndarray) -> np.ndarray:
        first, same = _equal_rows(bins)
        bins = bins[first]
        if not self.forest:
            return sum((t.values(bins) for t in self.trees), np.zeros(len(bins)))[same]
        single = np.array([t.values(bins) for t in self.trees])
        return np.clip(single.mean(axis=0), single.min(axis=0), single.max(axis=0))[same]

    def transform(self, df: DataFrame) -> DataFrame:
        return MeanModel([self]).transform(df)

    @property
    def importances(self) -> np.ndarray:
        """Each column's share of the gain, averaged over the trees that split."""
        shares = [g / g.sum() for g in self.gains if g.sum() > 0]
        return np.mean(shares, axis=0) if shares else np.zeros(len(self.cols))


@dataclass
class MeanModel:
    """Mean prediction of several fitted models on the same columns."""
    members: list[TreeModel]

    @property
    def seconds(self) -> float:
        return sum(m.seconds for m in self.members)

    def transform(self, df: DataFrame) -> DataFrame:
        shared = df.sparkSession.sparkContext.broadcast(self.members)
        cols = self.members[0].cols

        @F.pandas_udf("double")
        def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            for values in batches:
                yield pd.Series(np.mean([m.predict(values) for m in shared.value], axis=0))

        return df.withColumn(PREDICTION, predict(
            F.struct(*[F.col(c).cast("double").alias(c) for c in cols])))


def bootstrap_count(id_col: Column, share: float, seed: int) -> Column:
    """How often a row is drawn into a with-replacement sample: Poisson, fixed by its id."""
    uniform = F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    count = F.lit(0)
    for below in _poisson(share):
        count = count + (uniform >= float(below)).cast("int")
    return count


def _poisson(mean: float) -> np.ndarray:
    """Chances of drawing at most 0, 1, 2 ... times."""
    return np.cumsum([math.exp(-mean) * mean ** k / math.factorial(k) for k in range(12)])


def tree_counts(draws: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """How often each row is drawn for a tree of a forest."""
    mixed = draws ^ np.uint64((seed * 1_000_003 + tree) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for _ in range(2):
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return np.searchsorted(_poisson(1.0), (mixed >> np.uint64(11)) / 2.0 ** 53, "right").astype(np.uint8)


def _binned(values: pd.DataFrame, cols, edges) -> np.ndarray:
    """Bin numbers, one column each; null and NaN fall in the last bin."""
    out = np.empty((len(values), len(cols)), np.uint8)
    for j, (col, cuts) in enumerate(zip(cols, edges)):
        out[:, j] = np.searchsorted(cuts, values[col].to_numpy(dtype=float), side="left")
    return out


def _edges(frame: DataFrame, cols: list[str]) -> dict[str, np.ndarray]:
    """Upper bounds of each column's bins, at its quantiles."""
    shares = [i / MAX_BINS for i in range(MAX_BINS + 1)]
    found = frame.select(*[F.col(c).cast("double") for c in cols]) \
        .approxQuantile(cols, shares, 0.1 / MAX_BINS)
    return {c: np.unique(q)[:-1] for c, q in zip(cols, found)}


def _rounded(residual: np.ndarray) -> np.ndarray:
    return np.rint(residual / STEP) * STEP


# --- splits and whole fits ------------------------------------------------------

def _equal_rows(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row number of each different row of ``bins``, and for every row which of those it equals."""
    same = np.zeros(len(bins), np.int64)
    for column in bins.T:
        same = pd.factorize(same << 8 | column)[0]
    return np.unique(same, return_index=True)[1], same


class _Columns:
    """The bins of a fit's rows, also with columns of few bins joined to one, to be added up in fewer passes."""

    def __init__(self, bins: np.ndarray, offsets: np.ndarray):
        self.bins, self.offsets = np.ascontiguousarray(bins), offsets
        self.widths = np.diff(offsets)
        self.single = [([j], column) for j, column in enumerate(np.ascontiguousarray(bins.T))]
        self.joined = self._join() if len(bins) >= JOINED_BINS else self.single

    def _join(self) -> list[tuple[list[int], np.ndarray]]:
        groups: list[list[int]] = []
        for j in np.argsort(-self.widths, kind="stable"):
            room = [g for g in groups if self.widths[g].prod() * self.widths[j] <= JOINED_BINS]
            room[0].append(j) if room else groups.append([j])
        columns = [column for _, column in self.single]
        return [(g, np.ravel_multi_index([columns[j] for j in g], self.widths[g]).astype(np.uint16)) for g in groups]

    def histogram(self, slot, at, weight, total, nodes: int) -> np.ndarray:
        """Row counts and sums of each cell, a cell being a bin of a column of a node.

        Row ``at[i]`` belongs to node ``slot[i]`` and stands for ``weight`` rows whose
        residuals add up to ``total``.  All sums are exact, joined or not.
        """
        slot, weight, total = slot.astype(np.int64), weight.take(at), total.take(at)
        both = np.empty((2, nodes, self.offsets[-1]))
        for group, bins in self.joined if nodes * JOINED_BINS <= len(at) else self.single:
            widths = self.widths[group]
            cell = slot * widths.prod()
            cell += bins.take(at)
            for out, values in zip(both, (weight, total)):
                cells = np.bincount(cell, values, nodes * widths.prod()).reshape(nodes, *widths)
                for axis, j in enumerate(group, 1):
                    others = tuple(a for a in range(1, cells.ndim) if a != axis)
                    out[:, self.offsets[j]:self.offsets[j + 1]] = cells.sum(axis=others) if others else cells
        return both


def _filled(histogram: np.ndarray):
    """(cells, counts, sums) of the cells that hold rows, in ascending order."""
    counts, sums = histogram.reshape(2, -1)
    cells = np.flatnonzero(counts)
    return cells, counts[cells], sums[cells]


def _of_children(known, found, children, count, node, columns: _Columns, weight, total) -> np.ndarray:
    """Histogram of ``children`` from their parents': only the rows of the smaller of two are added up."""
    pairs = np.arange(len(children) // 2)
    light = 2 * pairs + (count[1::2] < count[::2])
    slots = np.full(children[-1] + 1, -1)
    slots[children[light]] = pairs
    slot = slots.take(node)
    at = np.flatnonzero(slot >= 0)
    out = np.empty((2, len(children), columns.offsets[-1]))
    out[:, light] = columns.histogram(slot.take(at), at, weight, total, len(pairs))
    out[:, light ^ 1] = known[:, found["column"] >= 0] - out[:, light]
    return out


def best_splits(cells: np.ndarray, counts: np.ndarray, sums: np.ndarray, offsets: np.ndarray,
                min_leaf: int, nodes: int) -> np.ndarray:
    """The split of each node that lowers the squared error most, from its non-empty cells.

    Every node has rows.  Ties go to the first column, then the lowest cut; column -1: no split.
    """
    node, place = np.divmod(cells, offsets[-1])
    column = np.searchsorted(offsets, place, "right") - 1
    first = column == 0
    n = np.bincount(node[first], counts[first], nodes)
    total = np.bincount(node[first], sums[first], nodes)
    # Every column's bins add up to the node's totals, so one running sum serves all.
    width = len(offsets) - 1
    left_n = np.cumsum(counts) - (width * (np.cumsum(n) - n))[node] - column * n[node]
    left = np.cumsum(sums) - (width * (np.cumsum(total) - total))[node] - column * total[node]
    right_n, right = n[node] - left_n, total[node] - left
    least = max(min_leaf, 1)
    gain = np.where((left_n >= least) & (right_n >= least),
                    left ** 2 / np.maximum(left_n, 1) + right ** 2 / np.maximum(right_n, 1)
                    - (total ** 2 / np.maximum(n, 1))[node], 0.0)
    starts = np.searchsorted(node, np.arange(nodes))
    top = np.flatnonzero(gain == np.maximum.reduceat(gain, starts)[node])
    best = top[np.unique(node[top], return_index=True)[1]]
    out = np.empty(nodes, SPLIT)
    out["gain"] = gain[best]
    out["column"] = np.where(out["gain"] > 1e-9, column[best], -1)
    out["cut"] = place[best] - offsets[column[best]]
    out["count"], out["total"] = n, total
    out["left_count"], out["left_total"] = left_n[best], left[best]
    return out


def grow_branch(bins, weight, total, offsets, levels: int, fit: TreeFit):
    """``grow_tree`` for rows that serve one tree only."""
    return grow_tree(_Columns(bins, offsets), weight, total, levels, fit)


def grow_tree(columns: _Columns, weight, total, levels: int, fit: TreeFit):
    """Grow the tree of these rows to its end; returns it, its gain by column, and each row's leaf.

    A row stands for ``weight`` rows whose residuals add up to ``total``.
    """
    tree, gains = Tree(), np.zeros(len(columns.widths))
    tree.nodes["value"][0] = fit.rate * total.sum() / weight.sum()
    nodes, node = np.zeros(1, np.int32), np.zeros(len(weight), np.int64)
    known = columns.histogram(node, np.arange(len(node)), weight, total, 1)
    while len(nodes) and tree.levels < levels:
        if known is not None:
            found = best_splits(*_filled(known), columns.offsets, fit.min_leaf, len(nodes))
        else:
            slots = np.full(len(tree.nodes), len(nodes))
            slots[nodes] = np.arange(len(nodes))
            slot = slots.take(node)
            found = []
            for start in range(0, len(nodes), NODES_IN_GROUP):
                size = min(NODES_IN_GROUP, len(nodes) - start)
                at = np.flatnonzero((slot >= start) & (slot < start + size))
                found.append(best_splits(*_filled(columns.histogram(slot.take(at) - start, at, weight, total, size)),
                                         columns.offsets, fit.min_leaf, size))
            found = np.concatenate(found)
        used = found[found["column"] >= 0]
        np.add.at(gains, used["column"], used["gain"])
        children, count = tree.split(nodes, found, fit.rate)
        more = count >= max(2 * fit.min_leaf, 2)
        if len(children):
            tree.levels += 1
            node = tree.step(node, columns.bins)
        if known is not None and more.any() and tree.levels < levels:
            known = _of_children(known, found, children, count, node, columns, weight, total)[:, more] \
                if len(children) <= NODES_IN_GROUP else None
        nodes = children[more]
    return tree, gains, node


def boost(bins, weight, total, offsets, fit: TreeFit) -> tuple[list[Tree], list[np.ndarray]]:
    """All trees of a boosted fit; a row stands for ``weight`` rows whose labels add up to ``total``."""
    mean = Tree()
    mean.nodes["value"] = total.sum() / weight.sum()
    trees, gains, columns = [mean], [np.zeros(bins.shape[1])], _Columns(bins, offsets)
    total = total - weight * _rounded(mean.nodes["value"][0])
    for _ in range(fit.rounds):
        tree, gain, node = grow_tree(columns, weight, total, fit.depth, fit)
        trees.append(tree)
        gains.append(gain)
        if not tree.levels:
            break                 # the residuals stay as they are: so would all later trees
        total = total - weight * _rounded(tree.nodes["value"][node])
    return trees, gains


def grow_fit(bins, weight, label, draws, offsets, fit: TreeFit) -> tuple[list[Tree], list[np.ndarray]]:
    """All trees of a fit from its rows."""
    label = _rounded(label)
    first, same = _equal_rows(bins)
    bins = bins[first]

    def summed(counts):
        return np.bincount(same, counts, len(first)), np.bincount(same, counts * label, len(first))

    if not fit.forest:
        return boost(bins, *summed(weight), offsets, fit)
    trees, gains, columns = [], [], _Columns(bins, offsets)
    for number in range(fit.rounds):
        count, total = summed(weight * tree_counts(draws, fit.seed, number))
        if not count.any():
            count, total = summed(weight)
        tree, gain, _ = grow_tree(columns, count, total, fit.depth, fit)
        trees.append(tree)
        gains.append(gain)
    return trees, gains


def _offsets(edges: list[np.ndarray]) -> np.ndarray:
    """First cell of each column; the last entry is the number of cells of a node."""
    return np.concatenate([[0], np.cumsum([len(e) + 1 for e in edges])]).astype(np.int64)


@dataclass
class _Shape:
    """Where the packed rows of a frame hold what its fits need."""
    cols: list[str]
    counts: list[str]
    edges: dict[str, np.ndarray]
    boosted: list[int]            # the fits whose residuals are kept, in order

    @classmethod
    def of(cls, frame: DataFrame, fits: dict[int, TreeFit]) -> "_Shape":
        cols = sorted({c for f in fits.values() for c in f.cols})
        return cls(cols, sorted({f.rows for f in fits.values()}), _edges(frame, cols),
                   [i for i, f in fits.items() if not f.forest])

    def rows(self, frame: DataFrame) -> DataFrame:
        """The labelled rows, reduced to what the fits read."""
        draw = F.xxhash64("id") if "id" in frame.columns else F.lit(0).cast("bigint")
        return (frame.where(F.col(LABEL).isNotNull())
                .select(*[F.col(c).cast("double") for c in self.cols], F.col(LABEL).cast("double"),
                        *[F.col(c).cast("int") for c in self.counts], draw.alias("_draw")))

    def packed(self, pdf: pd.DataFrame) -> tuple[np.ndarray, ...]:
        return (_binned(pdf, self.cols, [self.edges[c] for c in self.cols]),
                pdf[self.counts].to_numpy().astype(np.uint8), pdf["_draw"].to_numpy().astype(np.int64).view(np.uint64),
                pdf[LABEL].to_numpy(dtype=float))

    def of_fit(self, fit: TreeFit, bins: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return bins[:, [self.cols.index(c) for c in fit.cols]], counts[:, self.counts.index(fit.rows)]


@dataclass
class _Rows:
    """The rows of a table, packed for the tasks that fit on them."""
    bins: np.ndarray
    counts: np.ndarray
    draws: np.ndarray
    label: np.ndarray

    @classmethod
    def of(cls, frame: DataFrame, shape: _Shape) -> "_Rows":
        def pack(batches):
            for pdf in batches:
                yield pd.DataFrame([[part.tobytes() for part in shape.packed(pdf)]], columns=["b", "c", "d", "l"])

        blocks = shape.rows(frame).mapInPandas(pack, "b binary, c binary, d binary, l binary").toPandas()
        bins, counts, draws, label = (np.frombuffer(b"".join(blocks[name]), kind) for name, kind in
                                      (("b", np.uint8), ("c", np.uint8), ("d", np.uint64), ("l", float)))
        return cls(bins.reshape(len(label), -1), counts.reshape(len(label), -1), draws, label)

    def fit(self, fit: TreeFit, shape: _Shape, model: TreeModel) -> bool:
        """Grow the trees of ``model``; False without rows."""
        bins, weight = shape.of_fit(fit, self.bins, self.counts)
        used = weight > 0
        if used.any():
            model.trees, model.gains = grow_fit(bins[used], weight[used], self.label[used], self.draws[used],
                                                _offsets(model.edges), fit)
        return bool(used.any())

    def error(self, fit: TreeFit, shape: _Shape, model: TreeModel) -> tuple[int, float]:
        """Number of rows left out and their squared error."""
        bins, weight = shape.of_fit(fit, self.bins, self.counts)
        error = self.label[weight == 0] - model.from_bins(bins[weight == 0])
        return len(error), float(error @ error)


@dataclass
class _Sums:
    """The different rows of a table: for each count column, what boosted fits and their errors need."""
    bins: np.ndarray
    sums: np.ndarray      # by row, count column and part

    #: Rows drawn and their labels' sum; rows left out and the sums of their labels and squared labels.
    PARTS = 5

    @classmethod
    def table(cls, frame: DataFrame, shape: _Shape) -> DataFrame:
        names = [f"sum_{i}" for i in range(cls.PARTS * len(shape.counts))]

        def add_up(batches):
            for pdf in batches:
                bins, counts, _, label = shape.packed(pdf)
                first, same = _equal_rows(bins)
                parts = []
                for count in counts.T:
                    out = count == 0
                    parts += [count, count * _rounded(label), out, out * label, out * label ** 2]
                yield pd.DataFrame({"bins": [row.tobytes() for row in bins[first]], **{
                    name: np.bincount(same, part, len(first)) for name, part in zip(names, parts)}})

        return (shape.rows(frame).mapInPandas(add_up, ", ".join(["bins binary", *[f"{n} double" for n in names]]))
                .groupBy("bins").agg(*[F.sum(n).alias(n) for n in names]))

    @classmethod
    def of(cls, table: DataFrame) -> "_Sums":
        pdf = table.toPandas()
        return cls(np.frombuffer(b"".join(pdf.pop("bins")), np.uint8).reshape(len(pdf), -1),
                   pdf.to_numpy().reshape(len(pdf), -1, cls.PARTS))

    def fit(self, fit: TreeFit, shape: _Shape, model: TreeModel) -> bool:
        """Grow the trees of ``model``; False without rows."""
        bins, sums = shape.of_fit(fit, self.bins, self.sums)
        used = sums[:, 0] > 0
        if used.any():
            first, same = _equal_rows(bins[used])
            weight, total = (np.bincount(same, sums[used, part], len(first)) for part in (0, 1))
            model.trees, model.gains = boost(bins[used][first], weight, total, _offsets(model.edges), fit)
        return bool(used.any())

    def error(self, fit: TreeFit, shape: _Shape, model: TreeModel) -> tuple[int, float]:
        """Number of rows left out and their squared error."""
        bins, sums = shape.of_fit(fit, self.bins, self.sums)
        n, total, squares = sums[:, 2:].T
        found = model.from_bins(bins)
        return int(n.sum()), max(float(squares.sum() - 2 * found @ total + found ** 2 @ n), 0.0)


def _fit_small(packed: dict[int, _Rows | _Sums], spark: SparkSession, fits: dict[int, TreeFit],
               shapes: dict[int, _Shape], with_trees: bool) -> dict[int, tuple]:
    """Fit each of ``fits`` in one task: (rows left out, their squared error, seconds, trees, gains)."""
    shared = spark.sparkContext.broadcast((packed, shapes, fits))
    keys = list(fits)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packed, shapes, fits = shared.value
        for i in (keys[place] for pdf in batches for place in pdf["id"]):
            started, fit = time.perf_counter(), fits[i]
            rows, shape = packed[fit.frame], shapes[fit.frame]
            model = TreeModel(fit.cols, [shape.edges[c] for c in fit.cols], fit.forest)
            fitted = rows.fit(fit, shape, model)
            seconds = time.perf_counter() - started
            n, error = rows.error(fit, shape, model) if fitted and not with_trees else (0, 0.0)
            found = pickle.dumps((model.trees, model.gains) if with_trees else None)
            yield pd.DataFrame([(i, n, error, seconds, fitted, found)],
                               columns=["fit", "n", "error", "seconds", "fitted", "trees"])

    out = {}
    tasks = spark.range(0, len(keys), 1, len(keys))
    for row in tasks.mapInPandas(run, "fit int, n long, error double, seconds double, fitted boolean, "
                                      "trees binary").collect():
        if not row.fitted:
            raise ValueError(f"no rows to fit in column {fits[row.fit].rows!r}")
        out[row.fit] = row.n, row.error, row.seconds, *(pickle.loads(row.trees) or (None, None))
    shared.destroy()
    return out


# --- tables that are too large for one task ---------------------------------------

def _first_state(k: int, frame: DataFrame, shape: _Shape) -> DataFrame:
    """Rows packed in blocks: bins and counts once, and residuals for each boosted fit after the labels."""
    def pack(batches):
        for whole in batches:
            for start in range(0, len(whole), BLOCK_ROWS):
                bins, counts, draws, label = shape.packed(whole.iloc[start:start + BLOCK_ROWS])
                residuals = np.tile(_rounded(label), (1 + len(shape.boosted), 1))
                yield pd.DataFrame([(k, bins.tobytes(), counts.tobytes(), draws.tobytes(), residuals.tobytes())],
                                   columns=["frame", "bins", "counts", "draws", "residuals"])

    return shape.rows(frame).mapInPandas(pack, STATE)


def _unpacked(row: dict, shape: _Shape) -> tuple[np.ndarray, ...]:
    draws = np.frombuffer(row["draws"], np.uint64)
    return (np.frombuffer(row["bins"], np.uint8).reshape(len(draws), -1),
            np.frombuffer(row["counts"], np.uint8).reshape(len(draws), -1), draws,
            np.frombuffer(row["residuals"]).reshape(1 + len(shape.boosted), -1))


def _map_rows(df: DataFrame, run, schema: str) -> DataFrame:
    """Apply ``run`` (an iterator of dicts to an iterator of tuples) in every task."""
    names = [c.split()[0] for c in schema.split(", ")]
    arrow = pa.schema([(n, pa.int32() if c.endswith("int") else pa.binary())
                       for n, c in zip(names, schema.split(", "))])

    def batches(source):
        for row in run(r for batch in source for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            yield pa.RecordBatch.from_pylist([dict(zip(names, row))], arrow)

    return df.mapInArrow(batches, schema)


def _updated(state: DataFrame, shapes: dict[int, _Shape], fits: dict[int, TreeFit],
             waiting: dict[int, list[Tree]]) -> DataFrame:
    """The state with the waiting trees taken off the residuals."""
    def run(rows):
        for row in rows:
            shape = shapes[row["frame"]]
            bins, counts, _, residuals = _unpacked(row, shape)
            residuals = residuals.copy()
            for place, i in enumerate(shape.boosted, 1):
                own = shape.of_fit(fits[i], bins, counts)[0]
                for tree in waiting.get(i, ()):
                    residuals[place] = residuals[place] - _rounded(tree.values(own))
            yield row["frame"], row["bins"], row["counts"], row["draws"], residuals.tobytes()
    return _map_rows(state, run, STATE)


@dataclass
class _Level:
    """What tasks need to know to take one tree a level further."""
    fit: TreeFit
    place: int            # of the fit's residuals; 0: the labels
    number: int           # of the tree in its forest
    waiting: list[Tree]
    tree: Tree
    large: np.ndarray     # nodes to split by sums
    small: np.ndarray     # nodes to grow to the end
    offsets: np.ndarray
    levels_left: int


def _added_up(parts):
    cells, counts, sums = (np.concatenate(p) for p in zip(*parts))
    cells, place = np.unique(cells, return_inverse=True)
    return cells, np.bincount(place, counts), np.bincount(place, sums)


def _runs(keys: np.ndarray):
    """(key, start, end) of each run of equal keys."""
    found, starts = np.unique(keys, return_index=True)
    return zip(found.tolist(), starts, [*starts[1:], len(keys)])


def _sum_cells(levels: dict[int, _Level], shapes: dict[int, _Shape]):
    """Task function: sums of large nodes, combined within the task, and rows of small ones."""
    def run(rows):
        parts = defaultdict(list)
        for row in rows:
            shape = shapes[row["frame"]]
            all_bins, all_counts, draws, residuals = _unpacked(row, shape)
            for key, level in levels.items():
                if level.fit.frame != row["frame"]:
                    continue
                bins, weight = shape.of_fit(level.fit, all_bins, all_counts)
                if level.fit.forest:
                    weight = weight * tree_counts(draws, level.fit.seed, level.number)
                used = weight > 0
                bins, weight, residual = bins[used], weight[used], residuals[level.place][used]
                for tree in level.waiting:
                    residual = residual - _rounded(tree.values(bins))
                slots = np.full(len(level.tree.nodes), len(level.large))
                slots[level.large] = np.arange(len(level.large))
                slots[level.small] = -1 - np.arange(len(level.small))
                slot = slots[level.tree.leaf(bins)]
                order = np.argsort(slot, kind="stable")
                order = order[:np.searchsorted(slot[order], 0)]
                for group, a, b in _runs(slot[order]) if len(order) else ():
                    at = order[a:b]
                    yield key, group, bins[at].tobytes(), weight[at].tobytes(), (weight[at] * residual[at]).tobytes()
                kept = (slot >= 0) & (slot < len(level.large))
                if kept.any():
                    parts[key].append(_filled(_Columns(bins, level.offsets).histogram(
                        slot[kept], np.flatnonzero(kept), weight, weight * residual, len(level.large))))
                if len(parts[key]) >= 16:
                    parts[key] = [_added_up(parts[key])]
        for key, own in parts.items():
            if own:
                cells, counts, sums = _added_up(own)
                for group, a, b in _runs(cells // (NODES_IN_GROUP * levels[key].offsets[-1])):
                    yield key, group, cells[a:b].tobytes(), counts[a:b].tobytes(), sums[a:b].tobytes()
    return run


def _find_splits(levels: dict[int, tuple[TreeFit, int, np.ndarray, int]]):
    """Task function: splits of each node group, and the branch of each small node."""
    def branch(key, rows):
        fit, _, offsets, left = levels[key[0]]
        bins = np.frombuffer(b"".join(r["cells"] for r in rows), np.uint8)
        tree, gains, _ = grow_branch(
            bins.reshape(-1, len(offsets) - 1),
            np.frombuffer(b"".join(r["counts"] for r in rows), np.uint8),
            np.frombuffer(b"".join(r["sums"] for r in rows)), offsets, left, fit)
        return *key, tree.nodes.tobytes(), gains.tobytes(), tree.levels

    def group(key, rows):
        fit, nodes, offsets, _ = levels[key[0]]
        first = key[1] * NODES_IN_GROUP
        cells, counts, sums = _added_up([[np.frombuffer(r["cells"], np.int64), np.frombuffer(r["counts"]),
                                          np.frombuffer(r["sums"])] for r in rows])
        found = best_splits(cells - first * offsets[-1], counts, sums, offsets, fit.min_leaf,
                            min(NODES_IN_GROUP, nodes - first))
        return *key, found.tobytes(), None, None

    def run(rows):
        for key, same in groupby(rows, key=lambda r: (r["tree"], r["node_group"])):
            yield branch(key, list(same)) if key[1] < 0 else group(key, same)
    return run


class _Growth:
    """The trees of a boosted fit, one after the other, or one tree of a forest.

    The first tree of a boosted fit is a single leaf, the mean label.
    """

    def __init__(self, fit: TreeFit, model: TreeModel, place: int, number: int = 0):
        self.fit, self.model, self.place, self.number = fit, model, place, number
        self.offsets = _offsets(model.edges)
        self.waiting: list[Tree] = []
        self.done = False
        self.rows = math.inf
        self._start()

    def _start(self):
        self.tree, self.level = Tree(), 0
        self.gain = np.zeros(len(self.fit.cols))
        self._next(np.zeros(1, np.int32), np.array([self.rows]))

    def _next(self, nodes, counts):
        self.large, self.small = nodes[counts > BRANCH_ROWS], nodes[counts <= BRANCH_ROWS]

    def task(self) -> _Level:
        return _Level(self.fit, self.place, self.number, self.waiting, self.tree, self.large, self.small,
                      self.offsets, self.fit.depth - self.level)

    def extend(self, found: dict) -> None:
        """Add the splits and branches found; finish the tree when no node is left."""
        tree, fit = self.tree, self.fit
        mean_only = not fit.forest and not self.model.trees
        for i, node in enumerate(self.small):
            row = found[-1 - i]
            tree.graft(node, np.frombuffer(row.found, NODE))
            tree.levels = max(tree.levels, self.level + row.levels)
            self.gain += np.frombuffer(row.gains)
        children = counts = np.zeros(0, np.int32)
        if len(self.large):
            groups = range(math.ceil(len(self.large) / NODES_IN_GROUP))
            splits = np.concatenate([np.frombuffer(found[g].found, SPLIT) for g in groups])
            if self.level == 0:
                self.rows = splits["count"][0]
                tree.nodes["value"][0] = (1.0 if mean_only else fit.rate) * splits["total"][0] / self.rows
            if not mean_only:
                used = splits[splits["column"] >= 0]
                np.add.at(self.gain, used["column"], used["gain"])
                children, counts = tree.split(self.large, splits, fit.rate)
        self.level += 1
        tree.levels = max(tree.levels, self.level if len(children) else 0)
        more = counts >= max(2 * fit.min_leaf, 2)
        if self.level < fit.depth and more.any():
            self._next(children[more], counts[more])
            return
        self.model.trees.append(tree)
        self.model.gains.append(self.gain)
        self.waiting = [*self.waiting, tree]
        # A tree without a split leaves the residuals as they are: so would all later ones.
        self.done = fit.forest or len(self.model.trees) > fit.rounds or (not mean_only and tree.levels == 0)
        self._start()


def _fit_large(frames: dict[int, DataFrame], fits: dict[int, TreeFit], shapes: dict[int, _Shape]
               ) -> dict[int, TreeModel]:
    """Fit all of ``fits`` in shared passes over their frames."""
    spark = next(iter(frames.values())).sparkSession
    models = {i: TreeModel(f.cols, [shapes[f.frame].edges[c] for c in f.cols], f.forest) for i, f in fits.items()}
    state = None
    for k, frame in frames.items():
        part = _first_state(k, frame, shapes[k])
        state = part if state is None else state.unionByName(part)
    saved = _Residuals(spark)
    saved.write(state)
    growing = [_Growth(f, models[i], 0, t) for i, f in fits.items() if f.forest for t in range(f.rounds)]
    boosted = {i: _Growth(f, models[i], 1 + shapes[f.frame].boosted.index(i)) for i, f in fits.items() if not f.forest}
    growing += boosted.values()
    passes = 0
    while growing:
        started = time.perf_counter()
        if passes and passes % PASSES_PER_SAVE == 0:
            saved.write(_updated(saved.table, shapes, fits, {i: g.waiting for i, g in boosted.items()}))
            for g in boosted.values():
                g.waiting = []
        _grow_one_level(saved.table, dict(enumerate(growing)), shapes)
        share = (time.perf_counter() - started) / len(growing)
        for g in growing:
            g.model.seconds += share
        growing = [g for g in growing if not g.done]
        passes += 1
    saved.close()
    return models


def _grow_one_level(state: DataFrame, growing: dict[int, _Growth], shapes: dict[int, _Shape]) -> None:
    levels = {i: g.task() for i, g in growing.items()}
    short = {i: (v.fit, len(v.large), v.offsets, v.levels_left) for i, v in levels.items()}
    sums = _map_rows(state, _sum_cells(levels, shapes), SUMS) \
        .repartition("tree", "node_group").sortWithinPartitions("tree", "node_group")
    found: dict[int, dict] = {i: {} for i in growing}
    for row in _map_rows(sums, _find_splits(short), SPLITS).collect():
        found[row.tree][row.node_group] = row
    for i, growth in growing.items():
        if not found[i]:
            raise ValueError(f"no rows to fit in column {growth.fit.rows!r}")
        growth.extend(found[i])


class _Residuals:
    """The packed rows of all frames, written every few passes to cut the lineage."""

    def __init__(self, spark: SparkSession):
        self.spark, self.root = spark, scratch_path(spark, "boosting")
        self.table: DataFrame | None = None
        self.path: str | None = None

    def write(self, state: DataFrame) -> None:
        path = f"{self.root}/{uuid.uuid4().hex}"
        state.write.parquet(path)
        self.close()
        self.path, self.table = path, self.spark.read.schema(STATE).parquet(path).persist()

    def close(self) -> None:
        if self.table is not None:
            self.table.unpersist()
            delete_folder(self.spark, self.path)


# --- fitting and measuring ----------------------------------------------------------

def _by_size(frames: list[DataFrame], fits: list[TreeFit]) -> Iterator[tuple]:
    """Each frame's packed rows (None: too many), fits and shape, the frames that are too large together."""
    large: dict[int, _Shape] = {}
    small: dict[int, tuple] = {}
    for k in sorted({f.frame for f in fits}):
        own = {i: f for i, f in enumerate(fits) if f.frame == k}
        shape = _Shape.of(frames[k], own)
        packed = None
        if frames[k].where(F.col(LABEL).isNotNull()).count() <= WHOLE_ROWS:
            packed = _Rows.of(frames[k], shape)
        elif not any(f.forest for f in own.values()):
            sums = materialize(_Sums.table(frames[k], shape))
            packed = _Sums.of(sums) if sums.count() <= BRANCH_ROWS else None
        if packed is None:
            large[k] = shape
        else:
            small[k] = packed, shape
    for group in (small, large):
        if group:
            shapes = {k: v[1] if group is small else v for k, v in group.items()}
            yield ({k: v[0] for k, v in small.items()} if group is small else None,
                   {i: f for i, f in enumerate(fits) if f.frame in group}, shapes)


def fit_trees(frames: list[DataFrame], fits: list[TreeFit]) -> list[TreeModel]:
    """Fit all of ``fits``, each on the rows its count column names in its frame.

    Rows without a label are left out.  A fit without rows raises ValueError.
    """
    models: dict[int, TreeModel] = {}
    for packed, own, shapes in _by_size(frames, fits):
        if packed is None:
            models |= _fit_large({k: frames[k] for k in shapes}, own, shapes)
            continue
        for i, (_, _, seconds, trees, gains) in _fit_small(packed, frames[0].sparkSession, own, shapes, True).items():
            edges = [shapes[own[i].frame].edges[c] for c in own[i].cols]
            models[i] = TreeModel(own[i].cols, edges, own[i].forest, trees, gains, seconds)
    return [models[i] for i in range(len(fits))]


def fit_errors(frames: list[DataFrame], fits: list[TreeFit]) -> list[tuple[int, float | None, float]]:
    """(rows, RMSE, fit seconds) of each fit on the rows it leaves out.

    The trees are dropped once they are measured, so many fits need little memory.
    """
    out: dict[int, tuple[int, float | None, float]] = {}
    for packed, own, shapes in _by_size(frames, fits):
        if packed is not None:
            for i, (n, error, seconds, *_) in _fit_small(packed, frames[0].sparkSession, own, shapes, False).items():
                out[i] = n, math.sqrt(error / n) if n else None, seconds
            continue
        keys, held = [], 0
        for i in own:
            keys.append(i)
            held += own[i].rounds
            if held >= TREES_HELD or i == max(own):
                part = {j: own[j] for j in keys}
                used = {k: frames[k] for k in sorted({f.frame for f in part.values()})}
                models = _fit_large(used, part, {k: _Shape.of(frame, {j: f for j, f in part.items() if f.frame == k})
                                                 for k, frame in used.items()})
                out |= {j: (n, error, models[j].seconds) for j, (n, error)
                        in zip(keys, left_out_errors(frames, list(part.values()), list(models.values())))}
                keys, held = [], 0
    return [out[i] for i in range(len(fits))]


def left_out_errors(frames: list[DataFrame], fits: list[TreeFit],
                    models: list[TreeModel]) -> list[tuple[int, float | None]]:
    """(rows, RMSE) of each model on the rows its fit left out, one pass per frame."""
    out: dict[int, tuple[int, float | None]] = {i: (0, None) for i in range(len(fits))}
    for k, frame in enumerate(frames):
        own = {i: f for i, f in enumerate(fits) if f.frame == k}
        if not own:
            continue
        shared = frame.sparkSession.sparkContext.broadcast({i: models[i] for i in own})

        def run(batches, own=own, shared=shared):
            for pdf in batches:
                sums = []
                for i, fit in own.items():
                    rest = pdf[pdf[fit.rows] == 0]
                    error = rest[LABEL].to_numpy(dtype=float) - shared.value[i].predict(rest)
                    sums.append((i, len(rest), float(error @ error)))
                yield pd.DataFrame(sums, columns=["fit", "n", "error"])

        cols = sorted({c for f in own.values() for c in (*f.cols, f.rows)})
        spread = frame.where(F.col(LABEL).isNotNull()).select(LABEL, *cols)
        for row in spread.mapInPandas(run, "fit int, n long, error double") \
                .groupBy("fit").agg(F.sum("n").alias("n"), F.sum("error").alias("e")).collect():
            out[row.fit] = (row.n, math.sqrt(row.e / row.n) if row.n else None)
        shared.destroy()
    return [out[i] for i in range(len(fits))]


@dataclass
class Trees:
    """Boosted trees or a forest as an estimator: ``fit(df)`` uses every labelled row."""
    cols: list[str]
    params: dict = field(default_factory=dict)
    forest: bool = False

    def task(self, rows: str, frame: int = 0) -> TreeFit:
        """The fit on the rows that the column ``rows`` counts."""
        rate = {"rate": 1.0} if self.forest else {}
        return TreeFit(tuple(self.cols), rows, frame, forest=self.forest, **{**rate, **fit_parameters(self.params)})

    def fit(self, df: DataFrame) -> TreeModel:
        return fit_trees([df.withColumn("_all_rows", F.lit(1))], [self.task("_all_rows")])[0]


@dataclass
class Bagging:
    """Mean of ``n_estimators`` members, each fitted on a with-replacement sample."""
    cols: list[str]
    n_estimators: int = 45
    max_samples: float = 0.1
    seed: int = 42
    params: dict = field(default_factory=dict)

    def fit(self, df: DataFrame) -> MeanModel:
        return self.fit_each([df])[0]

    def fit_each(self, frames: list[DataFrame]) -> list[MeanModel]:
        """One bagged model per frame; all members of all of them are fitted together."""
        names = [f"_bag_{i}" for i in range(self.n_estimators)]
        drawn = [df.select("*", *[bootstrap_count(F.col("id"), self.max_samples, self.seed + i)
                                  .alias(name) for i, name in enumerate(names)]) for df in frames]
        member = Trees(self.cols, self.params)
        models = fit_trees(drawn, [member.task(name, k) for k in range(len(frames)) for name in names])
        n = self.n_estimators
        return [MeanModel(models[k * n:(k + 1) * n]) for k in range(len(frames))]

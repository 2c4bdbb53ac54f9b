"""Gradient-boosted decision trees for two classes, learned from an array or from all rows of a DataFrame."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.stage import materialize

BINS = 32
#: Slopes are summed in whole fractions of this size, so that a sum is exact and no order of rows changes a tree.
UNIT = 2.0 ** -20


def _place(x: np.ndarray, features: np.ndarray, limits: np.ndarray, depth: int) -> np.ndarray:
    """Each row's node at a depth of a tree, counted from the left."""
    values, firsts, node = x.ravel(), np.arange(len(x)) * x.shape[1], np.zeros(len(x), np.int64)
    for _ in range(depth):
        node = 2 * node + 1 + (values.take(firsts + features.take(node)) > limits.take(node))
    return node - (2 ** depth - 1)


class BoostedTrees:
    """Trees that each correct the log-odds of those before them.

    A tree has a fixed depth and lies in arrays in level order; node i's children are 2i + 1 and 2i + 2.
    """

    def __init__(self, rounds: int = 60, depth: int = 4, rate: float = 0.2, penalty: float = 1.0):
        self.rounds, self.depth, self.rate, self.penalty = rounds, depth, rate, penalty
        self.features = np.zeros((0, 2 ** depth - 1), np.int64)
        self.limits = np.zeros((0, 2 ** depth - 1))
        self.leaves = np.zeros((0, 2 ** depth))
        self.start = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Learn from rows ``x`` with labels ``y`` of 0 and 1."""
        growth = Growth(self, [np.unique(column, return_counts=True) for column in x.T], y.mean())
        cells = growth.cells(x)
        while not growth.done:
            growth.split(growth.sums(cells, y))
        return growth.finished()

    def odds(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of label 1 for each row."""
        odds = np.full(len(x), self.start)
        for features, limits, leaves in zip(self.features, self.limits, self.leaves, strict=True):
            odds += leaves[_place(x, features, limits, self.depth)]
        return odds

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        return 1 / (1 + np.exp(-self.odds(x)))


class Growth:
    """Trees while they learn, level by level, from sums over all rows.

    They see a value as the number of its bin; the bins of all features are numbered in a row. ``values`` holds each feature's
    different values in ascending order and how often each occurs, ``share`` is that of label 1.
    """

    def __init__(self, trees: BoostedTrees, values: list[tuple[np.ndarray, np.ndarray]], share: float):
        self.edges = []
        for value, count in values:
            ranks = np.floor(np.linspace(0, 1, BINS + 1)[1:-1] * (count.sum() - 1))
            self.edges.append(np.unique(value[np.searchsorted(np.cumsum(count), ranks, "right")]))
        self.firsts = np.cumsum([0, *(len(e) + 1 for e in self.edges)])
        self.trees = BoostedTrees(trees.rounds, trees.depth, trees.rate, trees.penalty)
        share = np.clip(share, 1e-3, 1 - 1e-3)
        self.trees.start = float(np.log(share / (1 - share)))
        self._plant()

    def _plant(self) -> None:
        inner = 2 ** self.trees.depth - 1
        # A node without a split sends all rows left: no bin of the first feature lies above its last one.
        self.level, self.features, self.limits = 0, np.zeros(inner, np.int64), np.full(inner, self.firsts[1] - 1, np.int64)

    @property
    def done(self) -> bool:
        return len(self.trees.leaves) == self.trees.rounds

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The bin of each value."""
        return np.stack([first + np.searchsorted(e, column, "left") for first, e, column in zip(self.firsts, self.edges, x.T, strict=False)], axis=1).astype(np.uint16)

    def sums(self, cells: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Slope and bend of the loss, summed over these rows for each node of the current level and each bin."""
        p = self.trees.score(cells)
        n, bins = 2 ** self.level, self.firsts[-1]
        place = (_place(cells, self.features, self.limits, self.level)[:, None] * bins + cells).ravel()
        return np.stack([np.bincount(place, np.repeat(np.rint(part / UNIT), cells.shape[1]), n * bins).reshape(n, bins) for part in (y - p, p * (1 - p))])

    def split(self, sums: np.ndarray) -> None:
        """Give each node of the current level its best split, and the leaves their values after the last level."""
        trees, n, first = self.trees, 2 ** self.level, 2 ** self.level - 1
        nodes, sums = np.arange(n), sums * UNIT
        whole = sums[:, :, :self.firsts[1]].sum(axis=2)
        best, left = np.full(n, 1e-9), whole.copy()
        for f, (low, high) in enumerate(pairwise(self.firsts)):
            below = sums[:, :, low:high].cumsum(axis=2)[:, :, :-1]
            (g, h), (whole_g, whole_h) = below, whole[:, :, None]
            gain = g ** 2 / (h + trees.penalty) + (whole_g - g) ** 2 / (whole_h - h + trees.penalty) - whole_g ** 2 / (whole_h + trees.penalty)
            top = gain.argmax(axis=1)
            better = np.flatnonzero(gain[nodes, top] > best)
            best[better], left[:, better] = gain[better, top[better]], below[:, better, top[better]]
            self.features[first + better], self.limits[first + better] = f, low + top[better]
        self.level += 1
        if self.level == trees.depth:
            g, h = np.stack([left, whole - left], axis=2).reshape(2, -1)
            trees.features, trees.limits = np.vstack([trees.features, self.features]), np.vstack([trees.limits, self.limits])
            trees.leaves = np.vstack([trees.leaves, trees.rate * g / (h + trees.penalty)])
            self._plant()

    def finished(self) -> BoostedTrees:
        """The trees for plain values."""
        limits = np.concatenate([[*e, np.inf] for e in self.edges])
        self.trees.limits = limits[self.trees.limits.astype(np.int64)]
        return self.trees


def _blocks(growths: dict[str, Growth]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kind, x, y in by_kind(batches):
            yield pa.RecordBatch.from_pydict({"kind": [kind], "cells": [growths[kind].cells(x).tobytes()], "labels": [y.astype(np.uint8).tobytes()]},
                                             pa.schema([("kind", pa.string()), ("cells", pa.binary()), ("labels", pa.binary())]))

    return run


def _sums(growths: dict[str, Growth]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = defaultdict(float)
        for batch in batches:
            for row in batch.to_pylist():
                growth, y = growths[row["kind"]], np.frombuffer(row["labels"], np.uint8)
                total[row["kind"]] += growth.sums(np.frombuffer(row["cells"], np.uint16).reshape(len(y), -1), y)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["kind", "sums"])

    return run


def by_kind(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Kind, features and labels of the rows of each batch, for each kind in it."""
    for batch in batches:
        kinds, y = np.array(batch.column("kind").to_pylist()), batch.column("label").to_numpy()
        x = batch.column("features").flatten().to_numpy().reshape(len(y), -1)
        for kind in np.unique(kinds):
            yield str(kind), x[kinds == kind], y[kinds == kind]


def fit_by_kind(rows: DataFrame) -> dict[str, BoostedTrees]:
    """Learn trees for each ``kind`` from all ``rows``, with ``features`` (array<double>) and ``label`` (int, 0 or 1).

    Each level of all kinds' trees takes one pass over the rows, which are stored as bins. The driver gets sums whose size
    does not depend on the number of rows, and each feature's different values: features should be counts, sizes or flags.
    """
    shares = {r.kind: r.share for r in rows.groupBy("kind").agg(F.avg("label").alias("share")).collect()}
    if not shares:
        return {}
    values = defaultdict(lambda: defaultdict(list))
    for kind, place, value, count in sorted(rows.select("kind", F.posexplode("features")).groupBy("kind", "pos", "col").count().collect()):
        values[kind][place].append((value, count))
    growths = {kind: Growth(BoostedTrees(), [tuple(np.array(own).T) for own in values[kind].values()], share) for kind, share in shares.items()}
    few = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    blocks = materialize(few.mapInArrow(_blocks(growths), "kind string, cells binary, labels binary"), "binned-rows")
    while not all(growth.done for growth in growths.values()):
        total = defaultdict(float)
        for kind, sums in blocks.mapInArrow(_sums(growths), "kind string, sums binary").collect():
            growth = growths[kind]
            total[kind] += np.frombuffer(sums).reshape(2, 2 ** growth.level, -1)
        for kind, growth in growths.items():
            growth.split(total[kind])
    return {kind: growth.finished() for kind, growth in growths.items()}

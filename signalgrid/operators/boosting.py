"""Gradient-boosted trees for many groups of rows at once, such as one model per instrument.

The trees of a round, one per group and class, grow together. While a node holds more rows than one
task should look at, each task adds up the gradients of its rows by group, class, node, feature and
bin; Spark deals these sums out by node, and the best split is picked where they meet. Smaller nodes
are handed out to the tasks with their rows, and each is grown to its leaves where it is. Only the
splits reach the driver, so its work follows the size of the models and not the number of rows.

What the trees say about a row, its margins, is written to a table every few rounds. More rounds
continue from there, so none is ever fitted twice.

Signals that all rows of a moment have alike, such as those every instrument sees, are kept once a
moment and not once a row, nor once for each of their lags: one byte a moment and signal, which
every task has. Neither data nor sums so grow with rows times features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalgrid.session import limit_batches

BINS = 32
# Rows whose values set the bounds of the bins, drawn by a hash.
BOUND_ROWS = 10_000
# Features that one task looks at together when it sets bounds.
PART = 256
# Cells of gradient sums that a task holds at once.
CELLS = 1_000_000
# Rows times features of the largest node that one task grows to its leaves.
NODE_CELLS = 30_000_000
SEED = 42
TREES = "grp int, class int, round int, node int, feature int, threshold double, rows long, g double, h double, value double"


class Settings(NamedTuple):
    """How trees grow. ``classes`` is 1 for a yes-or-no target, else the number of classes."""

    classes: int
    rate: float
    depth: int
    row_share: float = 1.0
    feature_share: float = 1.0
    penalty: float = 0.0  # added to a leaf's curvature, which shrinks its value
    min_gain: float = 0.0  # a split must raise the sum of g² / (h + penalty) by this much
    min_curvature: float = 1.0  # least sum of curvature on each side of a split


# The event model says whether a move follows; the movement model says which of three.
EVENT = Settings(classes=1, rate=0.05, depth=5, row_share=0.25, feature_share=0.25)
MOVEMENT = Settings(classes=3, rate=0.01, depth=8, row_share=0.25, feature_share=0.25)
# Rounds between two stored sets of margins.
BATCH = 10


class Shared(NamedTuple):
    """Signals that rows of the same moment have alike.

    ``table`` has at, the moment's number from 0, and features, the value of each signal; a missing
    moment has zeros. Rows have every signal as it was at each of ``lags`` before their moment, lag
    by lag. ``places`` tells where each of these stands among all features; those of the rows fill the rest.
    """

    table: DataFrame
    places: np.ndarray
    lags: Sequence[int] = (0,)


class Seen(NamedTuple):
    """The bins of shared signals by moment and signal, after as many moments of zeros as the longest lag."""

    bins: np.ndarray
    lags: np.ndarray

    def at(self, moment: np.ndarray, feature: np.ndarray) -> np.ndarray:
        """Bins of lagged signals, numbered lag by lag, at some moments."""
        width = self.bins.shape[1]
        return self.bins[moment + self.lags.max() - self.lags[feature // width], feature % width]

    def table(self, moment: np.ndarray, feature: np.ndarray) -> np.ndarray:
        """Bins of some lagged signals by moment and signal, read lag by lag to hold little else."""
        found = np.empty((len(moment), len(feature)), np.uint8)
        lag, signal = np.divmod(feature, self.bins.shape[1])
        for i in np.unique(lag):
            found[:, lag == i] = self.bins[:, signal[lag == i]][moment + self.lags.max() - self.lags[i]]
        return found


class Tree(NamedTuple):
    """One round: column, bin and value by group, class and node. Node n splits into 2n and 2n + 1.

    A leaf's column is -1. Column -2 - i is the shared feature i.
    """

    column: np.ndarray
    cut: np.ndarray
    value: np.ndarray


def _times_drawn(turn: int, share: float) -> Column:
    """How many of the rows that a stored row stands for are drawn in a round, decided by their hashes."""
    return F.size(F.filter("draws", lambda d: F.pmod(F.xxhash64(d, F.lit(turn)), F.lit(1 << 20)) < int(share * (1 << 20))))


def _leaves(tree: Tree, grp: np.ndarray, bins: np.ndarray, at: np.ndarray | None, cls: int, depth: int, seen: Seen | None = None) -> np.ndarray:
    """The node of one class's tree that each row ends in."""
    node, row = np.ones(len(grp), dtype=np.int64), np.arange(len(grp))
    for _ in range(depth):
        column, cut = tree.column[grp, cls, node], tree.cut[grp, cls, node]
        side = bins[row, np.maximum(column, 0)] > cut if bins.shape[1] else np.zeros(len(grp), bool)
        if seen is not None:
            far = np.flatnonzero(column < -1)
            side[far] = seen.at(at[far], -2 - column[far]) > cut[far]
        node = np.where(column != -1, 2 * node + side, node)
    return node


def _add_trees(margins: np.ndarray, trees: list[Tree], grp: np.ndarray, bins: np.ndarray, at: np.ndarray | None, depth: int, seen: Seen | None = None) -> Iterator[np.ndarray]:
    """The margins (row, class) after each further round."""
    for tree in trees:
        margins = margins + np.stack([tree.value[grp, k, _leaves(tree, grp, bins, at, k, depth, seen)] for k in range(margins.shape[1])], axis=1)
        yield margins


def probabilities(margins: np.ndarray) -> np.ndarray:
    """Probability of each class; a single column of margins gives that of a yes."""
    if margins.shape[1] == 1:
        return 1 / (1 + np.exp(-margins))
    power = np.exp(margins - margins.max(axis=1, keepdims=True))
    return power / power.sum(axis=1, keepdims=True)


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray]:
    """(group, bins by row and feature, moment if features are shared, margins by row and class) of a batch."""
    n, bins = batch.num_rows, batch["bins"]
    data = np.frombuffer(b"".join(bins.to_pylist()), dtype=np.uint8).reshape(n, -1)
    at = batch["at"].to_numpy() if "at" in batch.schema.names else None
    return batch["grp"].to_numpy(), data, at, batch["margins"].flatten().to_numpy().reshape(n, -1)


def _lists(x: np.ndarray) -> pa.ListArray:
    """A list for each row of a matrix."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))


def _with_trees(trees: list[Tree], depth: int, seen: Broadcast | None):
    """mapInArrow function: brings the margins of training rows up to date with further rounds."""

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                grp, bins, at, margins = _columns(batch)
                for margins in _add_trees(margins, trees, grp, bins, at, depth, seen and seen.value):
                    pass
                yield batch.set_column(batch.schema.get_field_index("margins"), "margins", _lists(margins))

    return move


def _lot(s: Settings, level: int, grp: np.ndarray, k: int, node: np.ndarray, lots: int) -> np.ndarray:
    """Numbers the nodes of a level in turn, so that they are dealt out evenly."""
    return ((grp.astype(np.int64) * s.classes + k << level) + node - (1 << level)) % lots


CELL = np.dtype([("at", np.int32), ("g", np.float64), ("h", np.float64)])


def _sum_gradients(s: Settings, growing: Tree, level: int, columns: list[np.ndarray], seen: Broadcast | None, lots: int):
    """mapInArrow function: training rows to (lot, grp, class, node, rows, sums, cells) of the nodes of one level.

    ``sums`` holds the totals of gradient and curvature, then both by feature and bin. ``columns``
    lists the rows' own features that each class may split on. If there are shared features too,
    other rows have ``cells`` instead, the gradients of a node by moment.
    """
    span = 2 << level

    def record(place: np.ndarray, k: int, rows: np.ndarray, sums: list[bytes | None], cells: list[bytes | None]) -> pa.RecordBatch:
        grp, node = np.divmod(place, span)
        whole = lambda x: pa.array(x, pa.int32())
        arrays = [whole(_lot(s, level, grp, k, node, lots)), whole(grp), whole([k] * len(place)), whole(node)]
        return pa.RecordBatch.from_arrays([*arrays, pa.array(rows, pa.int64()), pa.array(sums, pa.binary()), pa.array(cells, pa.binary())], SUMS)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 2, 1 + len(c) * BINS))) for c in columns]
        for batch in batches:
            if not batch.num_rows:
                continue
            grp, bins, at, margins = _columns(batch)
            target, times = batch["class"].to_numpy(), batch["times"].to_numpy()
            for k, p in enumerate(probabilities(margins).T):
                node = _leaves(growing, grp, bins, at, k, level, seen and seen.value)
                live = np.flatnonzero(node >> level == 1)
                if not len(live):
                    continue
                place = grp[live] * np.int64(span) + node[live]
                g = (p[live] - (target[live] == (1 if s.classes == 1 else k))) * times[live]
                h = p[live] * (1 - p[live]) * times[live]
                if at is not None:
                    moments = int(at.max()) + 1
                    pairs, pair = np.unique(place * moments + at[live], return_inverse=True)
                    cells = np.zeros(len(pairs), CELL)
                    cells["at"], cells["g"], cells["h"] = pairs % moments, np.bincount(pair, g), np.bincount(pair, h)
                    held, starts = np.unique(pairs // moments, return_index=True)
                    yield record(held, k, [0] * len(held), [None] * len(held), [x.tobytes() for x in np.split(cells, starts[1:])])
                old, counts, before = found[k]
                places = np.union1d(old, place)
                width, size = len(columns[k]), len(places)
                rows, sums = np.zeros(size, np.int64), np.zeros((size, 2, 1 + width * BINS))
                kept = np.searchsorted(places, old)
                rows[kept], sums[kept] = counts, before
                spot = np.searchsorted(places, place)
                rows += np.bincount(spot, times[live], size).astype(np.int64)
                cell = ((spot[:, None] * width + np.arange(width)) * BINS + bins[live][:, columns[k]]).ravel()
                for i, x in enumerate((g, h)):
                    sums[:, i, 0] += np.bincount(spot, x, size)
                    sums[:, i, 1:] += np.bincount(cell, np.repeat(x, width), size * width * BINS).reshape(size, -1)
                found[k] = places, rows, sums
        for k, (places, rows, sums) in enumerate(found):
            for start in range(0, len(places), 1024):
                some = slice(start, start + 1024)
                yield record(places[some], k, rows[some], [x.tobytes() for x in sums[some]], [None] * len(places[some]))

    return add_up


SUMS = ["lot", "grp", "class", "node", "rows", "sums", "cells"]
SUM_COLUMNS = "lot int, grp int, class int, node int, rows long, sums binary, cells binary"


def _best_splits(s: Settings, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(gain, feature, bin) of the best split of each node, from its sums (node, 2, feature, bin).

    Ties go to the first feature and bin; without a possible split the gain is minus infinity.
    """
    if not sums.size:
        return np.full(len(sums), -np.inf), *np.zeros((2, len(sums)), np.int64)
    left = np.cumsum(sums, axis=3)
    total = left[:, :, :1, -1:]
    left = left[..., :-1]
    right = total - left
    score = lambda x: x[:, 0] ** 2 / (x[:, 1] + s.penalty + 1e-12)
    gain = score(left) + score(right) - score(total)
    gain[(left[:, 1] < s.min_curvature) | (right[:, 1] < s.min_curvature)] = -np.inf
    gain = gain.reshape(len(sums), -1)
    most = gain.max(axis=1)
    # Splits that part the rows alike may differ in the last digits of their sums.
    best = (gain >= (most * (1 - 1e-9))[:, None]).argmax(axis=1)
    return most, best // (BINS - 1), best % (BINS - 1)


def _search(s: Settings, place: np.ndarray, size: int, g: np.ndarray, h: np.ndarray, width: int, bins: Callable[[slice], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(gain, column, bin) of the best split of each of ``size`` nodes, a few of ``width`` columns at a time.

    Every entry has its node's ``place``, a gradient and a curvature; ``bins`` gives the entries' bins in some columns.
    """
    gain, column, cut = np.full(size, -np.inf), np.zeros(size, np.int64), np.zeros(size, np.int64)
    step = max(1, CELLS // max(len(place), size * BINS, 1))
    for low in range(0, width, step):
        some = bins(slice(low, low + step))
        few = some.shape[1]
        cell = ((place[:, None] * few + np.arange(few)) * BINS + some).ravel()
        sums = np.stack([np.bincount(cell, np.repeat(x, few), size * few * BINS).reshape(size, few, BINS) for x in (g, h)], axis=1)
        most, at, bound = _best_splits(s, sums)
        better = most > gain + np.abs(np.where(np.isfinite(gain), gain, 0.0)) * 1e-9
        gain[better], column[better], cut[better] = most[better], low + at[better], bound[better]
    return gain, column, cut


def _search_shared(s: Settings, own: tuple[np.ndarray, ...], place: np.ndarray, at: np.ndarray, g: np.ndarray, h: np.ndarray, seen: Seen, chosen: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """(gain, column, bin) of the best split of each node by any feature; ``own`` has those by the rows' own features.

    Every entry has its node's ``place``, its moment, a gradient and a curvature. Columns count first the
    own features, then those ``chosen`` of the shared; ``places`` tells where they stand among all
    features, which decides between equal splits.
    """
    gain, column, cut = own
    width = len(places) - len(chosen)
    most, feature, bound = _search(s, place, len(gain), g, h, len(chosen), lambda some: seen.table(at, chosen[some]))
    near = np.abs(np.where(np.isfinite(most), most, 0.0)) * 1e-9
    first = places[width + feature] < places[column]
    better = np.where(first, most >= gain - near, most > gain + near)
    return np.where(better, most, gain), np.where(better, width + feature, column), np.where(better, bound, cut)


def _named(columns: np.ndarray, chosen: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Columns as trees name them, from their numbers among own and shared features; -1 stays."""
    return np.concatenate([columns, -2 - chosen, [-1]])[column]


def _pick_splits(s: Settings, columns: list[np.ndarray], chosen: list[np.ndarray], places: list[np.ndarray], seen: Broadcast | None):
    """mapInArrow function: all tasks' sums of some nodes to the nodes with their best splits."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        names = np.stack([table[c].to_numpy() for c in ("grp", "class", "node")], axis=1)
        sums, cells, counts = table["sums"].to_pylist(), table["cells"].to_pylist(), table["rows"].to_numpy()
        # Parts are added in one order, whatever order they arrived in.
        order = np.array(sorted(range(len(names)), key=lambda i: sums[i] or cells[i]))
        for k in np.unique(names[:, 1]):
            mine = order[names[order, 1] == k]
            nodes, place = np.unique(names[mine], axis=0, return_inverse=True)
            place, size = place.ravel(), len(nodes)
            total = np.zeros((size, 2, 1 + len(columns[k]) * BINS))
            for i, at in zip(mine, place):
                if sums[i]:
                    total[at] += np.frombuffer(sums[i]).reshape(2, -1)
            g, h = total[:, :, 0].T
            gain, column, cut = _best_splits(s, total[:, :, 1:].reshape(size, 2, -1, BINS))
            # A node that cannot leave enough curvature on both sides stays whole.
            able = np.flatnonzero(h >= 2 * s.min_curvature)
            if seen and len(chosen[k]) and len(able):
                there = np.full(size, -1)
                there[able] = np.arange(len(able))
                held = [(there[at], np.frombuffer(cells[i], CELL)) for i, at in zip(mine, place) if cells[i] and there[at] >= 0]
                spot, cell = np.repeat([at for at, _ in held], [len(x) for _, x in held]), np.concatenate([x for _, x in held])
                own = gain[able], column[able], cut[able]
                gain[able], column[able], cut[able] = _search_shared(s, own, spot, cell["at"], cell["g"], cell["h"], seen.value, chosen[k], places[k])
            column[~((gain > 1e-9) & (gain >= s.min_gain))] = -1
            rows = np.bincount(place, counts[mine], size).astype(np.int64)
            yield _grown(*nodes.T, rows, g, h, _named(columns[k], chosen[k], column), cut)

    return pick


GROWN = "grp int, class int, node int, rows long, g double, h double, column int, cut int"


def _grown(grp: np.ndarray, k: np.ndarray, node: np.ndarray, rows: np.ndarray, g: np.ndarray, h: np.ndarray, column: np.ndarray, cut: np.ndarray) -> pa.RecordBatch:
    """Nodes with their splits, as GROWN names them."""
    whole = lambda x: pa.array(x, pa.int32())
    arrays = [whole(grp), whole(k), whole(node), pa.array(rows), pa.array(g), pa.array(h), whole(column), whole(cut)]
    return pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in GROWN.split(", ")])


def _node_rows(s: Settings, growing: Tree, level: int, columns: list[np.ndarray], seen: Broadcast | None, lots: int):
    """mapInArrow function: training rows to one row for each class, with its node, gradients and the bins it may split on.
    """

    def to_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            grp, bins, at, margins = _columns(batch)
            target, times, draw = (batch[c].to_numpy() for c in ("class", "times", "draw"))
            for k, p in enumerate(probabilities(margins).T):
                node = _leaves(growing, grp, bins, at, k, level, seen and seen.value)
                live = np.flatnonzero(node >> level == 1)
                g = (p - (target == (1 if s.classes == 1 else k))) * times
                own, width = np.ascontiguousarray(bins[live][:, columns[k]]), len(columns[k])
                ends = pa.py_buffer(np.arange(len(live) + 1, dtype=np.int32) * np.int32(width))
                lot = _lot(s, level, grp, k, node, lots)
                whole = lambda x: pa.array(x[live], pa.int32())
                moment = whole(np.zeros(len(grp), np.int32) if at is None else at)
                arrays = [whole(lot), whole(grp), whole(np.full(len(grp), k)), whole(node), pa.array(draw[live]), whole(times), moment]
                arrays += [pa.array(g[live]), pa.array((p * (1 - p) * times)[live]), pa.Array.from_buffers(pa.binary(), len(live), [None, ends, pa.py_buffer(own)])]
                yield pa.RecordBatch.from_arrays(arrays, NODE_ROWS)

    return to_nodes


NODE_ROWS = ["lot", "grp", "class", "node", "draw", "times", "at", "g", "h", "bins"]
NODE_ROW_COLUMNS = "lot int, grp int, class int, node int, draw long, times int, at int, g double, h double, bins binary"


def _grow_node(s: Settings, top: int, level: int, rows: tuple[np.ndarray, ...], own: np.ndarray, at: np.ndarray, seen: Seen | None, chosen: np.ndarray, places: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(node, rows, g, h, column, cut) of each level below node ``top`` and of itself.

    ``rows`` has the times, gradient and curvature of each row, ``own`` its bins and ``at`` its moment.
    Columns are numbered as in ``_search_shared``.
    """
    node, live, width = np.full(len(at), top), np.arange(len(at)), own.shape[1]
    for level in range(level, s.depth + 1):
        nodes, place = np.unique(node[live], return_inverse=True)
        count, g, h = (np.bincount(place, x[live], len(nodes)) for x in rows)
        gain, column, cut = np.full(len(nodes), -np.inf), np.full(len(nodes), -1), np.zeros(len(nodes), np.int64)
        # A node that cannot leave enough curvature on both sides stays whole.
        able = np.flatnonzero(h >= 2 * s.min_curvature) if level < s.depth else []
        if len(able):
            there = np.full(len(nodes), -1)
            there[able] = np.arange(len(able))
            some = there[place] >= 0
            spot, row = there[place[some]], live[some]
            best = _search(s, spot, len(able), rows[1][row], rows[2][row], width, lambda some: own[:, some][row])
            if seen and len(chosen):
                moments = int(at.max()) + 1
                pairs, pair = np.unique(spot * moments + at[row], return_inverse=True)
                sums = (np.bincount(pair, x[row]) for x in rows[1:])
                best = _search_shared(s, best, pairs // moments, pairs % moments, *sums, seen, chosen, places)
            gain[able], column[able], cut[able] = best
        column[~((gain > 1e-9) & (gain >= s.min_gain))] = -1
        yield nodes, count, g, h, column, cut
        live, place = live[column[place] >= 0], place[column[place] >= 0]
        if not len(live):
            return
        split = column[place]
        side = np.zeros(len(live), bool)
        mine = split < width
        side[mine] = own[live[mine], split[mine]] > cut[place[mine]]
        if not mine.all():
            side[~mine] = seen.at(at[live[~mine]], chosen[split[~mine] - width]) > cut[place[~mine]]
        node[live] = 2 * node[live] + side


def _grow_nodes(s: Settings, level: int, columns: list[np.ndarray], chosen: list[np.ndarray], places: list[np.ndarray], seen: Broadcast | None):
    """mapInArrow function: all rows of some nodes to the nodes of the trees below them."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        # Rows are added in one order, whatever order they arrived in.
        table = pa.Table.from_batches(batches).sort_by([(c, "ascending") for c in ("grp", "class", "node", "draw")])
        names = np.stack([table[c].to_numpy() for c in ("grp", "class", "node")], axis=1)
        starts = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1), len(names)]
        for start, end in zip(starts, starts[1:]):
            grp, k, top = names[start].tolist()
            some = table.slice(start, end - start)
            own = np.frombuffer(b"".join(some["bins"].to_pylist()), np.uint8).reshape(len(some), -1) if len(columns[k]) else np.zeros((len(some), 0), np.uint8)
            rows = tuple(some[c].to_numpy() for c in ("times", "g", "h"))
            for node, count, g, h, column, cut in _grow_node(s, top, level, rows, own, some["at"].to_numpy(), seen and seen.value, chosen[k], places[k]):
                yield _grown(np.full(len(node), grp), np.full(len(node), k), node, count.astype(np.int64), g, h, _named(columns[k], chosen[k], column), cut)

    return grow


def _in_parts(rows: DataFrame, width: int, *names: str) -> DataFrame:
    """``names``, part and values: the features of each row cut into parts of PART features."""
    parts = F.sequence(F.lit(0), F.lit((width - 1) // PART))
    return rows.select(*names, F.posexplode(F.transform(parts, lambda i: F.slice("features", i * PART + 1, PART))).alias("part", "values"))


def _matrix(values: pa.ChunkedArray) -> np.ndarray:
    return np.stack([np.zeros(0)]) if not len(values) else values.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _bounds(values: np.ndarray) -> np.ndarray:
    """Upper bounds of the bins of each column."""
    if not len(values):
        return np.full((values.shape[1], BINS - 1), np.inf)
    bounds = np.quantile(values, np.arange(1, BINS) / BINS, axis=0, method="lower").T.copy()
    # Bounds that repeat would cut nothing off.
    for b in bounds:
        distinct = np.unique(b)
        b[:] = np.append(distinct, np.full(len(b) - len(distinct), np.inf))
    return bounds


def _to_bins(bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(b, v) for b, v in zip(bounds, values.T)], axis=1).astype(np.uint8)


def _part_bounds(table: pa.Table) -> pa.Table:
    """applyInArrow function: the sampled values of a part of the features to (part, bounds)."""
    return pa.table({"part": table["part"][:1], "bounds": [_bounds(_matrix(table["values"])).tobytes()]})


def _shared_columns(weights: np.ndarray, before: int):
    """applyInArrow function: a part of the shared signals to (part, bounds, bins of all moments).

    ``weights`` tells how many sampled rows have the signals as they were at each moment, the
    first ``before`` of which come before the table's.
    """

    def to_columns(table: pa.Table) -> pa.Table:
        given = _matrix(table["values"])
        values = np.zeros((len(weights), given.shape[1]))
        values[before + table["at"].to_numpy()] = given
        bounds = _bounds(np.repeat(values, weights, axis=0))
        return pa.table({"part": table["part"][:1], "bounds": [bounds.tobytes()], "bins": [_to_bins(bounds, values).tobytes()]})

    return to_columns


def _binner(bounds: np.ndarray):
    """mapInArrow function: replaces ``features`` by the bin of each value, one byte each."""

    def to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = batch.schema.get_field_index("features")
                values = batch.column(at).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                yield batch.set_column(at, "bins", pa.array([row.tobytes() for row in _to_bins(bounds, values)], pa.binary()))

    return to_bins


def class_shares(margins: str, settings: Settings) -> Column:
    """Probability of each class from an array of margins; no and yes if there is one margin."""
    margin = F.col(margins)
    if settings.classes == 1:
        yes = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin[0]))
        return F.array(1 - yes, yes)
    powers = F.transform(margin, lambda m: F.exp(m - F.array_max(margin)))
    total = F.aggregate(powers, F.lit(0.0), lambda a, b: a + b)
    return F.transform(powers, lambda p: p / total)


def split_counts(trees: DataFrame) -> DataFrame:
    """(index, splits): how many nodes split on each feature."""
    return trees.where("feature IS NOT NULL").groupBy(F.col("feature").alias("index")).agg(F.count(F.lit(1)).alias("splits"))


def saved_scores(rows: DataFrame, trees: DataFrame, settings: Settings) -> DataFrame:
    """``rows`` with ``probs`` by the saved table of ``Boosting.trees``.

    ``rows`` has features and, where there are several models, the group's number in grp.
    """
    limit_batches(rows.sparkSession)
    nodes = trees.toArrow().to_pydict()
    groups = max(nodes["grp"], default=0) + 1
    at = tuple(np.array(nodes[c], dtype=np.int64) for c in ("round", "grp", "class", "node"))
    shape = (max(nodes["round"], default=0) + 1, groups, settings.classes, 2 << settings.depth)
    feature, cut, value = np.full(shape, -1, np.int32), np.zeros(shape), np.zeros(shape)
    feature[at] = [-1 if f is None else f for f in nodes["feature"]]
    cut[at] = [0.0 if t is None else t for t in nodes["threshold"]]
    value[at] = [0.0 if v is None else v for v in nodes["value"]]
    models = [Tree(*x) for x in zip(feature, cut, value)][1:]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                margins = np.zeros((len(values), settings.classes))
                for margins in _add_trees(margins, models, batch["grp"].to_numpy(), values, None, settings.depth):
                    pass
                ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * settings.classes)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(margins.ravel()))], [*batch.schema.names, "margins"])

    numbered = rows if "grp" in rows.columns else rows.withColumn("grp", F.lit(0))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema) + ", margins array<double>"
    return numbered.mapInArrow(score, schema).withColumn("probs", class_shares("margins", settings)).select(*rows.columns, "probs")


class Boosting:
    """Trees fitted so far for every group of ``rows``, and the rows with their margins.

    ``rows`` has the columns of ``keys``, which name a row, and split, class and features (an
    array). Trees are fitted on the rows that ``fitted`` selects, by default those whose split is
    'train'. With ``group`` each of its values
    gets its own model; else there is one. ``store`` writes a table under a name and reads it back.
    A row may stand for several with the same class and features: its column draws then holds a
    hash of each of them, and every one is drawn and counted by itself.
    With ``shared``, rows also have ``at``, the number of their moment, and its features besides their own.

    - Rows with a null class take no part in training but are scored.
    - A group of several possible classes that saw only one gives it probability 1.
    - An empty table has no groups and no trees.
    - Repeated fits give the same trees: rows are drawn by a hash of their keys.
    """

    def __init__(self, rows: DataFrame, keys: list[str], settings: Settings, store: Callable[[DataFrame, str], DataFrame], group: str | None = None, fitted: Column | None = None, shared: Shared | None = None):
        self.settings, self.store, self.keys, self.rounds = settings, store, keys, 0
        self.names = list(dict.fromkeys([*keys, "split", "class"]))
        # One row per model, which is what the driver holds in any case.
        self.groups = [r[0] for r in rows.select(group).distinct().orderBy(group).collect()] if group else [None]
        spark = rows.sparkSession
        train = F.coalesce((F.col("split") == "train") if fitted is None else fitted, F.lit(False)) & F.col("class").isNotNull()
        limit_batches(spark)
        # Bounds come from the rows with the least hashes.
        draw = F.xxhash64(*keys)
        last = rows.where(train).select(draw.alias("draw")).orderBy("draw").limit(BOUND_ROWS).agg(F.max("draw")).first()[0]
        sample = rows.where(train & (draw <= F.lit(last)))
        width = (rows.select(F.size("features")).first() or [0])[0]
        parts = _in_parts(sample, width).groupBy("part").applyInArrow(_part_bounds, "part int, bounds binary").toArrow().to_pydict() if width else {"part": []}
        own = np.full((width, BINS - 1), np.inf)
        for part, found in zip(parts["part"], parts.get("bounds", [])):
            own[part * PART : (part + 1) * PART] = np.frombuffer(found).reshape(-1, BINS - 1)
        self._place_features(rows, sample, own, shared)
        named = rows.withColumn("grp", F.lit(0))
        if group:
            numbers = spark.createDataFrame(list(enumerate(self.groups)), f"grp int, {group} {rows.schema[group].dataType.simpleString()}")
            named = rows.join(numbers, group)
        start = F.array_repeat(F.lit(0.0), settings.classes).alias("margins")
        draws = F.col("draws") if "draws" in rows.columns else F.array(F.xxhash64(*keys)).alias("draws")
        classes = named.where(train).groupBy("grp").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low = high").collect()
        self.only = {r["grp"]: r["low"] for r in classes} if settings.classes > 1 else {}
        moment = [F.col("at").cast("int").alias("at")] if shared else []
        plain = named.select(*self.names, train.alias("fit"), "grp", draws, start, *moment, "features")
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in plain.schema[:-1]) + ", bins binary"
        # Rows whose gradients are summed together are kept together.
        near = keys if not shared else ["grp"] if group else ["at"]
        spread = plain.mapInArrow(_binner(own), schema).repartition(spark.sparkContext.defaultParallelism, *near)
        self.rows = store(spread.sortWithinPartitions("grp", *keys), "rows_0")
        self.nodes: list[pa.Table] = []
        # The most stored rows that a model is fitted on, and how many rows each stands for.
        most = self.rows.where("fit").groupBy("grp").agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("draws")).alias("copies")).agg(F.max("n"), F.max("copies")).first()
        self.largest, self.copies = most[0] or 0, most[1] or 0

    def _place_features(self, rows: DataFrame, sample: DataFrame, own: np.ndarray, shared: Shared | None) -> None:
        """Numbers all features, sets their bounds and stores the shared ones by column."""
        places = np.zeros(0, np.int64) if shared is None else np.asarray(shared.places)
        width = len(own) + len(places) if len(own) else 0
        self.shared_places, self.own_places = places, np.setdiff1d(np.arange(width), places)
        self.bounds, self.seen = np.full((width, BINS - 1), np.inf), None
        self.bounds[self.own_places] = own
        if shared is None or not width:
            return
        moments = rows.agg(F.max("at")).first()[0] + 1
        lags, signals = np.asarray(shared.lags), len(places) // len(shared.lags)
        # All lags of a signal have the bounds of the first.
        weights = np.zeros(lags.max() + moments, np.int64)
        for r in sample.groupBy("at").count().collect():
            weights[lags.max() - lags[0] + r["at"]] = r["count"]
        table = _in_parts(shared.table.where(F.col("at").between(0, moments - 1)), signals, "at")
        found = table.groupBy("part").applyInArrow(_shared_columns(weights, int(lags.max())), "part int, bounds binary, bins binary").toArrow().sort_by("part")
        if not len(found):
            found = _shared_columns(weights, 0)(pa.table({"part": [0], "at": [0], "values": [[0.0] * signals]}))
        read = lambda name, kind, *shape: [np.frombuffer(x, kind).reshape(shape) for x in found[name].to_pylist()]
        self.bounds[places] = np.tile(np.concatenate(read("bounds", np.float64, -1, BINS - 1)), (len(lags), 1))
        self.seen = rows.sparkSession.sparkContext.broadcast(Seen(np.concatenate(read("bins", np.uint8, len(weights), -1), axis=1), lags))

    def fit(self, rounds: int) -> None:
        """Fits ``rounds`` more rounds on the stored margins, then stores the new ones.

        Afterwards ``rows`` also has the predicted class after each of these rounds and, for a
        yes-or-no target, the margin.
        """
        trees: list[Tree] = []
        moment = ["at"] if self.seen else []
        train = self.rows.where("fit").select("grp", "class", "draws", "margins", *moment, "bins").persist(StorageLevel.MEMORY_AND_DISK)
        for _ in range(rounds):
            trees.append(self._grow(train, trees))
            self.rounds += 1
        train.unpersist()
        self.rows = self.store(self._scored(trees), f"rows_{self.rounds}")

    def fit_to(self, rounds: int) -> Boosting:
        """Fits up to ``rounds`` rounds in all, storing margins every BATCH rounds."""
        while self.rounds < rounds:
            self.fit(min(BATCH, rounds - self.rounds))
        return self

    def _grow(self, train: DataFrame, before: list[Tree]) -> Tree:
        """The next round's trees; ``before`` are those that the margins of ``train`` lack."""
        s, turn = self.settings, self.rounds
        shape = (len(self.groups), s.classes, 2 << s.depth)
        tree = Tree(np.full(shape, -1, np.int32), np.zeros(shape, np.uint8), np.zeros(shape))
        rng, width = np.random.default_rng([SEED, turn]), len(self.bounds)
        if not width:
            return tree
        few = max(1, round(width * s.feature_share))
        features = [np.sort(rng.permutation(width)[:few]) for _ in range(s.classes)]
        own = [np.flatnonzero(np.isin(self.own_places, f)) for f in features]
        chosen = [np.flatnonzero(np.isin(self.shared_places, f)) for f in features]
        drawn = train.withColumn("times", _times_drawn(turn, s.row_share)).where("times > 0").withColumn("draw", F.col("draws")[0]).drop("draws")
        move, moved = _with_trees(before, s.depth, self.seen), drawn
        largest, level = self.largest * min(1.0, s.row_share * self.copies), 0
        if largest * few > NODE_CELLS:
            schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in drawn.schema)
            moved, move = drawn.mapInArrow(move, schema).persist(StorageLevel.MEMORY_AND_DISK), iter
        lots = train.sparkSession.sparkContext.defaultParallelism
        places = [np.concatenate([self.own_places[o], self.shared_places[c]]) for o, c in zip(own, chosen)]
        while level < s.depth and largest * few > NODE_CELLS:
            # Spark brings the tasks' sums of a node together where its split is picked.
            sums = moved.mapInArrow(_sum_gradients(s, tree, level, own, self.seen, lots), SUM_COLUMNS).repartitionById(lots, F.col("lot"))
            nodes = sums.mapInArrow(_pick_splits(s, own, chosen, places, self.seen), GROWN).toArrow()
            self._add_nodes(tree, nodes)
            largest = min(largest, max(nodes["rows"].to_numpy()[nodes["column"].to_numpy() != -1], default=0))
            level += 1
        if largest:
            to_nodes = _node_rows(s, tree, level, own, self.seen, lots)
            rows = moved.mapInArrow(lambda batches: to_nodes(move(batches)), NODE_ROW_COLUMNS).repartitionById(lots, F.col("lot"))
            self._add_nodes(tree, rows.mapInArrow(_grow_nodes(s, level, own, chosen, places, self.seen), GROWN).toArrow())
        moved.unpersist()
        return tree

    def _add_nodes(self, tree: Tree, nodes: pa.Table) -> None:
        """Enters grown nodes (GROWN) into ``tree`` and lists them."""
        s, at = self.settings, tuple(nodes[c].to_numpy() for c in ("grp", "class", "node"))
        g, h, column, cut = (nodes[c].to_numpy() for c in ("g", "h", "column", "cut"))
        leaf, feature = column == -1, np.zeros(len(column), np.int32)
        feature[column >= 0] = self.own_places[column[column >= 0]]
        feature[column < -1] = self.shared_places[-2 - column[column < -1]]
        value = np.where(leaf, -s.rate * g / (h + s.penalty + 1e-12), 0.0)
        tree.column[at], tree.cut[at], tree.value[at] = column, cut, value
        table = [
            *[nodes[c] for c in ("grp", "class")], pa.array([self.rounds + 1] * len(nodes), pa.int32()), nodes["node"], pa.array(feature, mask=leaf), pa.array(self.bounds[feature, cut], mask=leaf),
            *[nodes[c] for c in ("rows", "g", "h")], pa.array(value, mask=~leaf),
        ]
        self.nodes.append(pa.table(table, names=["grp", "class", "round", "node", "feature", "threshold", "rows", "g", "h", "value"]))

    def _scored(self, trees: list[Tree]) -> DataFrame:
        s, seen = self.settings, self.seen
        kept = self.rows.drop("predicted", "steps")
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema) + ", predicted array<int>, steps array<double>"

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                grp, bins, at, margins = _columns(batch)
                after = np.stack([margins, *_add_trees(margins, trees, grp, bins, at, s.depth, seen and seen.value)], axis=1)
                yes = s.classes == 1
                predicted = (after[:, 1:, 0] > 0 if yes else after[:, 1:].argmax(axis=2)).astype(np.int32)
                batch = batch.set_column(batch.schema.get_field_index("margins"), "margins", _lists(after[:, -1]))
                columns = [*batch.columns, _lists(predicted), _lists(after[:, 1:, 0] if yes else after[:, :0, 0])]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "predicted", "steps"])

        return kept.mapInArrow(score, schema)

    def _each_round(self, values: str) -> DataFrame:
        first = F.lit(self.rounds + 1) - F.size(values)
        return self.rows.select("*", F.posexplode(values).alias("i", "value"), first.alias("first")).withColumn("round", F.col("first") + F.col("i"))

    def errors(self) -> DataFrame:
        """(round, split, rows, errors) of the rounds that the last fit added."""
        count = F.size("draws").cast("long")
        wrong = F.sum(F.when(F.col("value") != F.col("class"), count).otherwise(0)).alias("errors")
        return self._each_round("predicted").groupBy("round", "split").agg(F.sum(count).alias("rows"), wrong)

    def steps(self) -> DataFrame:
        """(split, class, rows, round, margin) of a yes-or-no target after each round that the last fit added."""
        return self._each_round("steps").select("split", "class", F.size("draws").alias("rows"), "round", F.col("value").alias("margin"))

    def scores(self) -> DataFrame:
        """(keys, split, class, probs): the probability of each class, in a row for each that a stored row stands for."""
        probs, rows = class_shares("margins", self.settings), self.rows
        if self.only:
            rows = rows.join(rows.sparkSession.createDataFrame(list(self.only.items()), "grp int, only int"), "grp", "left")
            sure = F.transform(F.sequence(F.lit(0), F.lit(self.settings.classes - 1)), lambda k: (k == F.col("only")).cast("double"))
            probs = F.when(F.col("only").isNotNull(), sure).otherwise(probs)
        return rows.select(*self.names, probs.alias("probs"), F.explode("draws").alias("draw")).drop("draw")

    def group_names(self) -> DataFrame:
        """(grp, name): the value of the group column behind each group's number."""
        return self.rows.sparkSession.createDataFrame([(i, None if g is None else str(g)) for i, g in enumerate(self.groups)], "grp int, name string")

    def trees(self, rounds: int | None = None) -> DataFrame:
        """One row per node of the first ``rounds`` rounds, with the group's number.

        Node 1 is the root. Rows whose feature is at most the threshold go to node 2n, others to
        2n + 1. ``g`` and ``h`` are the sums of gradient and curvature; only leaves have a value.
        """
        spark = self.rows.sparkSession
        table = pa.concat_tables(self.nodes) if self.nodes else pa.schema([]).empty_table()
        if not table.num_rows:
            return spark.createDataFrame([], TREES)
        nodes = spark.createDataFrame(table).select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in TREES.split(", ")])
        return nodes.where(F.col("round") <= rounds) if rounds else nodes

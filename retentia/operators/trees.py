"""Decision trees over binned columns: how rows are binned, how splits are found, how a tree grows.

A categorical column counts as one indicator per level, but is kept as one
small number per row, so its width doesn't depend on its number of levels.  A
numeric column is cut at up to 255 edges, and a missing value has a bin of its
own.  Rows enter a split only through sums of gradient and curvature per node
and bin; these sums are found wherever the rows are and may be added up in any
order.

The same search serves boosting (gradient and curvature of the log loss) and
forests: with gradient ``-y`` and curvature 1 the gain is the reduction of the
squared error, which for 0/1 outcomes is the Gini criterion.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

#: Rows that go down a tree together; they and the tree's upper nodes fit into a processor's cache.
ROWS_AT_ONCE = 16_384
#: Rows go down a tree of up to this many nodes by a table of where each bin leads.
TABLE_NODES = 128
#: Columns are counted together while their bins have no more combinations than this; their sums fit into a processor's cache.
JOINT_BINS = 4096

#: From this bit on, sums that hold all weights and those of the ones in one number have the latter; exact up to 67 million rows.
ONES_BIT = 26
ONES = 1 << ONES_BIT
#: What a row adds to such sums, by its weight (up to 63) and, in the next bit, its outcome.
_MASSES = np.arange(128) % 64 * np.where(np.arange(128) < 64, 1, 1 + ONES)

#: What best_splits returns per node.
SPLIT = {"node": np.int64, "gain": float, "column": np.int64, "cut": np.int64, "missing_left": bool,
         "left_g": float, "left_h": float, "g": float, "h": float}

#: Keys ``node * width + bin`` in ascending order, and the sums of g and h there.
Sums = tuple[np.ndarray, np.ndarray, np.ndarray]

#: Finds splits from such sums.
Find = Callable[[np.ndarray, np.ndarray, np.ndarray], dict[str, np.ndarray]]


@dataclass(frozen=True)
class Binning:
    """Levels per categorical column, then edges per numeric column.

    A level's bin is its position, and one more bin holds all other values.  A
    number's bin counts the edges below it, and one more bin holds missing values.
    """

    levels: tuple[int, ...]
    edges: tuple[np.ndarray, ...]

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.array([*(n + 1 for n in self.levels), *(len(e) + 2 for e in self.edges)], np.int64)

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    @cached_property
    def column(self) -> np.ndarray:
        """The column of each bin, with all bins in a row."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @cached_property
    def last(self) -> np.ndarray:
        """Whether a bin is its column's last, for other and missing values."""
        return np.arange(self.width) - self.starts[self.column] == self.sizes[self.column] - 1

    @cached_property
    def feature(self) -> np.ndarray:
        """The encoded feature that a split at a bin uses: levels first, then numeric columns."""
        bins = np.arange(self.width)
        number = self.column >= len(self.levels)
        return np.where(number, self.n_features - len(self.edges) + self.column - len(self.levels), bins - self.column)

    @property
    def width(self) -> int:
        return int(self.sizes.sum())

    @property
    def n_features(self) -> int:
        return sum(self.levels) + len(self.edges)

    def bins(self, codes: list[np.ndarray], numbers: list[np.ndarray]) -> np.ndarray:
        """Rows × columns of bins, from level positions (-1 for none) and numbers (NaN for missing)."""
        out = [np.where(c < 0, n, c) for c, n in zip(codes, self.levels, strict=True)]
        out += [np.where(np.isnan(x), len(e) + 1, np.searchsorted(e, x)) for x, e in zip(numbers, self.edges, strict=True)]
        return np.stack(out, axis=1).astype(np.int32)


def counted_together(sizes: list[int], most: int) -> list[list[int]]:
    """Columns in groups whose bins have at most ``most`` combinations, or of one column each."""
    groups: list[tuple[int, list[int]]] = []
    for c in sorted(range(len(sizes)), key=lambda c: -sizes[c]):
        for i, (size, group) in enumerate(groups):
            if size * sizes[c] <= most:
                groups[i] = size * sizes[c], [*group, c]
                break
        else:
            groups.append((sizes[c], [c]))
    return [group for _, group in groups]


def occupied_bins(bins: np.ndarray, node: np.ndarray, g: np.ndarray, h: np.ndarray, binning: Binning) -> tuple[np.ndarray, ...]:
    """Keys ``node * width + bin`` of all bins with rows, ascending, and the sums of g and h there; h is positive.

    Sums must be exact in any order, as columns with few bins are counted together and then told apart.
    """
    nodes = int(node.max()) + 1 if len(node) else 0
    if nodes * binning.width <= 4 * bins.size + 1_000_000:
        sums = np.zeros((2, nodes, binning.width))
        starts, sizes = binning.starts.tolist(), binning.sizes.tolist()
        for group in counted_together(sizes, min(JOINT_BINS, len(node) // (2 * max(nodes, 1)))):
            shape = [nodes, *(sizes[c] for c in group)]
            joint_bin = bins[:, group[0]]
            for c in group[1:]:
                joint_bin = joint_bin.astype(np.uint16, copy=False) * np.uint16(sizes[c]) + bins[:, c]
            keys = node * math.prod(shape[1:]) + joint_bin
            for total, x in zip(sums, (g, h), strict=True):
                joint = np.bincount(keys, x, math.prod(shape)).reshape(shape)
                for i, c in enumerate(group, 1):
                    total[:, starts[c]:starts[c] + sizes[c]] = joint.sum(axis=tuple(j for j in range(1, len(shape)) if j != i))
        sum_g, sum_h = sums.reshape(2, -1)
        found = np.flatnonzero(sum_h)
        return found, sum_g[found], sum_h[found]
    return add_up(((node * binning.width)[:, None] + (binning.starts + bins)).ravel(), *(np.repeat(x, bins.shape[1]) for x in (g, h)))


def add_up(keys: np.ndarray, g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in ascending order, with the sums of g and h of each; h is positive."""
    span = int(keys.max()) + 1 if len(keys) else 0
    if span <= 2 * len(keys):
        sum_g, sum_h = (np.bincount(keys, x, span) for x in (g, h))
        found = np.flatnonzero(sum_h)
        return found, sum_g[found], sum_h[found]
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(g[order], first), np.add.reduceat(h[order], first)


def best_splits(keys: np.ndarray, g: np.ndarray, h: np.ndarray, binning: Binning, allowed: np.ndarray, l2: float,
                least: float) -> dict[str, np.ndarray]:
    """Each node's best split, from the sums per node and bin; the gain is -inf where there is none.

    A number goes left up to the cut, and missing values go to the better side.
    A level splits into all other values, left, and itself.  allowed says which
    encoded features may split (per feature, or per node and feature), and least
    is the curvature that each side must have.  Ties go to the first feature and bin.
    """
    node, at = np.divmod(keys, binning.width)
    column = binning.column[at]
    first = np.flatnonzero(np.diff(node * len(binning.sizes) + column, prepend=-1))
    part = np.repeat(np.arange(len(first)), np.diff(first, append=len(keys)))
    level, last = column < len(binning.levels), binning.last[at]

    def sides(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sum of x in the node, and on the left with missing values on the right and on the left."""
        total = np.add.reduceat(x, first)[part]
        missing = np.where(level, 0.0, np.add.reduceat(np.where(last, x, 0.0), first)[part])
        running = np.cumsum(x)
        up_to = running - (running - x)[first][part]
        left = np.where(level, total - x, up_to)
        return total, np.stack([left, left + missing])

    (total_g, left_g), (total_h, left_h) = sides(g), sides(h)
    right_g, right_h = total_g - left_g, total_h - left_h
    feature = np.minimum(binning.feature[at], binning.n_features - 1)
    free = allowed[feature] if allowed.ndim == 1 else allowed[node, feature]
    can = free & ~last & (left_h >= least) & (right_h >= least) & (left_h > 0) & (right_h > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left_g**2 / (left_h + l2) + right_g**2 / (right_h + l2) - total_g**2 / (total_h + l2)
    gain = np.where(can, gain, -np.inf)
    side = gain.argmax(axis=0)
    gain = gain.max(axis=0)
    node_first = np.flatnonzero(np.diff(node, prepend=-1))
    most = np.repeat(np.maximum.reduceat(gain, node_first), np.diff(node_first, append=len(keys)))
    hits = np.flatnonzero(gain == most)
    best = hits[np.unique(node[hits], return_index=True)[1]]
    return {"node": node[best], "gain": gain[best], "column": column[best], "cut": (at - binning.starts[column])[best],
            "missing_left": side[best] == 1, "left_g": left_g[side[best], best], "left_h": left_h[side[best], best],
            "g": total_g[best], "h": total_h[best]}


@dataclass
class Tree:
    """Nodes as arrays, level by level; column is -1 in a leaf.  g and h are sums over the node's rows."""

    column: np.ndarray = field(default_factory=lambda: np.full(1, -1))
    cut: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    missing_left: np.ndarray = field(default_factory=lambda: np.zeros(1, bool))
    left: np.ndarray = field(default_factory=lambda: np.full(1, -1))
    g: np.ndarray = field(default_factory=lambda: np.zeros(1))
    h: np.ndarray = field(default_factory=lambda: np.zeros(1))
    #: The first node of the last level, whose nodes may still be split.
    open: int = 0

    def _ranges(self, binning: Binning) -> tuple[np.ndarray, np.ndarray]:
        """Per node: a row goes right if its bin minus the first number is, without a sign, below the second one."""
        number, last = self.column >= len(binning.levels), binning.sizes[self.column] - 1
        # the range is the level itself, or all above the cut, without the last bin if missing values go left
        low = (self.cut + number).astype(np.int32)
        return low, np.where(number, np.where(self.missing_left, last - low, 2**31), 1).astype(np.uint32)

    def _follows(self, binning: Binning) -> tuple[np.ndarray, int]:
        """The node that follows at place ``node * width + bin``, and the width; leaves follow themselves."""
        low, span = self._ranges(binning)
        inner, width = self.column[:, None] >= 0, int(binning.sizes.max())
        right = (np.arange(width, dtype=np.int32) - low[:, None]).view(np.uint32) < span[:, None]
        return np.where(inner, self.left[:, None] + right, np.arange(len(inner))[:, None]).ravel(), width

    def descend(self, at: np.ndarray, bins: np.ndarray, binning: Binning) -> np.ndarray:
        """The node below each row's node; rows in leaves stay.  A right child follows the left one."""
        if len(self.column) <= TABLE_NODES:
            follows, width = self._follows(binning)
            value = bins.T.ravel().take(np.where(self.column < 0, 0, self.column * len(at)).take(at) + np.arange(len(at)))
            return follows.take(at * width + value)
        low, span = self._ranges(binning)
        leaf = self.column < 0
        first, span = np.where(leaf, np.arange(len(leaf)), self.left), np.where(leaf, np.uint32(0), span)
        value = bins.T.ravel()[(self.column * len(at) * ~leaf)[at] + np.arange(len(at))].astype(np.int32)
        return first[at] + ((value - low[at]).view(np.uint32) < span[at])

    def leaves(self, bins: np.ndarray, binning: Binning) -> np.ndarray:
        """Each row's leaf; in a large tree, only rows that aren't in one yet go on to the next level."""
        if len(self.column) <= TABLE_NODES:
            return self._looked_up(bins, binning)
        low, span = self._ranges(binning)
        out = np.zeros(len(bins), np.int64)
        for start in range(0, len(bins) if self.column[0] >= 0 else 0, ROWS_AT_ONCE):
            values = np.ascontiguousarray(bins[start:start + ROWS_AT_ONCE], np.int32)
            row, first, values = np.arange(len(values)), np.arange(len(values)) * values.shape[1], values.ravel()
            at = np.zeros(len(row), np.int64)
            while len(at):
                at = self.left[at] + ((values[first + self.column[at]] - low[at]).view(np.uint32) < span[at])
                inner = self.column[at] >= 0
                out[start + row[~inner]] = at[~inner]
                row, first, at = row[inner], first[inner], at[inner]
        return out

    def _looked_up(self, bins: np.ndarray, binning: Binning) -> np.ndarray:
        """Each row's leaf, by a table of the node that follows each node and bin."""
        inner, (follows, width) = self.column >= 0, self._follows(binning)
        levels, start, end = 0, 0, 1
        while inner[start:end].any():
            levels, start, end = levels + 1, end, end + 2 * int(inner[start:end].sum())
        by_column = bins.flags.f_contiguous
        values, (row, column) = (bins.T if by_column else bins).ravel(), (1, len(bins)) if by_column else (bins.shape[1], 1)
        places = np.where(inner, self.column, 0) * column
        out = np.zeros(len(bins), np.int64)
        for start in range(0, len(bins) if levels else 0, ROWS_AT_ONCE):
            at = out[start:start + ROWS_AT_ONCE]
            first = np.arange(start, start + len(at)) * row
            for _ in range(levels):
                at = follows.take(at * width + values.take(places.take(at) + first))
            out[start:start + len(at)] = at
        return out

    def split(self, found: dict[str, np.ndarray], min_gain: float) -> bool:
        """Apply the splits that gain more than min_gain; False if there is none."""
        if self.open == 0 and len(found["g"]):
            self.g[0], self.h[0] = found["g"][0], found["h"][0]
        use = {k: v[found["gain"] > min_gain] for k, v in found.items()}
        size, n = len(self.column), len(use["node"])
        for name in ("column", "cut", "missing_left"):
            getattr(self, name)[use["node"]] = use[name]
        self.left[use["node"]] = size + 2 * np.arange(n)
        below = {"column": np.full(2 * n, -1), "cut": np.zeros(2 * n, np.int64), "missing_left": np.zeros(2 * n, bool), "left": np.full(2 * n, -1)}
        below |= {s: np.stack([use[f"left_{s}"], use[s] - use[f"left_{s}"]], axis=1).ravel() for s in "gh"}
        for name, values in below.items():
            setattr(self, name, np.append(getattr(self, name), values))
        self.open = size
        return n > 0


def grow_by_level(sums: Callable[[Tree, np.ndarray], Sums], binning: Binning, find: Find, depth: int | None, min_gain: float) -> Tree:
    """Grow one tree from sums per node and bin; without a depth, until no node has a split.

    sums gives those of some nodes of the tree's last level, numbered in the order given.
    Of two siblings only the lighter one is asked for, as the other has the rest of their
    parent's rows, so sums must be exact.  find gives each node's split, as best_splits does.
    """
    tree, level = Tree(), 0
    held = sums(tree, np.zeros(1, np.int64))
    while len(held[0]) and (depth is None or level < depth):
        found = find(*held)
        if not tree.split(found | {"node": found["node"] + tree.open}, min_gain):
            break
        level += 1
        if level != depth:
            split = found["gain"] > min_gain
            right = (2 * found["left_h"] > found["h"])[split]
            held = _children(held, found["node"][split], sums(tree, tree.open + 2 * np.arange(len(right)) + right), right, binning.width)
    return tree


def _children(parents: Sums, split: np.ndarray, lighter: Sums, right: np.ndarray, width: int) -> Sums:
    """The sums of all children of the split nodes, from those of one child each; right says whether it is the right one."""
    node, at = np.divmod(parents[0], width)
    number = np.full(int(node[-1]) + 1, -1)
    number[split] = np.arange(len(split))
    pair = number[node]
    pair, at, *whole = (x[pair >= 0] for x in (pair, at, *parents[1:]))
    places = np.searchsorted(pair * width + at, lighter[0])
    is_right, sides = right[pair], []
    for total, part in zip(whole, lighter[1:], strict=True):
        own = np.zeros(len(total))
        own[places] = part
        sides.append((np.where(is_right, total - own, own), np.where(is_right, own, total - own)))
    keys = 2 * pair * width + at
    keys, g, h = np.append(keys, keys + width), *map(np.concatenate, sides)
    order = np.argsort(keys, kind="stable")
    order = order[h[order] > 0]
    return keys[order], g[order], h[order]


def chosen_sums(nodes: np.ndarray, at: np.ndarray, tree: Tree, bins: np.ndarray, g: np.ndarray, h: np.ndarray, binning: Binning) -> Sums:
    """The sums of the rows in some nodes of the tree's last level; at holds each row's node, and bins are columns × rows."""
    number = np.full(len(tree.column), -1)
    number[nodes] = np.arange(len(nodes))
    node = number[at]
    use = np.flatnonzero(node >= 0)
    if len(use) == len(at):
        return occupied_bins(bins.T, node, g, h, binning)
    return occupied_bins(bins.take(use, axis=1).T, node[use], g[use], h[use], binning)


def grow(bins: np.ndarray, g: np.ndarray, h: np.ndarray, binning: Binning, find: Find, depth: int | None, min_gain: float) -> Tree:
    """Grow one tree over rows that are at hand."""
    columns, at = np.ascontiguousarray(bins.T), np.zeros(len(bins), np.int64)

    def sums(tree: Tree, nodes: np.ndarray) -> Sums:
        nonlocal columns, at, g, h
        if tree.open:
            at = tree.descend(at, columns.T, binning)
            moved = at >= tree.open
            if not moved.all():
                columns, at, g, h = columns.compress(moved, axis=1), at[moved], g[moved], h[moved]
        return chosen_sums(nodes, at, tree, columns, g, h, binning)

    return grow_by_level(sums, binning, find, depth, min_gain)


def _halves(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight and the weight of ones in sums that hold both."""
    return (sums & (ONES - 1)).astype(float), (sums >> ONES_BIT).astype(float)


def _starts(node: np.ndarray) -> np.ndarray:
    """Where each node begins among ascending ones."""
    changes = np.ones(len(node), bool)
    np.not_equal(node[1:], node[:-1], out=changes[1:])
    return np.flatnonzero(changes)


def _running_sums(node: np.ndarray, values: np.ndarray, load: np.ndarray, mass: np.ndarray, nodes: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys ``node << bits | bin`` of a column's bins with rows, ascending, and the sums of all rows up to the end of each."""
    if nodes << bits <= len(node):
        sums = np.bincount((node << bits) + values, mass, nodes << bits)
        keys = np.flatnonzero(sums)
        return keys, np.cumsum(sums[keys].astype(np.int64))
    # weight and outcome travel in the low bits, as sorting numbers is much faster than sorting places
    kind = np.uint32 if nodes << bits + 7 <= 2**32 else np.uint64
    keys = (node.astype(kind) << kind(bits) | values) << kind(7) | load
    keys.sort()
    sums = np.cumsum(_MASSES[keys & kind(127)])
    keys >>= kind(7)
    last = np.append(_starts(keys)[1:], len(keys)) - 1
    return keys[last].astype(np.int64), sums[last]


def _useful_cuts(node: np.ndarray, missing: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Places of the bins of a numeric column after which a cut may be best, from each bin's node and sums.

    The gain is a convex function of the rows moved while they are all alike, so the best
    cut never lies between two bins that hold only zeros, or only ones.
    """
    ones = own >> ONES_BIT
    pure = (ones == 0).view(np.int8) - (ones == own & (ONES - 1)).view(np.int8)
    useful = ~missing
    useful[:-1] &= (pure[:-1] != pure[1:]) | (pure[:-1] == 0) | (node[:-1] != node[1:]) | missing[1:]
    return np.flatnonzero(useful)


def _pure_splits(bins: np.ndarray, node: np.ndarray, load: np.ndarray, binning: Binning, total: np.ndarray, allowed: np.ndarray | None) -> dict[str, np.ndarray]:
    """What best_splits finds for 0/1 outcomes, column by column; bins are columns × rows, and allowed is per node and feature."""
    nodes = len(total)
    total_h, total_ones = _halves(total)
    best = {k: np.zeros(nodes, kind) for k, kind in SPLIT.items()} | {"node": np.arange(nodes), "gain": np.full(nodes, -np.inf), "g": -total_ones, "h": total_h}
    whole = total_ones**2 / total_h
    mass = _MASSES.astype(float)[load]
    features = binning.feature[binning.starts]
    if allowed is not None:  # whether a node may use any feature of a column
        free = np.stack([allowed[:, f:f + n].any(axis=1) for f, n in zip(features, binning.levels + (1,) * len(binning.edges), strict=True)], axis=1)
    for c, size in enumerate(binning.sizes.tolist()):
        level, bits = c < len(binning.levels), (size - 1).bit_length()
        values, at, loads, masses, present = bins[c], node, load, mass, total
        if allowed is not None:
            if c % 8 == 0:  # eight columns share a byte, so that rows look up their node once for all of them
                drawn = np.packbits(free[:, c:c + 8], axis=1)[:, 0][node]
            use = np.flatnonzero(drawn & (128 >> c % 8) > 0)
            values, at, loads, masses, present = values[use], at[use], loads[use], masses[use], total * free[:, c]
        if not len(at):
            continue
        keys, up_to = _running_sums(at, values, loads, masses, nodes, bits)
        own, at, bin_ = np.diff(up_to, prepend=0), keys >> bits, keys & (1 << bits) - 1
        last = bin_ == size - 1
        hits = np.flatnonzero(~last) if level else _useful_cuts(at, last, own)
        if not len(hits):
            continue
        node_of, cut = at[hits], bin_[hits]
        if level:
            sides = [total[node_of] - own[hits]]
        else:
            sides = [up_to[hits] - (np.cumsum(present) - present)[node_of]]
            if last.any():
                missing = np.zeros(nodes, np.int64)
                missing[at[last]] = own[last]
                sides.append(sides[0] + missing[node_of])
        all_h, all_ones, before = total_h[node_of], total_ones[node_of], whole[node_of]
        gain = None
        for left in sides:
            left_h, left_ones = _halves(left)
            right_h, right_ones = all_h - left_h, all_ones - left_ones
            can = (left_h > 0) & (right_h > 0)
            if level and allowed is not None:
                can &= allowed[node_of, features[c] + cut]
            more = np.where(can, left_ones**2 / np.maximum(left_h, 1) + right_ones**2 / np.maximum(right_h, 1) - before, -np.inf)
            missing_left = np.zeros(len(hits), bool) if gain is None else more > gain
            gain = more if gain is None else np.maximum(gain, more)
        first = _starts(node_of)
        most = np.maximum.reduceat(gain, first)
        better = most > best["gain"][node_of[first]]
        found = np.flatnonzero(gain == np.repeat(np.where(better, most, np.inf), np.diff(first, append=len(hits))))
        found = found[_starts(node_of[found])]
        to, side = node_of[found], missing_left[found]
        left_h, left_ones = _halves(np.where(side, sides[-1][found], sides[0][found]))
        for name, x in (("gain", gain[found]), ("column", c), ("cut", cut[found]), ("missing_left", side), ("left_h", left_h), ("left_g", -left_ones)):
            best[name][to] = x
    return best


def _kept(node: np.ndarray, bins: np.ndarray, load: np.ndarray) -> tuple[np.ndarray, ...]:
    """The rows with a node."""
    use = np.flatnonzero(node >= 0)
    if len(use) == len(node):
        return node, bins, load
    return node[use], bins.take(use, axis=1), load[use]


def grow_pure(bins: np.ndarray, weight: np.ndarray, target: np.ndarray, binning: Binning,
              draw: Callable[[int], np.ndarray] | None = None) -> Tree:
    """Grow a tree for 0/1 outcomes until its leaves are pure or no column tells their rows apart.

    weight holds whole numbers from 1 to 63.  draw gives for a number of nodes the
    features that each may use; a node whose rows these don't tell apart may use all.
    Any split of an impure node counts, also one that gains nothing by itself.
    """
    tree = Tree()
    bins = np.ascontiguousarray(bins.T, np.min_scalar_type(int(binning.sizes.max()) - 1))
    load = weight.astype(np.uint8) | (target > 0).astype(np.uint8) << 6
    node, total = np.zeros(len(weight), np.int64), _MASSES[load].sum(keepdims=True)
    tree.h[0], tree.g[0] = (x[0] * sign for x, sign in zip(_halves(total), (1, -1), strict=True))
    while len(node):
        allowed = draw(len(total)) if draw else None
        # rows of pure nodes have arrived
        ones = total >> ONES_BIT
        impure = np.flatnonzero((ones > 0) & (ones < total & (ONES - 1)))
        number = np.full(len(total), -1)
        number[impure] = np.arange(len(impure))
        node, bins, load = _kept(number[node], bins, load)
        if not len(node):
            break
        total = total[impure]
        found = _pure_splits(bins, node, load, binning, total, None if allowed is None else allowed[impure])
        stuck = np.flatnonzero(np.isneginf(found["gain"]))
        if allowed is not None and len(stuck):
            number = np.full(len(impure), -1)
            number[stuck] = np.arange(len(stuck))
            at, values, loads = _kept(number[node], bins, load)
            again = _pure_splits(values, at, loads, binning, total[stuck], None)
            for name in found.keys() - {"node"}:
                found[name][stuck] = again[name]
        use = np.isfinite(found["gain"])
        if not tree.split(found | {"node": impure + tree.open}, -np.inf):
            break
        column, cut = found["column"], found["cut"]
        number_column, end = column >= len(binning.levels), binning.sizes[column] - 1
        # a row goes right if its bin is in a range: the level itself, or all above the cut, without missing values if they go left
        low = cut + number_column
        high = np.where(number_column, end - found["missing_left"], cut)
        first = np.where(use, 2 * np.cumsum(use) - 2, -2)
        value = bins.ravel()[(column * len(node))[node] + np.arange(len(node))]
        node = first[node] + ((value >= low[node]) & (value <= high[node]))
        left = found["left_h"].astype(np.int64) - (found["left_g"].astype(np.int64) << ONES_BIT)
        total = np.stack([left, total - left], axis=1)[use].ravel()
        if not use.all():
            node, bins, load = _kept(node, bins, load)
    return tree

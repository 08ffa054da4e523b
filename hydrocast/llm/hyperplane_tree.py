"""A multiway tree over vectors that tells which leaves can hold rows within a window of distances."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Distances are compared with this much slack, relative to the lengths involved, for rounding.
_SLACK = 1e-6


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Node:
    """Split points and what lies nearest to each: another node or, as a number, a leaf.

    ``low[i, j]`` and ``high[i, j]`` bound the distances from split point i to the rows under child j;
    ``norms`` bounds the lengths of these rows. They start as those of no row at all.
    """

    points: np.ndarray
    children: list[Node | int] = field(default_factory=list)
    low: np.ndarray = None
    high: np.ndarray = None
    norms: np.ndarray = None


class HyperplaneTree:
    """Rows go to the nearest split point of each node, from the root down to a leaf."""

    def __init__(self, sample: np.ndarray, leaf_size: int, fanout: int = 16):
        self.nodes: list[Node] = []
        self.n_leaves = 0
        self._random = np.random.default_rng(7)
        self.root = self._grow(np.unique(sample, axis=0), max(leaf_size, 1), fanout)

    def _grow(self, rows: np.ndarray, leaf_size: int, fanout: int) -> Node | int:
        if len(rows) > leaf_size:
            points = rows[self._random.choice(len(rows), min(fanout, len(rows)), replace=False)]
            nearest = distances(rows, points).argmin(axis=1)
        if len(rows) <= leaf_size or (nearest == nearest[0]).all():
            self.n_leaves += 1
            return self.n_leaves - 1
        node = Node(points, low=np.full((len(points),) * 2, np.inf), high=np.full((len(points),) * 2, -np.inf),
                    norms=np.array([[np.inf], [-np.inf]]).repeat(len(points), axis=1))
        self.nodes.append(node)
        node.children = [self._grow(rows[nearest == j], leaf_size, fanout) for j in range(len(points))]
        return node

    def place(self, rows: np.ndarray, seen=None) -> np.ndarray:
        """The leaf of each row. ``seen(node, child, distances, lengths)`` is told what every child gets."""
        leaves = np.zeros(len(rows), np.int64)
        open_nodes = [(self.root, np.arange(len(rows)))]
        while open_nodes:
            node, at = open_nodes.pop()
            if not isinstance(node, Node):
                leaves[at] = node
                continue
            apart = distances(rows[at], node.points)
            nearest = apart.argmin(axis=1)
            for j in np.unique(nearest):
                mine = nearest == j
                if seen:
                    seen(node, j, apart[mine], np.linalg.norm(rows[at[mine]], axis=1))
                open_nodes.append((node.children[j], at[mine]))
        return leaves

    def bounds(self, rows: np.ndarray) -> list[tuple[int, int, int, float, float]]:
        """(node, split point, child, least, greatest distance) of these rows; split point -1 has their lengths."""
        number = {id(node): i for i, node in enumerate(self.nodes)}
        found = []

        def note(node: Node, child: int, apart: np.ndarray, lengths: np.ndarray) -> None:
            every = np.column_stack([lengths, apart])
            found.extend((number[id(node)], i - 1, int(child), float(low), float(high))
                         for i, (low, high) in enumerate(zip(every.min(axis=0), every.max(axis=0), strict=True)))

        self.place(rows, note)
        return found

    def widen(self, node: int, point: int, child: int, low: float, high: float) -> None:
        """Take in a row of ``bounds``."""
        of = self.nodes[node]
        lows, highs = (of.norms[0], of.norms[1]) if point < 0 else (of.low[point], of.high[point])
        lows[child], highs[child] = min(lows[child], low), max(highs[child], high)

    def leaves_within(self, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[int]:
        """Leaves that can hold a row whose inner product with the query lies in one of the windows.

        For rows of known length, a window of products is a ring of distances around the query. A child
        is passed over if its distances from any split point show that no row of it lies in a ring.
        """
        length, leaves, open_nodes = np.linalg.norm(query), [], [self.root]
        while open_nodes:
            node = open_nodes.pop()
            if not isinstance(node, Node):
                leaves.append(node)
                continue
            to = distances(query[None], node.points)[0][:, None]
            nearest = np.maximum(node.low - to, to - node.high).max(axis=0)
            farthest = (to + node.high).min(axis=0)
            slack = _SLACK * (length + node.norms[1]) + _SLACK
            with np.errstate(invalid="ignore"):  # children without rows have endless bounds
                # Squared distance = squared lengths - 2 * product.
                inner = length**2 + node.norms[0] ** 2 - 2 * high[:, None]
                outer = length**2 + node.norms[1] ** 2 - 2 * low[:, None]
                reached = (np.sqrt(np.maximum(outer, 0)) >= nearest - slack) & (np.sqrt(np.maximum(inner, 0)) <= farthest + slack)
                reached &= (outer >= -slack**2) & (low <= high)[:, None] & np.isfinite(node.norms[0])
            open_nodes.extend(child for child, fine in zip(node.children, reached.any(axis=0), strict=True) if fine)
        return leaves

"""A cover tree that finds the largest inner products within given limits, exactly.

Each vector gets one more component that brings all of them to the same length. They then lie on a
sphere, and larger inner products with an anchor mean smaller angles to it. A node of the tree
covers the vectors within some angle of its centre, so the anchor's angle to the centre bounds all
inner products below the node from both sides.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

FANOUT = 16  # children of a node: centres as far from one another as possible
LEAF = 256   # vectors that are compared one by one


@dataclass
class Node:
    centre: np.ndarray
    angle: float                 # the widest from the centre to a vector of the node
    rows: np.ndarray | None      # of a leaf
    children: list[Node] = field(default_factory=list)


class CoverTree:
    """The tree over ``vectors`` (a row each), whose values are whole numbers."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.length = float(np.sqrt(squares.max(initial=0)))
        extra = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))
        self._sphere = np.column_stack([self.vectors, extra]) / (self.length or 1)
        self.root = self._node(np.arange(len(vectors)), 0) if len(vectors) else None
        del self._sphere

    def _node(self, rows: np.ndarray, centre: int) -> Node:
        """A node over ``rows`` with one of them as its centre."""
        points = self._sphere[rows]
        cosine = points @ self._sphere[centre]
        node = Node(self.vectors[centre], float(np.arccos(np.clip(cosine.min(), -1, 1))), rows)
        if len(rows) <= LEAF or node.angle < 1e-6:
            return node
        # Each further centre is the vector farthest from those chosen: what they cover shrinks evenly.
        centres, nearest, of = [centre], cosine, np.zeros(len(rows), int)
        while len(centres) < FANOUT:
            centres.append(int(rows[nearest.argmin()]))
            cosine = points @ self._sphere[centres[-1]]
            closer = cosine > nearest
            of[closer] = len(centres) - 1
            nearest = np.maximum(nearest, cosine)
        sizes = np.bincount(of, minlength=len(centres))
        if sizes.max() <= 0.9 * len(rows):  # else the vectors are too alike or too scattered to part
            node.children = [self._node(rows[of == i], c) for i, c in enumerate(centres) if sizes[i]]
            node.rows = None
        return node


class Search:
    """The best ``k`` vectors of a tree for each anchor and each of its windows.

    ``low`` and ``high`` (anchors x windows) limit the inner product, both included. ``allowed``
    tells for given anchors and vectors which pairs count. Higher products come first, then smaller
    ``ids``, which differ.
    """

    def __init__(self, tree: CoverTree, ids: np.ndarray, anchors: np.ndarray, low: np.ndarray,
                 high: np.ndarray, k: int, allowed: Callable[[np.ndarray, np.ndarray], np.ndarray]):
        self.tree, self.ids, self.anchors, self.k, self.allowed = tree, ids, anchors.astype(np.float64), k, allowed
        self.least, self.high = low.astype(np.float64), high.astype(np.float64)
        self.lengths = np.linalg.norm(self.anchors, axis=1) * tree.length
        self.rows = np.full((self.high.size, k), -1)
        self.products = np.zeros((self.high.size, k), np.int64)

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, window, row and inner product of all that were found."""
        if self.tree.root and len(self.anchors):
            # Each anchor's closest leaf comes first: it soon tells how good a match has to be.
            self._closest(self.tree.root, np.arange(len(self.anchors)))
            self._descend(self.tree.root, np.arange(len(self.anchors)))
        request, rank = np.nonzero(self.rows >= 0)
        anchor, window = np.divmod(request, self.high.shape[1])
        return anchor, window, self.rows[request, rank], self.products[request, rank]

    def _closest(self, node: Node, anchors: np.ndarray) -> None:
        if node.rows is not None:
            self._verify(node, anchors)
            return
        best = (self.anchors[anchors] @ np.stack([c.centre for c in node.children], 1)).argmax(1)
        for i, child in enumerate(node.children):
            if (best == i).any():
                self._closest(child, anchors[best == i])

    def _descend(self, node: Node, anchors: np.ndarray) -> None:
        """Visit a node with those anchors that may still find something below it."""
        lengths = self.lengths[anchors]
        angle = np.arccos(np.clip(self.anchors[anchors] @ node.centre / np.maximum(lengths, 1e-300), -1, 1))
        slack = 1e-6 * lengths + 1e-6
        most = lengths * np.cos(np.maximum(angle - node.angle, 0)) + slack
        fewest = lengths * np.cos(np.minimum(angle + node.angle, np.pi)) - slack
        anchors = anchors[((most[:, None] >= self.least[anchors]) & (fewest[:, None] <= self.high[anchors])).any(1)]
        if not len(anchors):
            return
        if node.rows is not None:
            self._verify(node, anchors)
            return
        near = self.anchors[anchors].mean(0)
        for child in sorted(node.children, key=lambda c: -float(near @ c.centre)):
            self._descend(child, anchors)

    def _verify(self, node: Node, anchors: np.ndarray) -> None:
        """Compare anchors with each vector of a leaf and keep the best so far."""
        products = np.rint(self.anchors[anchors] @ self.tree.vectors[node.rows].T)
        at, of = np.nonzero((products >= self.least[anchors].min(1)[:, None])
                            & (products <= self.high[anchors].max(1)[:, None]))
        counts = self.allowed(anchors[at], node.rows[of])
        at, of = at[counts], of[counts]
        product, row, anchor = products[at, of], node.rows[of], anchors[at]
        entry, window = np.nonzero((product[:, None] >= self.least[anchor]) & (product[:, None] <= self.high[anchor]))
        if not len(entry):
            return
        request = anchor[entry] * self.high.shape[1] + window
        touched = np.unique(request)
        old = np.repeat(touched, self.k)
        held = self.rows[touched].ravel() >= 0
        request = np.concatenate([request, old[held]])
        row = np.concatenate([row[entry], self.rows[touched].ravel()[held]])
        product = np.concatenate([product[entry].astype(np.int64), self.products[touched].ravel()[held]])
        order = np.lexsort((self.ids[row], -product, request))
        request, row, product = request[order], row[order], product[order]
        # A leaf may be visited twice.
        new = np.append(True, (np.diff(request) != 0) | (np.diff(row) != 0))
        request, row, product = request[new], row[new], product[new]
        rank = np.arange(len(request)) - np.searchsorted(request, request)
        best = rank < self.k
        self.rows[request[best], rank[best]] = row[best]
        self.products[request[best], rank[best]] = product[best]
        full = rank == self.k - 1
        self.least.flat[request[full]] = np.maximum(self.least.flat[request[full]], product[full])

"""Distributed kd-tree components: a global spatial partitioner and a per-task local tree."""

import numpy as np


class RegionPartitioner:
    """Spatial partitioner using the top `depth` levels of a kd-tree, split at sample medians.

    The regions cover the whole space, so even points far from the sample are assigned to one. The
    root is node 1, node `n` has children `2n` and `2n + 1`, and a region's id is its node number.
    """

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        self.depth = depth
        self._axis = np.zeros(1 << depth, np.intp)
        self._cut = np.zeros(1 << depth)
        self._high = np.full((2 << depth, sample.shape[1]), np.inf)
        self._low = -self._high
        node_points = {1: np.unique(sample, axis=0)}
        for node in range(1, 1 << depth):
            points = node_points.pop(node)
            left = 2 * node
            right = 2 * node + 1
            if len(points):
                self._axis[node] = points.var(axis=0).argmax()
                self._cut[node] = np.median(points[:, self._axis[node]])
            axis, split = self._axis[node], self._cut[node]
            self._low[[left, right]], self._high[[left, right]] = (
                self._low[node],
                self._high[node],
            )
            self._high[left, axis] = min(split, self._high[node, axis])
            self._low[right, axis] = max(split, self._low[node, axis])
            node_points[left], node_points[right] = (
                points[points[:, axis] < split],
                points[points[:, axis] >= split],
            )

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the region containing each point."""
        indices = np.arange(len(points))
        nodes = np.ones(len(points), np.int32)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[indices, self._axis[nodes]] >= self._cut[nodes])
        return nodes

    def within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find all regions within each point's squared search radius.

        Returns parallel arrays of point indices, in ascending order, and region ids.
        """
        indices = np.arange(len(points))
        nodes = np.ones(len(points), np.int32)
        for _ in range(self.depth):
            indices = indices.repeat(2)
            nodes = np.stack([2 * nodes, 2 * nodes + 1], axis=1).ravel()
            deltas = (
                points[indices].clip(self._low[nodes], self._high[nodes])
                - points[indices]
            )
            in_radius = (deltas**2).sum(1) <= squared_radii[indices]
            indices = indices[in_radius]
            nodes = nodes[in_radius]
        return indices, nodes


class KdTree:
    """Local kd-tree split at the median of the widest dimension into leaves with bounding boxes."""

    def __init__(self, points: np.ndarray, leaf_rows: int) -> None:
        self.points = points
        self.leaves = self._split(np.arange(len(points)), leaf_rows)

    def lower_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return the squared distance from each query to each leaf's bounding box."""
        boxes = (
            (self.points[leaf].min(0), self.points[leaf].max(0)) for leaf in self.leaves
        )
        return np.stack(
            [((queries.clip(*box) - queries) ** 2).sum(1) for box in boxes], axis=1
        )

    def distances(self, queries: np.ndarray, leaf_index: int) -> np.ndarray:
        """Return the squared distance from each query to each point in a leaf."""
        points = self.points[self.leaves[leaf_index]]
        return (
            (queries**2).sum(1)[:, None] + (points**2).sum(1) - 2 * queries @ points.T
        )

    def _split(self, indices: np.ndarray, leaf_rows: int) -> list[np.ndarray]:
        if len(indices) <= leaf_rows:
            return [indices]
        axis = np.ptp(self.points[indices], axis=0).argmax()
        mid = len(indices) // 2
        indices = indices[self.points[indices, axis].argpartition(mid)]
        return self._split(indices[:mid], leaf_rows) + self._split(
            indices[mid:], leaf_rows
        )

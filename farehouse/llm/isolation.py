"""An isolation forest (Liu, Ting and Zhou, 2008) for points in the unit hypercube.

Each tree randomly splits a small sample until every point is isolated. Points in sparse regions
end up near the root, so a short mean path length indicates an anomaly. In this variant, thresholds
are drawn from the node's full bounds rather than the sample's range. A forest fitted on inliers
therefore also isolates out-of-range points, even on features that are constant in training.
"""

from dataclasses import dataclass

import numpy as np

MAX_DEPTH = 16


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as flat node arrays. Values above a node's ``split`` go to its second child.

    A leaf's ``children`` point to itself, and its ``length`` is the path length of its points.
    """

    roots: np.ndarray
    feature: np.ndarray
    split: np.ndarray
    children: np.ndarray
    length: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, per_tree: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on a random sample of up to ``per_tree`` points."""
        rng = np.random.default_rng(seed)
        nodes = []

        def build_subtree(
            sample: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
        ) -> int:
            if len(sample) <= 1 or depth == MAX_DEPTH:
                nodes.append(
                    (
                        0,
                        0.0,
                        [len(nodes)] * 2,
                        depth + _average_path_length(len(sample) + 1),
                    )
                )
            else:
                feature = rng.integers(len(low))
                split = rng.uniform(low[feature], high[feature])
                is_above = sample[:, feature] > split
                is_split_feature = np.arange(len(low)) == feature
                children = [
                    build_subtree(
                        sample[~is_above],
                        low,
                        np.where(is_split_feature, split, high),
                        depth + 1,
                    ),
                    build_subtree(
                        sample[is_above],
                        np.where(is_split_feature, split, low),
                        high,
                        depth + 1,
                    ),
                ]
                nodes.append((feature, split, children, 0.0))
            return len(nodes) - 1

        bounds = np.zeros(points.shape[1]), np.ones(points.shape[1])
        roots = [
            build_subtree(rng.permutation(points)[:per_tree], *bounds, 0)
            for _ in range(trees)
        ]
        return cls(np.array(roots), *map(np.array, zip(*nodes)))

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return each point's mean path length across all trees."""
        node_ids = np.tile(self.roots, (len(points), 1))
        for _ in range(MAX_DEPTH):
            is_above = (
                np.take_along_axis(points, self.feature[node_ids], axis=1)
                > self.split[node_ids]
            )
            node_ids = self.children.take(2 * node_ids + is_above)
        return self.length[node_ids].mean(axis=1)


def _average_path_length(num_points: int) -> float:
    """Return the expected leaf depth in a random binary tree over ``num_points`` points."""
    return 2 * sum(1 / i for i in range(2, num_points + 1))

"""Trees of balls against a plain search, on made-up points."""

import numpy as np
import pytest

from basketlens.llm import metric_tree


@pytest.mark.parametrize("n", [1, 2, 30, 3000])
def test_points_go_to_their_nearest_entries(n):
    rng = np.random.default_rng(n)
    points = np.floor(rng.normal(size=(n, 5)) * rng.choice([3, 400], (n, 1)))
    points[n // 2:] = points[n // 2:][rng.integers(0, n - n // 2, n - n // 2)]  # repeated points
    points[:n // 4] = points[0]
    tree = metric_tree.build_tree(points)
    assert sorted(tree.order.tolist()) == list(range(n)) and (tree.points == points[tree.order]).all()
    assert (tree.sums[0] == points.sum(axis=0)).all() and tree.last[0] == n
    for m in (1, 7, 256):
        entries = points[rng.integers(0, n, m)] + rng.integers(-1, 2, (m, 5))
        want = ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
        got = np.full(n, -1)
        for ball, owner in metric_tree.share_out(tree, entries):
            first, last = tree.first[ball], tree.last[ball]
            assert (got[tree.order[first:last]] == -1).all()
            got[tree.order[first:last]] = owner
        assert (got == want).all()


def test_balls_far_from_other_entries_are_owned_whole():
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.integers(0, 20, (500, 3)) + 10_000 * i for i in range(4)]).astype(float)
    runs = list(metric_tree.share_out(metric_tree.build_tree(points), points[::500]))
    assert len(runs) < 40 and all(isinstance(owner, int) for _, owner in runs)

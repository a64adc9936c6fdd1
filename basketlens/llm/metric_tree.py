"""Trees of nested balls over points, built from the middle outwards.

The anchors of a set of points split it into about as many balls as each ball has
points. The balls are joined pairwise, the closest first, up to a single root, and
split the same way downwards. Each ball caches the number and the sum of its points.

``share_out`` assigns the points to their nearest entries of a codebook. It walks down
from the root with a list of entries per ball. A ball inherits the list of the
one around it and strikes those entries that lie farther than another from every
point inside. Once a single entry is left it owns the ball, whose points are then not
looked at.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Points of a ball that isn't split.
LEAF = 24


@dataclass
class Tree:
    """Balls in no particular order, the root first. ``points`` are sorted so that
    each ball holds those from ``first`` to ``last``; ``order`` gives their earlier
    places. ``children`` are -1 for a ball that isn't split."""

    points: np.ndarray
    order: np.ndarray
    first: np.ndarray
    last: np.ndarray
    children: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    sums: np.ndarray

    def inside(self, ball: int) -> np.ndarray:
        return self.points[self.first[ball]:self.last[ball]]


def anchor_balls(points: np.ndarray) -> list[np.ndarray]:
    """The points dealt to their nearest anchors. Each new anchor is the point
    farthest from its own; it takes only points that are closer to it, which no
    point can be that is within half the distance between both anchors."""
    anchors = [points[0]]
    far = np.sqrt(((points - anchors[0]) ** 2).sum(axis=1))
    owner = np.zeros(len(points), np.int64)
    for new in range(1, math.ceil(math.sqrt(len(points)))):
        at = int(far.argmax())
        if not far[at]:
            break
        gaps = np.sqrt(((np.array(anchors) - points[at]) ** 2).sum(axis=1))
        maybe = np.flatnonzero(2 * far >= gaps[owner])
        now = np.sqrt(((points[maybe] - points[at]) ** 2).sum(axis=1))
        closer = now < far[maybe]
        far[maybe[closer]], owner[maybe[closer]] = now[closer], new
        anchors.append(points[at])
    return [x for x in (np.flatnonzero(owner == i) for i in range(len(anchors))) if len(x)]


def _joined(balls: list, centres: np.ndarray, radii: np.ndarray) -> tuple:
    """One nested pair of all balls. Joins those first whose common ball is smallest."""
    balls, centres, radii = list(balls), centres.copy(), radii.copy()
    gaps = np.sqrt(((centres[:, None] - centres) ** 2).sum(axis=2))
    common = np.maximum((gaps + radii[:, None] + radii) / 2, np.maximum(radii[:, None], radii))
    np.fill_diagonal(common, np.inf)
    for _ in range(len(balls) - 1):
        a, b = divmod(int(common.argmin()), len(balls))
        radius, gap = common[a, b], np.sqrt(((centres[a] - centres[b]) ** 2).sum())
        if gap:
            centres[a] += (centres[b] - centres[a]) * min(1.0, max(0.0, radius - radii[a]) / gap)
        balls[a], radii[a] = (balls[a], balls[b]), radius
        gaps = np.sqrt(((centres - centres[a]) ** 2).sum(axis=1))
        gone = np.isinf(common[a]) & (np.arange(len(balls)) != a)
        common[a] = common[:, a] = np.where(gone, np.inf, np.maximum((gaps + radii + radius) / 2, np.maximum(radii, radius)))
        common[a, a] = np.inf
        common[b] = common[:, b] = np.inf
    return balls[a]


def _nested(points: np.ndarray, members: np.ndarray):
    """Pairs within pairs of member arrays."""
    own = points[members]
    if len(members) <= LEAF or (own == own[0]).all():
        return members
    parts = anchor_balls(own)
    centres = np.array([own[x].mean(axis=0) for x in parts])
    radii = np.array([np.sqrt(((own[x] - c) ** 2).sum(axis=1).max()) for x, c in zip(parts, centres)])
    return _joined([_nested(points, members[x]) for x in parts], centres, radii)


def build_tree(points: np.ndarray) -> Tree:
    """``points`` hold whole numbers, one row each, at least one row."""
    spans, order, open_ = [], [], [(_nested(points, np.arange(len(points))), -1, 0)]
    while open_:  # a ball's points follow each other once its pairs are visited in depth
        ball, parent, side = open_.pop()
        here = len(spans)
        spans.append([len(order), 0, -1, -1])
        if parent >= 0:
            spans[parent][2 + side] = here
        if isinstance(ball, tuple):
            open_ += [(ball[1], here, 1), (ball[0], here, 0)]
        else:
            order.extend(ball.tolist())
            spans[here][1] = len(order)
    for here in reversed(range(len(spans))):  # children come after their parent
        if spans[here][3] >= 0:
            spans[here][1] = spans[spans[here][3]][1]
    table, order = np.array(spans), np.array(order)
    first, last, points = table[:, 0], table[:, 1], points[order]
    upto = np.concatenate([np.zeros((1, points.shape[1])), np.cumsum(points, axis=0)])
    sums = upto[last] - upto[first]
    centre = sums / (last - first)[:, None]
    radius = np.array([np.sqrt(((points[a:b] - c) ** 2).sum(axis=1).max()) for a, b, c in zip(first, last, centre)])
    return Tree(points, order, first, last, table[:, 2:], centre, radius, sums)


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances, exact for whole numbers."""
    return (points**2).sum(axis=1)[:, None] - 2 * points @ entries.T + (entries**2).sum(axis=1)


def share_out(tree: Tree, entries: np.ndarray) -> Iterator[tuple[int, np.ndarray | int]]:
    """(ball, owner): balls with the index of the entry that is nearest to all their
    points, or with an array of one index per point. Ties go to the smaller index.
    Every point is in exactly one of these balls."""
    left = np.sort(np.unique(entries, axis=0, return_index=True)[1])  # of equal entries only the first owns points
    apart = np.sqrt(np.maximum(0, _distances(entries, entries)))
    slack = 1e-9 * (1 + (tree.points**2).sum(axis=1).max() + (entries**2).sum(axis=1).max())  # more than the rounding errors
    balls, lists, sizes = np.zeros(1, np.int64), left, np.array([len(left)])
    while len(balls):
        owner, starts = np.repeat(np.arange(len(balls)), sizes), np.cumsum(sizes) - sizes
        near = _distances(tree.centre[balls], entries)[owner, lists]
        nearest = np.minimum.reduceat(near, starts)
        ties = np.flatnonzero(near == nearest[owner])
        best = np.empty(len(balls), np.int64)
        best[owner[ties]] = lists[ties]
        reach = 2 * tree.radius[balls][owner] * apart[lists, best[owner]]
        kept = near - nearest[owner] <= reach + slack
        lists, owner = lists[kept], owner[kept]
        sizes = np.bincount(owner, minlength=len(balls))
        starts = np.cumsum(sizes) - sizes
        owned, split = sizes == 1, tree.children[balls, 0] >= 0
        for ball, at in zip(balls[owned], starts[owned]):
            yield int(ball), int(lists[at])
        ends = ~owned & ~split
        for ball, at, n in zip(balls[ends], starts[ends], sizes[ends]):
            left = lists[at:at + n]
            yield int(ball), left[_distances(tree.inside(ball), entries[left]).argmin(axis=1)]
        down = ~owned & split
        lists = np.tile(lists[down[owner]], 2)
        balls, sizes = tree.children[balls[down]].T.ravel(), np.tile(sizes[down], 2)

"""A hierarchical navigable small-world graph over one shard of unit vectors.

Points are drawn into layers, each much smaller than the one below.  A search walks from the top
layer down, keeping a beam of the best points of each layer.  Points are inserted and searched in
blocks, so that the work is done by array operations.
"""

from __future__ import annotations

import numpy as np

LINKS = 12        # links a point takes when inserted; it may hold twice as many
BUILD_BEAM = 48
FIRST = 256       # points of a layer that are linked by comparing all of them
STAMPS = 2**24    # cells of the table of visited points


def choose_links(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Of each row's candidates up to ``most``: first those nearer to the row than to any chosen one, then the nearest.

    Missing candidates are -1 with a similarity of minus infinity.
    """
    order = np.argsort(-near, 1)[:, :3 * most]
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    own = vectors[ids]
    between = own @ own.transpose(0, 2, 1)
    blocked, spread = np.full(near.shape, -np.inf, np.float32), np.zeros(near.shape, bool)
    for c in range(ids.shape[1]):
        spread[:, c] = (near[:, c] > blocked[:, c]) & (ids[:, c] >= 0) & (spread.sum(1) < most)
        blocked = np.where(spread[:, c, None], np.maximum(blocked, between[:, c]), blocked)
    rank = np.where(ids < 0, 2, np.where(spread, 0, 1))
    first = np.argsort(rank, 1, kind="stable")[:, :most]
    return np.take_along_axis(ids, first, 1)


class SmallWorld:
    def __init__(self, vectors: np.ndarray, seed: int = 1) -> None:
        random = np.random.default_rng(seed)
        height = (-np.log(1 - random.random(len(vectors))) / np.log(LINKS)).astype(int)
        self.order = np.argsort(-height, kind="stable")  # points of upper layers come first
        self.vectors = np.ascontiguousarray(vectors[self.order], np.float32)
        sizes = [int((height >= level).sum()) for level in range(height.max(initial=0) + 1)]
        self.layers: list[np.ndarray] = []  # from the top
        for size in reversed(sizes):
            self._add_layer(size)

    def _add_layer(self, size: int) -> None:
        above = list(self.layers)
        links = np.full((size, 2 * LINKS), -1, np.int32)
        self.layers.append(links)
        done = 0
        while done < size:
            new = np.arange(done, min(size, max(FIRST, 2 * done), done + 2_048))
            own = self.vectors[new]
            among = own @ own.T
            np.fill_diagonal(among, -np.inf)
            top = np.argsort(-among, 1)[:, :BUILD_BEAM]
            ids, near = new[top], np.take_along_axis(among, top, 1)
            ids = np.where(np.isinf(near), -1, ids)
            if done:
                start = self._descend(own, above)
                start = np.where(start < done, start, 0)
                found, close = self._beam(links, own, start, BUILD_BEAM)
                ids, near = np.concatenate([found, ids], 1), np.concatenate([close, near], 1)
            chosen = choose_links(self.vectors, ids, near, LINKS)
            links[new, :chosen.shape[1]] = chosen
            self._link_back(links, np.repeat(new, chosen.shape[1]), chosen.ravel())
            done = int(new[-1]) + 1

    def _link_back(self, links: np.ndarray, source: np.ndarray, target: np.ndarray) -> None:
        """Links each target to its source as well; targets with too many links choose anew."""
        source, target = source[target >= 0], target[target >= 0]
        near = np.einsum("kd,kd->k", self.vectors[source], self.vectors[target])
        order = np.lexsort((-near, target))
        source, target = source[order], target[order]
        points, first, count = np.unique(target, return_index=True, return_counts=True)
        rank = np.arange(len(target)) - np.repeat(first, count)
        fits = rank < 2 * LINKS
        extra = np.full((len(points), 2 * LINKS), -1)
        extra[np.repeat(np.arange(len(points)), count)[fits], rank[fits]] = source[fits]
        for part in np.array_split(np.arange(len(points)), len(points) // 2_048 + 1):
            both = np.concatenate([links[points[part]], extra[part]], 1)
            both = np.sort(both, 1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
            near = np.einsum("pcd,pd->pc", self.vectors[both], self.vectors[points[part]])
            chosen = choose_links(self.vectors, both, np.where(both < 0, -np.inf, near), 2 * LINKS)
            links[points[part], :] = -1
            links[points[part], :chosen.shape[1]] = chosen

    def _descend(self, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        at = np.zeros((len(queries), 1), int)
        for links in layers:
            at = self._beam(links, queries, at, 4)[0]
            at = np.where(at < 0, 0, at)
        return at

    def _beam(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` best points found for each query, with their similarities; -1 where there are fewer."""
        rows = max(1, STAMPS // len(links))
        parts = [self._walk(links, queries[k:k + rows], start[k:k + rows], width) for k in range(0, len(queries), rows)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _walk(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        stamp = np.full((len(queries), len(links)), -1, np.int32)
        ids = np.full((len(queries), width), -1)
        near = np.full((len(queries), width), -np.inf, np.float32)
        open_ = np.zeros((len(queries), width), bool)
        live, fresh = np.arange(len(queries)), start
        while len(live):
            row, place = np.repeat(live, fresh.shape[1]), np.tile(np.arange(fresh.shape[1]), len(live))
            flat = fresh.ravel()
            new = (flat >= 0) & (stamp[row, flat] < 0)
            stamp[row[new], flat[new]] = place[new]
            new[new] = stamp[row[new], flat[new]] == place[new]  # a point met twice in this step counts once
            close = np.full(len(flat), -np.inf, np.float32)
            close[new] = np.einsum("kd,kd->k", self.vectors[flat[new]], queries[row[new]])
            new = new.reshape(fresh.shape)
            all_near = np.concatenate([near[live], close.reshape(fresh.shape)], 1)
            best = np.argpartition(-all_near, width - 1, 1)[:, :width]
            near[live] = np.take_along_axis(all_near, best, 1)
            ids[live] = np.take_along_axis(np.concatenate([ids[live], np.where(new, fresh, -1)], 1), best, 1)
            open_[live] = np.take_along_axis(np.concatenate([open_[live], new], 1), best, 1)
            live = live[open_[live].any(1)]
            waiting = np.where(open_[live], near[live], -np.inf)
            many = min(4, width)
            pick = np.argpartition(-waiting, many - 1, 1)[:, :many]
            ready = np.take_along_axis(open_[live], pick, 1)
            open_[live[:, None], pick] = False
            at = np.where(ready, np.take_along_axis(ids[live], pick, 1), -1)
            fresh = np.where(at[:, :, None] >= 0, links[at], -1).reshape(len(live), many * links.shape[1])
        return ids, near

    def within(self, queries: np.ndarray, least: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, point) at least ``least`` alike.  A beam full of such points is doubled until it is not."""
        queries = np.asarray(queries, np.float32)
        start = self._descend(queries, self.layers[:-1])
        left, pairs = np.arange(len(queries)), []
        while len(left):
            ids, near = self._beam(self.layers[-1], queries[left], start[left], min(width, len(self.vectors)))
            full = (near >= least).all(1) & (width < len(self.vectors))
            row, column = np.nonzero((near >= least) & ~full[:, None])
            pairs.append((left[row], self.order[ids[row, column]]))
            left, width = left[full], 2 * width
        return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])

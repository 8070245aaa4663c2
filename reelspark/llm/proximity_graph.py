"""A directed proximity graph over the vectors of one shard.

Vectors are inserted in growing batches.  A greedy search of the graph built so
far proposes neighbours for each new vector, and relaxed distance pruning keeps
a few edges that lead in different directions.  All searches of a batch advance
together, so that the work is array arithmetic.
"""

from __future__ import annotations

import numpy as np

SEARCHES = 512  # searches that advance together
STARTS = 32
PAIRS = 4_000_000  # distances between candidates that are held at once


class Graph:
    """Vectors, their out-edges (row numbers, -1 for none), and where searches start.

    Searches use float32 copies, moved to their centre and scaled, so that
    neither large values nor a common offset cost precision.
    """

    def __init__(self, exact: np.ndarray, edges: np.ndarray, starts: np.ndarray):
        self.exact, self.edges, self.starts = exact, edges, starts
        self.scale = float(np.abs(exact).max(initial=0)) or 1.0
        self.centre = (exact / self.scale).mean(axis=0)
        self.vectors = self._placed(exact)
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)

    def _placed(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors / self.scale - self.centre).astype(np.float32)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Row numbers of the ``beam`` nearest found of each query, nearest first, -1 for none.

        All rows are found if there are no more than ``beam``.
        """
        placed = self._placed(queries)
        parts = [placed[at : at + SEARCHES] for at in range(0, len(placed), SEARCHES)]
        return np.concatenate([_beam_search(self, q, beam)[0] for q in parts])


def _beam_search(graph: Graph, queries: np.ndarray, beam: int, width: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Best rows found, and every row whose edges were followed.

    Each step follows the edges of the ``width`` nearest rows in each query's
    beam that it has not followed yet.  Distances are squared, less the
    query's own square.
    """
    vectors, squares, edges, starts, n_queries = graph.vectors, graph.squares, graph.edges, graph.starts, len(queries)
    seen = np.zeros((n_queries, len(vectors)), np.int32)
    best = np.full((n_queries, beam), -1, np.int64)
    distance = np.full((n_queries, beam), np.inf, np.float32)
    followed = np.ones((n_queries, beam), bool)
    path = []
    query, row = np.repeat(np.arange(n_queries), len(starts)), np.tile(starts, n_queries)
    while len(row):
        # Of rows reached twice in a step, one stays.
        turn = np.arange(1, len(row) + 1, dtype=np.int32)
        fresh = seen[query, row] == 0
        query, row, turn = query[fresh], row[fresh], turn[fresh]
        seen[query, row] = turn
        once = seen[query, row] == turn
        query, row = query[once], row[once]
        near = squares[row] - 2 * np.einsum("ij,ij->i", vectors[row], queries[query])
        better = near < distance[query, -1]
        query, row, near = query[better], row[better], near[better]
        if len(row):
            counts = np.bincount(query, minlength=n_queries)
            place = beam + np.arange(len(query)) - np.repeat(np.cumsum(counts) - counts, counts)
            size = beam + counts.max()
            rows, distances, done = np.full((n_queries, size), -1, np.int64), np.full((n_queries, size), np.inf, np.float32), np.ones((n_queries, size), bool)
            rows[:, :beam], distances[:, :beam], done[:, :beam] = best, distance, followed
            rows[query, place], distances[query, place], done[query, place] = row, near, False
            order = np.argsort(distances, axis=1, kind="stable")[:, :beam]
            best, distance, followed = (np.take_along_axis(x, order, axis=1) for x in (rows, distances, done))
        ahead = ~followed
        ahead &= np.cumsum(ahead, axis=1) <= width
        query, place = np.nonzero(ahead)
        followed |= ahead
        row = best[query, place]
        path.append((query, row))
        query, row = np.repeat(query, edges.shape[1]), edges[row].ravel()
        query, row = query[row >= 0], row[row >= 0]
    query, row = (np.concatenate(x) for x in zip(*path))
    order = np.argsort(query, kind="stable")
    return best, _padded(query[order], row[order], n_queries)


def _padded(group: np.ndarray, value: np.ndarray, n_groups: int) -> np.ndarray:
    """One row of values per group, padded with -1; ``group`` is ascending."""
    counts = np.bincount(group, minlength=n_groups)
    out = np.full((n_groups, max(1, counts.max(initial=0))), -1, np.int64)
    out[group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)] = value
    return out


def _prune(vectors: np.ndarray, rows: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` edges for each of ``rows``.

    The nearest candidate is kept each time, passing over those that a kept
    edge already leads to: it is nearer to them than the row is.  If edges are
    left over, the rule is relaxed: the edge must be nearer by a fifth.
    """
    at_once = max(1, PAIRS // candidates.shape[1] ** 2)
    parts = [_prune_part(vectors, rows[at : at + at_once], candidates[at : at + at_once], degree) for at in range(0, len(rows), at_once)]
    return np.concatenate(parts) if parts else np.empty((0, degree), np.int64)


def _prune_part(vectors: np.ndarray, rows: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    theirs = vectors[candidates]
    squares = np.einsum("ijk,ijk->ij", theirs, theirs)
    between = squares[:, :, None] + squares[:, None] - 2 * theirs @ theirs.transpose(0, 2, 1)
    theirs -= vectors[rows][:, None]
    far = np.einsum("ijk,ijk->ij", theirs, theirs)
    far[(candidates < 0) | (candidates == rows[:, None])] = np.inf
    every, used, out = np.arange(len(rows)), np.zeros(len(rows), np.int64), np.full((len(rows), degree), -1, np.int64)
    covered = np.full(far.shape, np.inf, np.float32)  # distance to the nearest kept edge
    for slack in (1.0, 1.2):
        left = np.where(slack**2 * covered > far, far, np.inf)
        while True:
            pick = left.argmin(axis=1)
            some = np.flatnonzero((left[every, pick] < np.inf) & (used < degree))
            if not len(some):
                break
            pick = pick[some]
            out[some, used[some]] = candidates[some, pick]
            used[some] += 1
            covered[some] = np.minimum(covered[some], between[some, pick])
            covered[some, pick] = -np.inf
            left[some] = np.where(slack**2 * covered[some] > far[some], left[some], np.inf)
    return out


def _unreached(edges: np.ndarray, starts: np.ndarray) -> np.ndarray:
    reached = np.zeros(len(edges), bool)
    now = starts
    while len(now):
        reached[now] = True
        now = np.unique(edges[now])
        now = now[now >= 0]
        now = now[~reached[now]]
    return np.flatnonzero(~reached)


def build(exact: np.ndarray, degree: int = 32, beam: int = 64) -> Graph:
    """The graph of distinct vectors; every row can be reached from a start.

    The same vectors in the same order always give the same graph.
    """
    n = len(exact)
    edges = np.full((n, degree), -1, np.int32)
    graph = Graph(exact, edges, np.zeros(1, np.int64))
    vectors, middle = graph.vectors, int(graph.squares.argmin())
    order = np.random.default_rng(0).permutation(n)
    order = np.concatenate([[middle], order[order != middle]])
    graph.starts = order[:1]
    at = 1
    while at < n:
        new = order[at : at + min(at, SEARCHES)]
        at += len(new)
        edges[new] = _prune(vectors, new, _beam_search(graph, vectors[new], beam)[1], degree)
        # Each new edge also asks for the way back; rows with too many edges then are pruned again.
        source, target = np.repeat(new, degree), edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        rows, group = np.unique(target[by_target], return_inverse=True)
        asked = np.concatenate([edges[rows], _padded(group, source[by_target], len(rows))], axis=1)
        full = (asked >= 0).sum(axis=1) > degree
        edges[rows[~full]] = np.take_along_axis(asked[~full], np.argsort(asked[~full] < 0, axis=1, kind="stable")[:, :degree], axis=1)
        few = np.argsort((asked[full] >= 0).sum(axis=1), kind="stable")
        for part in np.array_split(np.flatnonzero(full)[few], -(-len(few) // 64) or 1):
            packed = -np.sort(-asked[part], axis=1)
            edges[rows[part]] = _prune(vectors, rows[part], packed[:, : (packed >= 0).sum(axis=1).max(initial=1)], degree)
    # Several starts keep a search from staying inside one dense cluster.
    graph.starts = order[:STARTS]
    while len(lost := _unreached(edges, graph.starts)):
        graph.starts = np.append(graph.starts, lost[0])
    return graph

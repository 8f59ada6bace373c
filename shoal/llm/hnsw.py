"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard of vectors.

Vectors arrive in random order and each layer holds a prefix of them, so node 0 is the entry point. Queries and inserts
are batched for NumPy vectorization. Nodes inserted in the same batch may also link to each other.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Number of links per new node, and the size ratio between adjacent layers.
DEGREE = 16
BUILD_BEAM = 48
QUERY_BATCH_SIZE = 256
NO_NODE = -1
_EXPANSIONS_PER_STEP = 4


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, so squares cannot overflow and cosine similarities stay bit-identical."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def cosine_similarities(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities between queries and vectors in double precision."""
    return (
        queries
        @ vectors.T
        / np.outer(np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1))
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalize each vector to unit length."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class Hnsw:
    """An HNSW index: vectors from ``rescale_vectors`` and a matrix of adjacency lists per layer, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Hnsw":
        """Build the graph. Requires at least one vector."""
        sizes = [len(vectors)]
        while sizes[-1] >= 2 * DEGREE:
            sizes.append(sizes[-1] // DEGREE)
        graph = cls(
            vectors, [np.full((size, 2 * DEGREE), NO_NODE, np.int32) for size in sizes]
        )
        for start in range(0, len(vectors), QUERY_BATCH_SIZE):
            graph._insert(np.arange(start, min(start + QUERY_BATCH_SIZE, len(vectors))))
        return graph

    def within(
        self,
        queries: np.ndarray,
        threshold: float,
        beam: int,
        self_nodes: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return a mask per query of nodes with verified cosine similarity >= ``threshold``, excluding ``self_nodes``.

        Beam search locates the query's neighbourhood. The search then expands along links while similarity stays
        high, so a cluster of near-duplicates is found in full even with a narrow beam. A beam as wide as the graph
        makes the search exhaustive.
        """
        expand_threshold = 2 * threshold - 1 - 1e-4
        matches, reached, visited = np.zeros((3, len(self.vectors), len(queries)), bool)
        if self_nodes is not None:
            visited[self_nodes, np.arange(len(self_nodes))] = True
        if beam >= len(self.vectors):
            reached[:] = True
        else:
            nodes, scores = self._descend(
                normalize_vectors(queries).astype(np.float32), beam, wide_layers=1
            )[0]
            reached[
                nodes[scores >= expand_threshold],
                np.nonzero(scores >= expand_threshold)[0],
            ] = True

        while len(
            frontier := np.flatnonzero((is_new := reached & ~visited).any(axis=1))
        ):
            visited |= reached
            exact_scores = np.where(
                is_new[frontier],
                cosine_similarities(self.vectors[frontier], queries),
                -np.inf,
            )
            matches[frontier] |= exact_scores >= threshold
            reached = self._spread(frontier, exact_scores >= expand_threshold)
        return matches.T

    def _spread(self, nodes: np.ndarray, flags: np.ndarray) -> np.ndarray:
        """Propagate each node's per-query flags along its incoming and outgoing links."""
        links = self.layers[0]
        packed = np.packbits(flags, axis=1)
        node_flags, propagated = np.zeros(
            (2, len(links) + 1, packed.shape[1]), np.uint8
        )
        node_flags[nodes] = packed
        is_flagged = node_flags.any(axis=1)
        sources = np.flatnonzero(is_flagged)
        predecessors = np.flatnonzero(is_flagged[links].any(axis=1))
        propagated[predecessors] = np.bitwise_or.reduce(
            node_flags[links[predecessors]], axis=1
        )
        np.bitwise_or.at(propagated, links[sources], node_flags[sources, None])
        return np.unpackbits(propagated[:-1], axis=1, count=flags.shape[1]).view(bool)

    @cached_property
    def _units(self) -> np.ndarray:
        return normalize_vectors(self.vectors).astype(np.float32)

    def _descend(
        self, queries: np.ndarray, beam: int, wide_layers: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each query's best nodes and scores per layer. The search is greedy above the lowest ``wide_layers``."""
        best = (np.zeros((len(queries), 1), np.int32), queries @ self._units[:1].T)
        results = []
        for level in reversed(range(len(self.layers))):
            best = self._search_layer(
                self.layers[level], queries, *best, beam if level < wide_layers else 1
            )
            results.insert(0, best)
        return results

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        nodes: np.ndarray,
        scores: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer until each query's top ``beam`` nodes have all been expanded."""
        padding = (0, 0), (0, beam - nodes.shape[1])
        nodes = np.pad(nodes, padding, constant_values=NO_NODE)
        scores = np.pad(scores, padding, constant_values=-np.inf)
        is_open = nodes != NO_NODE
        visited = np.zeros((len(queries), len(links) + 1), bool)
        np.put_along_axis(visited, nodes, True, axis=1)
        visited[:, NO_NODE] = True

        while len(active := np.flatnonzero(is_open.any(axis=1))):
            candidates = []
            for _ in range(min(_EXPANSIONS_PER_STEP, beam)):
                slot = is_open[active].argmax(axis=1)
                is_open[active, slot] = False
                neighbours = links[nodes[active, slot]]
                candidates.append(
                    np.where(visited[active[:, None], neighbours], NO_NODE, neighbours)
                )
                visited[active[:, None], neighbours] = True
            candidates = np.hstack(candidates)
            is_new = candidates != NO_NODE
            new_scores = np.full(candidates.shape, -np.inf, np.float32)
            for row, (query, mask) in enumerate(zip(queries[active], is_new)):
                new_scores[row, mask] = (
                    self._units.take(candidates[row, mask], axis=0) @ query
                )

            order = np.argsort(-np.hstack([scores[active], new_scores]), axis=1)[
                :, :beam
            ]
            for current, new in (
                (nodes, candidates),
                (scores, new_scores),
                (is_open, is_new),
            ):
                current[active] = np.take_along_axis(
                    np.hstack([current[active], new]), order, axis=1
                )
        return nodes, scores

    def _insert(self, batch: np.ndarray) -> None:
        target_layers = [links for links in self.layers if batch[0] < len(links)]
        search_results = (
            self._descend(self._units[batch], BUILD_BEAM, len(target_layers))
            if batch[0]
            else []
        )
        for level, links in enumerate(target_layers):
            new_nodes = batch[batch < len(links)]
            similarities = self._units[new_nodes] @ self._units[new_nodes].T
            np.fill_diagonal(similarities, -np.inf)
            candidates = new_nodes[
                np.argsort(-similarities, axis=1)[:, : min(DEGREE, len(new_nodes) - 1)]
            ]
            if search_results:
                candidates = np.hstack(
                    [search_results[level][0][: len(new_nodes)], candidates]
                )
            neighbours = self._select(new_nodes, candidates, DEGREE)
            links[new_nodes, : neighbours.shape[1]] = neighbours
            self._link_back(links, new_nodes)

    def _link_back(self, links: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse links for the new nodes, pruning overflowing adjacency lists to leave spare capacity."""
        rows, cols = np.nonzero(links[new_nodes] != NO_NODE)
        sources = new_nodes[rows]
        targets = links[new_nodes[rows], cols]
        missing = np.flatnonzero(~(links[targets] == sources[:, None]).any(axis=1))
        missing = missing[np.argsort(targets[missing], kind="stable")]
        affected, offsets, row = np.unique(
            targets[missing], return_index=True, return_inverse=True
        )
        slot = (
            (links[affected] != NO_NODE).sum(axis=1)[row]
            + np.arange(len(row))
            - offsets[row]
        )

        width = links.shape[1]
        adjacency = np.pad(
            links[affected], ((0, 0), (0, width)), constant_values=NO_NODE
        )
        adjacency[row, slot.clip(max=2 * width - 1)] = sources[missing]
        overflows = adjacency[:, width] != NO_NODE
        pruned = self._select(affected[overflows], adjacency[overflows], width * 3 // 4)
        adjacency[overflows] = np.pad(
            pruned, ((0, 0), (0, 2 * width - pruned.shape[1])), constant_values=NO_NODE
        )
        links[affected] = adjacency[:, :width]

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, n_links: int
    ) -> np.ndarray:
        """Select candidates closer to the node than to any selected neighbour, then fill up with the nearest others."""
        scores = np.einsum("nd,ncd->nc", self._units[nodes], self._units[candidates])
        order = np.argsort(np.where(candidates == NO_NODE, np.inf, -scores), axis=1)
        candidates, scores = (
            np.take_along_axis(values, order, axis=1) for values in (candidates, scores)
        )
        vectors = self._units[candidates]
        dominates = np.triu(vectors @ vectors.transpose(0, 2, 1) > scores[:, None], 1)
        is_pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1]):
            is_pruned |= dominates[:, rank] & ~is_pruned[:, rank, None]
        return np.take_along_axis(
            candidates,
            np.argsort(is_pruned, axis=1, kind="stable")[:, :n_links],
            axis=1,
        )

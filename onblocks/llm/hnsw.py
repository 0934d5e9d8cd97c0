"""Batched hierarchical navigable small world (HNSW) index for a single shard (Malkov and Yashunin, 2018)."""

from dataclasses import dataclass

import numpy as np

# Well above the rounding error of a float32 cosine similarity.
COSINE_TOLERANCE = 1e-4

_BATCH_SIZE = 256


@dataclass(frozen=True)
class HnswGraph:
    """Unit vectors and per-layer adjacency lists, ordered from the bottom layer up and padded with -1.

    Nodes are inserted in random order, so each upper layer simply holds a prefix of them. Node 0 is the entry point.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's `beam_width` approximate nearest nodes and their cosines, padded with -1 and -inf."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points, _ = self.search_layer(layer, queries, entry_points, 1)
        return self.search_layer(self.layers[0], queries, entry_points, beam_width)

    def search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search, expanding the nearest unexpanded node in each query's beam until none remain."""
        nodes = np.full((len(queries), beam_width), -1, np.int32)
        nodes[:, : entry_points.shape[1]] = entry_points
        cosines = self.cosines(queries, nodes)
        frontier = cosines.copy()
        active = np.arange(len(queries))
        # The extra column is the one indexed by the -1 padding.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = visited[active[:, None], nodes] = True
        while True:
            nearest = frontier[active].argmax(axis=1)
            has_unexpanded = frontier[active, nearest] > -np.inf
            active = active[has_unexpanded]
            nearest = nearest[has_unexpanded]
            if not len(active):
                return nodes, cosines
            frontier[active, nearest] = -np.inf
            neighbours = layer[nodes[active, nearest]]
            neighbours[visited[active[:, None], neighbours]] = -1
            visited[active[:, None], neighbours] = True
            neighbour_cosines = self.cosines(queries[active], neighbours)
            best = np.argpartition(
                -np.hstack([cosines[active], neighbour_cosines]), beam_width - 1, axis=1
            )[:, :beam_width]
            best += np.arange(len(active))[:, None] * (beam_width + neighbours.shape[1])
            for current, new in (
                (nodes, neighbours),
                (cosines, neighbour_cosines),
                (frontier, neighbour_cosines),
            ):
                current[active] = np.hstack([current[active], new]).take(best)

    def cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity between each query and every node in the matching row of `nodes`."""
        cosines = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        cosines[nodes < 0] = -np.inf
        return cosines


def build_graph(
    vectors: np.ndarray, threshold: float, degree: int, beam_width: int
) -> tuple[HnswGraph, np.ndarray, np.ndarray]:
    """Insert unit vectors in order, returning the graph and the node-to-row and row-to-node mappings.

    A vector whose cosine similarity to a node is at least `threshold` plus COSINE_TOLERANCE is assigned to that node
    instead of becoming a new one. Otherwise, a large group of near-duplicates would fill each other's neighbour lists
    and trap any search that reaches it.
    """
    sizes = [len(vectors)]
    while sizes[-1] > degree:
        sizes.append(sizes[-1] // degree)
    layers = [
        np.full((size, degree if level else 2 * degree), -1, np.int32)
        for level, size in enumerate(sizes)
    ]
    graph = HnswGraph(vectors.copy(), layers)
    leaders, row_to_node = [0], np.zeros(len(vectors), np.int64)
    for start in range(1, len(vectors), _BATCH_SIZE):
        batch = vectors[start : start + _BATCH_SIZE]
        n_nodes = len(leaders)
        nodes = np.zeros((len(batch), 1), np.int32)
        nearest_by_layer = []
        for layer in reversed(layers):
            nodes, cosines = graph.search_layer(
                layer, batch, nodes, beam_width if n_nodes < len(layer) else 1
            )
            nearest_by_layer.insert(0, nodes)

        node_ids = np.where(
            cosines.max(axis=1) >= threshold + COSINE_TOLERANCE,
            nodes[np.arange(len(batch)), cosines.argmax(axis=1)],
            -1,
        )
        batch_cosines, new_rows = batch @ batch.T, []
        for row in range(len(batch)):
            if node_ids[row] < 0:
                node_ids[
                    (node_ids < 0)
                    & (batch_cosines[row] >= threshold + COSINE_TOLERANCE)
                ] = node_ids[row] = n_nodes + len(new_rows)
                new_rows.append(row)
        row_to_node[start : start + _BATCH_SIZE] = node_ids
        leaders += [start + row for row in new_rows]
        graph.vectors[n_nodes : len(leaders)] = batch[new_rows]

        for layer, nodes in zip(layers, nearest_by_layer):
            if to_insert := new_rows[: max(0, len(layer) - n_nodes)]:
                # Vectors in the same batch cannot find each other through the graph yet, so compare them directly.
                batch_neighbours = np.argsort(
                    -batch_cosines[np.ix_(to_insert, to_insert)]
                    + 3 * np.eye(len(to_insert)),
                    axis=1,
                )
                candidates = np.hstack(
                    [
                        nodes[to_insert],
                        n_nodes
                        + batch_neighbours[:, : min(degree, len(to_insert) - 1)],
                    ]
                )
                _insert_nodes(
                    graph, layer, n_nodes + np.arange(len(to_insert)), candidates
                )
    return (
        HnswGraph(
            graph.vectors[: len(leaders)], [layer[: len(leaders)] for layer in layers]
        ),
        np.array(leaders),
        row_to_node,
    )


def _insert_nodes(
    graph: HnswGraph, layer: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> None:
    """Connect new nodes to their best candidates and add backlinks, pruning any neighbour lists that overflow."""
    _select_neighbours(graph, layer, nodes, candidates)
    sources = np.repeat(nodes, layer.shape[1] // 2)
    targets = layer[nodes, : layer.shape[1] // 2].reshape(-1)
    order = np.argsort(targets, kind="stable")[np.count_nonzero(targets < 0) :]
    targets, first_idx, row = np.unique(
        targets[order], return_index=True, return_inverse=True
    )
    column = np.arange(len(order)) - first_idx[row]
    backlinks = np.full((len(targets), column.max() + 1), -1, np.int32)
    backlinks[row, column] = sources[order]
    backlinks[(backlinks[:, :, None] == layer[targets][:, None, :]).any(axis=2)] = -1

    # Most nodes receive a single backlink. Batch by backlink count so that few are padded to the maximum width.
    n_backlinks = np.bincount(row)
    count_order = np.argsort(n_backlinks, kind="stable")
    for start in range(0, len(targets), _BATCH_SIZE):
        batch = count_order[start : start + _BATCH_SIZE]
        candidates = np.hstack(
            [layer[targets[batch]], backlinks[batch, : n_backlinks[batch[-1]]]]
        )
        _select_neighbours(graph, layer, targets[batch], candidates)


def _select_neighbours(
    graph: HnswGraph, layer: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> None:
    """Set each node's neighbours using the HNSW selection heuristic.

    Candidates are considered nearest first, and pruned if they are closer to an already selected neighbour than to the
    node. Pruned candidates fill any remaining slots.
    """
    cosines = graph.cosines(graph.vectors[nodes], candidates)
    order = np.argsort(-cosines, axis=1)
    candidates = np.take_along_axis(candidates, order, axis=1)
    cosines = np.take_along_axis(cosines, order, axis=1)
    vectors = graph.vectors.take(candidates, axis=0)
    occludes = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
    is_pruned = candidates < 0
    for rank in range(candidates.shape[1] - 1):
        is_pruned[:, rank + 1 :] |= (
            occludes[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
        )
    selected = np.argsort(is_pruned, axis=1, kind="stable")[:, : layer.shape[1]]
    layer[nodes, : selected.shape[1]] = np.take_along_axis(candidates, selected, axis=1)

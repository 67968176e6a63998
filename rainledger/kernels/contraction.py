"""Graph contraction: merge the nodes connected by the edges within one partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Limit the edge buffer by bytes, since node IDs vary in length. Contraction uses a few times this much memory.
MAX_BATCH_BYTES = 16 * 2**20


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    endpoints = (
        pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        .dictionary_encode()
        .chunks
    )
    node_ids = endpoints[-1].dictionary
    indices = np.concatenate([chunk.indices.to_numpy() for chunk in endpoints])
    priority = np.empty(len(node_ids), np.int64)
    priority[indices] = np.concatenate(
        [edges["a_priority"].to_numpy(), edges["b_priority"].to_numpy()]
    )
    priority_order = np.argsort(priority)
    src, dst = np.split(np.argsort(priority_order)[indices], 2)
    nodes = node_ids.take(priority_order)
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(_find_component_roots(src, dst, len(nodes)))}
    )


def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each ``node`` to a ``root``: the node with the lowest priority value in its local connected component."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= MAX_BATCH_BYTES:
            yield _contract_edges(pa.Table.from_batches(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _contract_edges(pa.Table.from_batches(buffer))

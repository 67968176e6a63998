"""Check that a task contracts any number of edges in bounded memory. The graph is synthetic."""

import pyarrow as pa

from rainledger.kernels.contraction import contract_edges


def test_memory_stays_bounded_with_long_node_ids():
    def make_star_batch(hub: int) -> pa.RecordBatch:
        endpoints = {"a": [hub] * 999, "b": list(range(hub + 1, hub + 1000))}
        padded_ids = {
            column: [str(node).zfill(500) for node in nodes]
            for column, nodes in endpoints.items()
        }
        return pa.record_batch(
            padded_ids
            | {f"{column}_priority": nodes for column, nodes in endpoints.items()}
        )

    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    roots = {}
    for batch in contract_edges(map(make_star_batch, range(0, 100_000, 1000))):
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
        roots.update(
            zip(*(map(int, batch[column].to_pylist()) for column in ("node", "root")))
        )
    assert roots == {node: node // 1000 * 1000 for node in range(100_000)}
    assert peak_bytes < 64 * 2**20

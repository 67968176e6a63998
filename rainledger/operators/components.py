"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from rainledger.kernels.contraction import contract_edges
from rainledger.operators.skew import disable_broadcast
from rainledger.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` on an edge (``a``, ``b``) with a representative node of its ``component``.

    In each iteration, every task contracts its local components to the root with the lowest priority.
    When tasks assign different roots to a node, those roots are linked, and the links form the next,
    smaller graph. Priorities are rehashed each time, so the graph shrinks by a constant factor regardless
    of its shape, and a chain of n nodes takes about log n iterations (Łącki, Mirrokni and Włodarczyk,
    2018). The edges of a high-degree node are split across tasks like any others.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    iteration_labels: list[DataFrame] = []
    while not iteration_labels or not edges.isEmpty():
        contracted = materialize(
            edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
            .hint("rebalance", "a")
            # Sort for determinism: a task retried after an executor loss must choose the same roots.
            .sortWithinPartitions("a", "b")
            .selectExpr(
                "*",
                *(
                    f"xxhash64({len(iteration_labels)}, {endpoint}) AS {endpoint}_priority"
                    for endpoint in "ab"
                ),
            )
            .mapInArrow(contract_edges, f"node {node_type}, root {node_type}")
            .groupBy("node")
            .agg(expr("sort_array(collect_set(root)) AS roots"))
        )
        iteration_labels.append(contracted.selectExpr("node", "roots[0] AS component"))
        edges = (
            contracted.filter("size(roots) > 1")
            .selectExpr("roots[0] AS a", "explode(slice(roots, 2, size(roots))) AS b")
            .distinct()
        )
    labels = iteration_labels.pop()
    for previous_labels in reversed(iteration_labels):
        labels = label_components(previous_labels.toDF("member", "node"), labels)
        labels = labels.selectExpr("member AS node", "component")
    return labels


def label_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    return rows.join(disable_broadcast(components), "node", "left").withColumn(
        "component", coalesce("component", "node")
    )

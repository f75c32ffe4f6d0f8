"""Connected components of a document graph, with most of the merging done locally within each partition."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkeep.operators.components import connected_components
from logkeep.operators.lookup import Lookup
from logkeep.session import materialize, materialize_and_measure

EDGES_PER_TASK = 500_000


def build_component_lookup(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> Lookup:
    """Map every ``node`` in the edges (``a``, ``b``) to its ``component``, identified by a representative node.

    Each task first reduces its own edges to star graphs. The distributed contraction, which takes several jobs
    per iteration, then only has to merge stars that share a node.
    """

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_task:
                yield _reduce_to_stars(pa.concat_batches(chunk))
                chunk = []
        if chunk:
            yield _reduce_to_stars(pa.concat_batches(chunk))

    edges, n_edges = materialize_and_measure(edges.select("a", "b"), F.count("*"))
    stars = edges.coalesce(n_edges // edges_per_task + 1).mapInArrow(
        reduce_partition, edges.schema
    )
    stars = materialize(stars.toDF("node", "centre"))
    min_centres = Lookup(
        stars.groupBy("node").agg(F.min("centre").alias("first")), ["node"]
    )
    components = Lookup(
        connected_components(
            min_centres.join(stars).selectExpr("first AS a", "centre AS b")
        ),
        ["node"],
    )
    assignments = components.join(min_centres.table.toDF("member", "node"))
    return Lookup(
        assignments.selectExpr(
            "member AS node", "coalesce(component, node) AS component"
        ),
        ["node"],
    )


def _reduce_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Link every node to its component's root using union-find: hook roots to lower roots, then compress paths."""
    nodes = pa.concat_arrays(edges.columns).dictionary_encode()
    endpoints = nodes.indices.to_numpy().reshape(2, -1)
    parents = np.arange(len(nodes.dictionary))
    while np.any(np.not_equal(*(roots := parents[endpoints]))):
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while np.any(parents != parents[parents]):
            parents = parents[parents]
    return pa.record_batch(
        [nodes.dictionary, nodes.dictionary.take(parents)], edges.schema.names
    )

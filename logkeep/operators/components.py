"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkeep.operators.lookup import Lookup
from logkeep.session import new_scratch_path
from logkeep.sources.hadoop import HadoopFolder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with its ``component``, identified by a representative node.

    Each iteration merges every node into its leader: the node with the lowest hash among itself and its
    neighbours. This shrinks the graph by a constant factor regardless of topology, so even a long chain
    converges in a logarithmic number of iterations. Nodes with only self-loops are omitted.
    """
    scratch = HadoopFolder(
        edges.sparkSession, new_scratch_path(edges.sparkSession, "edges")
    )
    steps = []
    edges = _checkpoint_to_files(_canonicalize_edges(edges), f"{scratch.uri}/steps/0")
    while not (
        leaders := Lookup(_select_leaders(edges, seed=len(steps)), ["node"])
    ).is_empty:
        steps.append(leaders.table)
        half_contracted = leaders.join(edges.toDF("node", "b"), "inner").selectExpr(
            "leader AS a", "b AS node"
        )
        contracted = leaders.join(half_contracted, "inner").selectExpr(
            "a", "leader AS b"
        )
        edges = _checkpoint_to_files(
            _canonicalize_edges(contracted), f"{scratch.uri}/steps/{len(steps)}"
        )
    scratch.delete("steps")

    # Propagate component labels back through the contractions, from the smallest graph to the original.
    components = leaders.table.selectExpr("node", "leader AS component")
    for step in reversed(steps):
        merged = Lookup(components.toDF("leader", "component"), ["leader"]).join(step)
        components = merged.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _checkpoint_to_files(edges: DataFrame, path: str) -> DataFrame:
    """Write edges to Parquet and read them back, so that Spark estimates their size from the files.

    A regular checkpoint would retain the upstream joins' size estimate, the product of their inputs' estimates.
    Its number of digits would triple on every iteration, until the estimate itself exhausted memory.
    """
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), name).alias("rank"), F.col(name).alias("node"))
        for name in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))

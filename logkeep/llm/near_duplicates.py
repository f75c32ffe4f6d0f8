"""Cluster near-duplicate documents using LSH banding of DartMinHash signatures.

Two texts share an edge if the Jaccard similarity of their count-weighted word shingles meets a threshold. A cluster
is a connected component of that graph. No step enumerates all pairs in a bucket, regardless of its size:

1. Exact duplicates collapse into one node. Nodes whose signatures match in a band share a bucket.
2. Each bucket member is compared with the most central member by exact similarity. This connects most of a cluster.
3. Buckets that still span several components are resolved by prefix filtering (Xiao et al., 2008), which
   generates only cross-component pairs that can meet the threshold, with no false negatives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkeep.llm.arrays import hash_combine, count_per_row, concat_ranges
from logkeep.llm.columns import (
    make_batch_udf,
    list_array,
    text_or_empty,
    with_struct_fields,
)
from logkeep.llm.dart_minhash import band_keys, dart_signatures
from logkeep.llm.links import build_component_lookup
from logkeep.llm.words import shingles
from logkeep.operators.lookup import Lookup
from logkeep.operators.ordered import top_per_group
from logkeep.session import materialize

# Even short texts generate about a thousand darts each, so signatures use smaller slices than other text UDFs.
_SIGNATURE_SLICE_BYTES = 1 << 17
# Subtracted from the threshold in filters, so that rounding error never drops a pair exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair exactly at the ``threshold`` shares no bucket with probability ``(1 - threshold**band_rows) ** bands``:
    6 in 100,000 by default, and 3 in 10 million at a similarity of 0.85. Differences in case and whitespace are
    ignored, and a text with fewer than ``shingle_words`` words is a single shingle.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6

    def buckets(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's LSH bucket keys, one per band."""
        shingle_counts = count_per_row(*shingles(texts.to_pylist(), self.shingle_words))
        keys = band_keys(
            dart_signatures(*shingle_counts, self.bands * self.band_rows), self.bands
        )
        return [list_array([self.bands] * len(texts), keys.ravel().view(np.int64))]

    def units(self, texts: pa.Array) -> list[pa.Array]:
        """Return one hash (unit) per shingle occurrence, so that set Jaccard on the units equals weighted Jaccard."""
        rows, hashes, counts = count_per_row(
            *shingles(texts.to_pylist(), self.shingle_words)
        )
        units = hash_combine(np.repeat(hashes, counts), concat_ranges(0, counts))
        return [list_array(np.bincount(rows, counts), units.view(np.int64))]

    def similarity(self, left: pa.Array, right: pa.Array) -> list[list[float]]:
        """Return the exact weighted Jaccard similarity of each pair of texts."""

        def jaccard(a: pa.ListScalar, b: pa.ListScalar) -> float:
            overlap = len(
                np.intersect1d(
                    a.values.to_numpy(), b.values.to_numpy(), assume_unique=True
                )
            )
            return overlap / (len(a) + len(b) - overlap)

        return [list(map(jaccard, *self.units(left), *self.units(right)))]


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the minimum id in its cluster) and ``class_size``.

    Texts are compared in full regardless of length. Null texts and texts with no words form one cluster, as do
    duplicate rows. ``class_id`` is null if all ids in the cluster are null. Other columns are ignored, and empty
    input yields empty output.
    """
    doc_nodes, clusters = _build_clusters(documents, config)
    return clusters.join(doc_nodes).select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, preserving all columns regardless of name. Unique documents are not shuffled.

    The row with the minimum ``doc_id`` is kept. Null ids sort last, and ties are broken by the text digest.
    """
    _, clusters = _build_clusters(documents, config)
    rows = documents.select(_node_id(), F.struct("*").alias("row"))
    canonical = top_per_group(
        clusters.join(rows, "inner"),
        ["component"],
        [F.asc_nulls_last("row.doc_id"), "node"],
        1,
    )
    return clusters.join(rows, "anti").select("row.*").union(canonical.select("row.*"))


def _node_id() -> Column:
    return F.unhex(F.md5(text_or_empty())).alias("node")


def _build_clusters(
    documents: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, Lookup]:
    """Return each row's ``doc_id`` and ``node``, and a node-to-cluster lookup for clusters with multiple rows."""
    buckets = make_batch_udf(
        "buckets array<long>", lambda: config.buckets, _SIGNATURE_SLICE_BYTES
    )(text_or_empty())
    doc_buckets = materialize(
        documents.select("doc_id", _node_id(), buckets["buckets"].alias("buckets"))
    )
    members = _bucket_members(doc_buckets)
    candidates = Lookup(members.select("node").distinct(), ["node"])
    texts = candidates.join(
        documents.select(_node_id(), text_or_empty().alias("text")), "semi"
    )
    texts = materialize(texts.distinct())

    initial_components = build_component_lookup(
        _verify_pairs(_centre_candidate_pairs(members), texts, config)
    )
    unresolved = materialize(
        texts.join(
            _find_unresolved_nodes(_with_component(members, initial_components)), "node"
        )
    )
    cross_edges = _verify_pairs(
        _prefix_filter_pairs(unresolved, config), unresolved, config
    )
    components = build_component_lookup(
        cross_edges.selectExpr("component_a AS a", "component_b AS b")
    )

    nodes = doc_buckets.groupBy("node").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("rows")
    )
    labels = _with_component(nodes, initial_components).selectExpr(
        "node AS own", "component AS node", "least", "rows"
    )
    nodes = materialize(
        _with_component(labels, components).selectExpr(
            "own AS node", "component", "least", "rows"
        )
    )
    clusters = nodes.groupBy("component").agg(
        F.min("least").alias("class_id"), F.sum("rows").alias("class_size")
    )
    dup_nodes = Lookup(clusters.filter("class_size > 1"), ["component"]).join(
        nodes.select("node", "component"), "inner"
    )
    return doc_buckets.drop("buckets"), Lookup(dup_nodes, ["node"])


def _with_component(df: DataFrame, components: Lookup) -> DataFrame:
    return components.join(df).withColumn("component", F.coalesce("component", "node"))


def _bucket_members(doc_buckets: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets. A node's ``centrality`` is the total size of its shared buckets."""
    entries = (
        doc_buckets.select("node", "buckets")
        .distinct()
        .select("node", F.explode("buckets").alias("bucket"))
    )
    shared_buckets = Lookup(
        entries.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    return materialize(
        shared_buckets.join(entries, "inner").select("bucket", "node", centrality)
    )


def _centre_candidate_pairs(members: DataFrame) -> DataFrame:
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("b")
    )
    return (
        Lookup(centres, ["bucket"])
        .join(members, "inner")
        .selectExpr("node AS a", "b")
        .filter("a <> b")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the candidate pairs (``a``, ``b``) whose exact similarity meets the threshold.

    The join key ``b`` can be heavily skewed. It is joined last, when row sizes already include the text of ``a``,
    so that adaptive query execution detects and splits the skewed partitions.
    """
    for side in "ab":
        pairs = pairs.join(
            texts.select(
                F.col("node").alias(side), F.col("text").alias(f"text_{side}")
            ),
            side,
        )
    similarity = make_batch_udf("similarity double", lambda: config.similarity)(
        "text_a", "text_b"
    )
    return (
        with_struct_fields(pairs, similarity)
        .filter(F.col("similarity") >= config.threshold)
        .drop("text_a", "text_b")
    )


def _find_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return the nodes of buckets that may contain a cross-component edge. Two-node buckets are already verified."""
    counts_by_bucket = members.groupBy("bucket", "component").count().groupBy("bucket")
    is_unresolved = ((F.sum("count") > 2) & (F.count("*") > 1)).alias("is_open")
    buckets = Lookup(counts_by_bucket.agg(is_unresolved).filter("is_open"), ["bucket"])
    return buckets.join(members, "semi").select("node", "component").distinct()


def _prefix_filter_pairs(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return every cross-component pair of nodes that could meet the threshold.

    With each text's units sorted by ascending frequency, the overlap of two texts is bounded by ``remain``, the
    number of units from their first common unit onwards. Only a text's prefix (its rarest units) leaves enough
    possible overlap, so only prefixes are joined.
    """
    threshold = config.threshold - _EPSILON
    node_units = with_struct_fields(
        nodes, make_batch_udf("units array<long>", lambda: config.units)("text")
    )
    units = node_units.select(
        "node",
        "component",
        F.size("units").alias("size"),
        F.explode("units").alias("unit"),
    )
    shared = Lookup(units.groupBy("unit").count().filter("count > 1"), ["unit"]).join(
        units, "inner"
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "unit")
    )
    prefixes = materialize(
        shared.withColumn("remain", max_overlap).filter(
            F.col("remain") >= threshold * F.col("size")
        )
    )

    def meets_threshold(overlap: Column, size_col: str, other_size_col: str) -> Column:
        return overlap * (1 + threshold) >= threshold * (
            F.col(size_col) + F.col(other_size_col)
        )

    # In any cross-component pair, at least one node is outside the component in which the unit is most frequent.
    per_component = prefixes.groupBy("unit", "component").agg(
        F.count("*").alias("nodes"), F.min("size").alias("size")
    )
    unit_stats = per_component.groupBy("unit").agg(
        F.max(F.struct("nodes", "component"))["component"].alias("main"),
        F.min("size").alias("least_size"),
        F.count("*").alias("components"),
    )
    entries = Lookup(unit_stats.filter("components > 1"), ["unit"]).join(
        prefixes, "inner"
    )
    probes = entries.filter(
        (F.col("component") != F.col("main"))
        & meets_threshold(F.col("remain"), "size", "least_size")
    )
    probes = probes.selectExpr(
        "unit",
        "node AS a",
        "component AS component_a",
        "size AS size_a",
        "remain AS remain_a",
    )
    return (
        Lookup(probes, ["unit"])
        .join(entries, "inner")
        .filter("component = main OR component > component_a")
        .filter(meets_threshold(F.least("remain", "remain_a"), "size", "size_a"))
        .selectExpr("a", "component_a", "node AS b", "component AS component_b")
        .distinct()
    )

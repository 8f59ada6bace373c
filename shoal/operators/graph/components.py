"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.functions.kernels import find_component_roots
from shoal.operators.joins import HOT_ROWS, hot_keys, salted_join
from shoal.storage.scratch import materialize, materialize_with_count

# Once contraction leaves at most this many edges, the remaining graph is processed in a single task.
REMAINDER_EDGES = 250_000


def connected_components(
    friend_lists: DataFrame, remainder_edges: int = REMAINDER_EDGES
) -> DataFrame:
    """Return the ``component`` and ``component_size`` of every ``user_id`` in the friend lists."""
    exploded = friend_lists.select(
        "user_id", F.explode_outer("friends").alias("friend_id")
    )
    # Add a self-loop for users without links so they are not dropped.
    edges = exploded.select("user_id", F.coalesce("friend_id", "user_id"))
    return find_components_from_pairs(edges, remainder_edges).withColumnRenamed(
        "node", "user_id"
    )


def find_components_from_pairs(
    pairs: DataFrame, remainder_edges: int = REMAINDER_EDGES
) -> DataFrame:
    """Label every ``node`` in an edge list with its ``component`` (the smallest node id in it) and ``component_size``.

    Each iteration contracts every node into the member of its neighbourhood with the lowest hash. This removes a
    constant fraction of the nodes regardless of topology, so even long chains take only O(log n) iterations.
    """
    node_type = pairs.dtypes[0][1]
    edges, n_edges = _materialize_edges(pairs.toDF("a", "b"))
    may_be_skewed = n_edges >= HOT_ROWS
    mappings = []
    while not mappings or n_edges > remainder_edges:
        mapping, hot_nodes = _find_contraction_targets(
            edges, n_edges, seed=len(mappings)
        )
        mappings.append(mapping)
        edges, n_edges = _materialize_edges(_contract_edges(edges, mapping, hot_nodes))

    roots = edges.coalesce(1).mapInArrow(
        _find_local_components, f"node {node_type}, target {node_type}"
    )
    for mapping in reversed(mappings):
        target_roots = roots.toDF("target", "root")
        joined = salted_join(
            mapping,
            target_roots,
            ["target"],
            hot_keys(mapping, "target") if may_be_skewed else None,
            "left",
        )
        roots = materialize(
            joined.select("node", F.coalesce("root", "target").alias("target")), "roots"
        )

    components = roots.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return salted_join(
        roots,
        components,
        ["target"],
        hot_keys(roots, "target") if may_be_skewed else None,
    ).drop("target")


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    undirected_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    return materialize_with_count(undirected_edges, "edges")


def _find_contraction_targets(
    edges: DataFrame, n_edges: int, seed: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the ``node`` to ``target`` contraction mapping, and the hot nodes with too many edges for one task."""
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("draw"), F.col(column).alias("id")
        )
        for column in directed_edges.columns
    ]
    mapping = directed_edges.groupBy("node").agg(
        F.min(F.least(*hashed_endpoints))["id"].alias("target")
    )
    return materialize(mapping, "moves"), (
        hot_keys(directed_edges, "node") if n_edges > HOT_ROWS else None
    )


def _contract_edges(
    edges: DataFrame, mapping: DataFrame, hot_nodes: DataFrame | None
) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = salted_join(
            edges, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint], hot_nodes
        )
    return edges.filter("new_a <> new_b").selectExpr("new_a AS a", "new_b AS b")


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if batches:
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("a", "b") for batch in batches]
        ).dictionary_encode()
        roots = find_component_roots(
            *endpoints.indices.to_numpy().reshape(2, -1), len(endpoints.dictionary)
        )
        yield pa.record_batch(
            [endpoints.dictionary, endpoints.dictionary.take(roots)],
            names=["node", "target"],
        )

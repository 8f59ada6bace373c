"""Near-duplicate detection on embeddings with one HNSW graph per shard.

Identical vectors are deduplicated, each label's distinct vectors are hash-partitioned into shards of bounded size,
and the graphs are stored as a table. Each task then cross-queries two shards of a label, or one shard against itself.
It returns a link count and a component root per vector, so large duplicate clusters are never materialized as pairs.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shoal.functions.kernels import as_matrix, find_component_roots
from shoal.functions.numbers import if_finite
from shoal.llm.hnsw import (
    DEGREE,
    QUERY_BATCH_SIZE,
    Hnsw,
    cosine_similarities,
    rescale_vectors,
    normalize_vectors,
)
from shoal.operators.graph.components import find_components_from_pairs
from shoal.operators.joins import lookup_join
from shoal.session import get_shuffle_partitions
from shoal.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

SHARD_SIZE = 16_000

_INDEX_SCHEMA = (
    "peers string, n_shards bigint, shard bigint, node string, vec_id bigint, n_copies bigint, vector array<double>, "
    "links array<int>"
)
_SEARCH_RESULT_SCHEMA = "node string, vec_id bigint, root_id bigint, n_links bigint, beam bigint, recall double"


@dataclass(frozen=True)
class RecallTuning:
    """Per-task beam width tuning: start at ``first_beam`` and double until recall reaches ``min_recall``.

    Recall is measured against brute-force search, on a sample of real queries and on synthetic probes just within the
    similarity threshold of a node. The probes keep the estimate meaningful when duplicates are rare.
    """

    min_recall: float = 0.99
    first_beam: int = 16
    n_queries: int = 64
    n_probes: int = 192

    def choose_beam(
        self, graph: Hnsw, queries: np.ndarray, threshold: float
    ) -> tuple[int, float]:
        """Return the first beam width that meets ``min_recall``, and its recall. Falls back to exhaustive search."""
        sample = np.vstack(
            [
                queries[: self.n_queries],
                _generate_probes(graph.vectors, self.n_probes, threshold),
            ]
        )
        expected = cosine_similarities(sample, graph.vectors) >= threshold
        sample = sample[expected.any(axis=1)]
        expected = expected[expected.any(axis=1)]
        beam = self.first_beam
        while len(sample) and beam < len(graph.vectors):
            recall = (
                (graph.within(sample, threshold, beam) & expected).sum(axis=1)
                / expected.sum(axis=1)
            ).mean()
            if recall >= self.min_recall:
                return beam, recall
            beam *= 2
        return len(graph.vectors), 1.0


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    shard_size: int = SHARD_SIZE,
    tuning: RecallTuning = RecallTuning(),
) -> DataFrame:
    """Link (``vec_id``, ``embedding``, ``label``) rows with the same label and cosine similarity >= ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected
    component) and ``kept``. Every link is verified in double precision and counted at both endpoints.

    Rows with a null id or label, or a null, empty, zero or non-finite vector, are never linked. Neither are vectors
    of different dimensions. Duplicate rows link to each other. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    keyed = _add_node_keys(vectors)
    index = materialize(
        _build_index(keyed.filter("node IS NOT NULL"), shard_size), "hnsw"
    )
    results, metrics = materialize_with_metrics(
        _query_shards(index, threshold, tuning),
        "findings",
        beam=F.max("beam"),
        recall=F.min("recall"),
    )
    log.info(
        "The widest beam was %s, and the lowest audited recall %s",
        metrics["beam"],
        metrics["recall"],
    )

    exact_counts = index.selectExpr("node", "vec_id", "n_copies - 1 AS n_links")
    by_node = exact_counts.union(results.select(exact_counts.columns)).groupBy(
        "node", F.col("vec_id").alias("original")
    )
    linked, n_linked = materialize_with_count(
        by_node.agg(F.sum("n_links").alias("n_links")).filter("n_links > 0"), "linked"
    )
    link_counts = materialize(
        lookup_join(keyed.select("vec_id", "node"), linked, n_linked, ["node"], "left"),
        "counted",
    )

    edges = (
        results.select("vec_id", "root_id")
        .union(link_counts.select("vec_id", "original"))
        .filter("vec_id <> root_id")
    )
    components = find_components_from_pairs(edges).selectExpr(
        "node AS vec_id", "component"
    )
    clustered = lookup_join(
        link_counts,
        *materialize_with_count(components, "components"),
        ["vec_id"],
        "left",
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
    )
    return clustered.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _add_node_keys(vectors: DataFrame) -> DataFrame:
    """Add the blocking key ``peers`` (label and dimension) and a 128-bit ``node`` hash, null for invalid rows."""
    vector = F.col("embedding").cast("array<double>")
    blocking_key = F.to_json(F.struct("label", F.size(vector).alias("length")))
    is_valid = F.forall(vector, lambda x: if_finite(x).isNotNull()) & F.exists(
        vector, lambda x: x != 0
    )
    node_hash = F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(seed), blocking_key, vector)) for seed in (0, 1))
    )
    node = F.when(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_valid, node_hash
    ).alias("node")
    return vectors.select(
        F.col("vec_id").cast("bigint"),
        vector.alias("vector"),
        blocking_key.alias("peers"),
        node,
    )


def _build_index(df: DataFrame, shard_size: int) -> DataFrame:
    """Build the HNSW index: one row per distinct vector, with its ``shard`` and ``links`` (bottom layer first)."""
    shard_counts = df.groupBy("peers").agg(
        F.ceil(F.count_distinct("node") / shard_size).alias("n_shards")
    )
    nodes = df.groupBy("peers", "node").agg(
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("n_copies"),
        F.first("vector").alias("vector"),
    )
    sharded = lookup_join(
        nodes, *materialize_with_count(shard_counts, "shard-counts"), ["peers"]
    )
    sharded = sharded.withColumn("shard", F.pmod(F.xxhash64("node"), "n_shards"))

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        layers = Hnsw.build(_load_vectors(shard)).layers
        links = [
            np.concatenate([links[node] for links in layers if node < len(links)])
            for node in range(len(shard))
        ]
        return shard.append_column("links", pa.array(links, pa.list_(pa.int32())))

    return _spread(sharded, "peers", "shard").applyInArrow(
        build_shard_index, _INDEX_SCHEMA
    )


def _query_shards(
    index: DataFrame, threshold: float, tuning: RecallTuning
) -> DataFrame:
    """Compute each vector's ``n_links`` and component ``root_id`` within each shard pair."""
    replicated = index.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
    )
    pairs = replicated.withColumns(
        {"low": F.least("shard", "partner"), "high": F.greatest("shard", "partner")}
    )
    return _spread(pairs, "peers", "low", "high").applyInArrow(
        lambda pair: _link_shard_pair(pair, threshold, tuning), _SEARCH_RESULT_SCHEMA
    )


def _spread(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group by ``keys``. The groups are small but compute-heavy, so Spark must not coalesce them."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _link_shard_pair(
    pair: pa.Table, threshold: float, tuning: RecallTuning
) -> pa.Table:
    """Search a shard pair in both directions and union the matches, so that links are symmetric."""
    pair = pair.sort_by([("shard", "ascending"), ("node", "ascending")])
    graphs = [
        _load_graph(pair.filter(pc.field("shard") == shard))
        for shard in pair["shard"].unique()
    ]
    left, right = graphs[0], graphs[-1]
    forward, *forward_stats = _search(left, right, threshold, tuning)
    backward, *backward_stats = (
        (forward, *forward_stats)
        if left is right
        else _search(right, left, threshold, tuning)
    )

    n_copies = pair["n_copies"].to_numpy()
    right_start = len(pair) - len(right.vectors)
    n_links = np.zeros(len(pair), np.int64)
    roots = np.arange(len(pair))
    for start in range(0, len(forward), QUERY_BATCH_SIZE):
        matches = np.unpackbits(
            forward[start : start + QUERY_BATCH_SIZE], axis=1, count=len(backward)
        )
        matches |= np.unpackbits(
            backward[:, start // 8 :], axis=1, count=len(matches)
        ).T
        left_idx, right_idx = np.nonzero(matches)
        left_idx = left_idx + start
        right_idx = right_idx + right_start
        np.add.at(n_links, left_idx, n_copies[right_idx])
        if left is not right:
            np.add.at(n_links, right_idx, n_copies[left_idx])
        roots = find_component_roots(roots[left_idx], roots[right_idx], len(pair))[
            roots
        ]

    results = pair.select(["node", "vec_id"]).append_column(
        "root_id", pair["vec_id"].take(roots)
    )
    beams, recalls = zip(forward_stats, backward_stats)
    for name, values in {
        "n_links": n_links,
        "beam": max(beams),
        "recall": min(recalls),
    }.items():
        results = results.append_column(name, pa.array(np.full(len(pair), values)))
    # Always keep the first row so that beam width and recall are reported.
    return results.filter((n_links > 0) | (np.arange(len(pair)) == 0))


def _search(
    source: Hnsw, target: Hnsw, threshold: float, tuning: RecallTuning
) -> tuple[np.ndarray, int, float]:
    """Return a bit-packed ``source`` by ``target`` match matrix, the beam width used and the measured recall."""
    beam, recall = tuning.choose_beam(target, source.vectors[::-1], threshold)
    batches = np.split(
        np.arange(len(source.vectors)),
        range(QUERY_BATCH_SIZE, len(source.vectors), QUERY_BATCH_SIZE),
    )
    matches = (
        target.within(
            source.vectors[rows], threshold, beam, rows if source is target else None
        )
        for rows in batches
    )
    return np.vstack([np.packbits(batch, axis=1) for batch in matches]), beam, recall


def _generate_probes(
    vectors: np.ndarray, n_probes: int, threshold: float
) -> np.ndarray:
    """Sample vectors and rotate each in a random direction by just under the maximum angle the threshold allows."""
    rng = np.random.default_rng(0)
    nodes = normalize_vectors(vectors[rng.integers(len(vectors), size=n_probes)])
    if nodes.shape[1] == 1:
        return nodes
    noise = rng.normal(size=nodes.shape)
    orthogonal = normalize_vectors(
        noise - nodes * (noise * nodes).sum(axis=1, keepdims=True)
    )
    angle = np.arccos(threshold)
    return nodes * np.cos(0.99 * angle) + orthogonal * np.sin(0.99 * angle)


def _load_vectors(shard: pa.Table) -> np.ndarray:
    return rescale_vectors(as_matrix(shard["vector"].combine_chunks()))


def _load_graph(shard: pa.Table) -> Hnsw:
    links = shard["links"].combine_chunks()
    adjacency = links.flatten().to_numpy().reshape(-1, 2 * DEGREE)
    n_layers = links.value_lengths().to_numpy() // (2 * DEGREE)
    offsets = np.cumsum(n_layers) - n_layers
    return Hnsw(
        _load_vectors(shard),
        [adjacency[offsets[n_layers > level] + level] for level in range(n_layers[0])],
    )

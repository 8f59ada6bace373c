"""Near-duplicate detection with HyperMinHash and locality-sensitive hashing (LSH), without bucket self-joins.

1. Texts with identical word sequences are linked directly and deduplicated to one representative.
2. Sketches that share a band share a bucket. The lowest id in a bucket is its *pivot*, and all documents that share
   a bucket with a pivot form that pivot's candidate group, or *cell*.
3. Each pivot is compared with its cell. This takes linear time and connects nearly every duplicate cluster.
4. If a cell still has multiple connected components, members outside the largest (the *probes*) are compared with
   the whole cell. Texts with too many unique shingles are pruned first, which removes large groups that only share
   boilerplate.

No match within a bucket is lost. Comparisons run in tiles of bounded size, which estimate Jaccard similarity from
the registers, verify matches on the full shingle sets, and return only the links that merge two components.
"""

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoal.functions.kernels import rebatch_by_key
from shoal.llm.batches import rebatch_by_text_size
from shoal.llm.columns import wrap_rows_in_struct, text_or_empty
from shoal.llm.hyperminhash import (
    Banding,
    SimilarityConfig,
    estimate_jaccard,
    compute_registers,
    split_words,
)
from shoal.operators.graph.components import find_components_from_pairs
from shoal.operators.joins import hot_keys, lookup_join, salted_join
from shoal.session import get_shuffle_partitions
from shoal.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Approximate number of texts per tile side. A long text counts once for every thousand shingles.
BLOCK_TEXTS = 256
_SHINGLES_PER_TEXT = 1000
# A text replicated to more tiles than this is a hot key and is salted across multiple tasks.
_TILES_PER_TASK = 1000

_SKETCH_SCHEMA = "doc_id bigint, text binary, n_shingles bigint, digest binary, registers binary, bands array<bigint>"


def find_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components, marking the smallest ``doc_id`` in each as kept.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``. Every match is verified
    on the full shingle sets of the untruncated texts. The false negative rate at the threshold is about 1 in 100,000.

    Texts that are null or have no words never match. Rows that share an id are treated as one document with the
    matches of all its texts. Rows with a null id never match, have no component and are kept. Empty input returns
    no rows.
    """
    sketches_df, components_df, n_linked = _find_components(docs_df, similarity)
    labelled_df = lookup_join(sketches_df, components_df, n_linked, ["doc_id"], "left")
    labelled_df = labelled_df.select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
    return labelled_df.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs_df`` that ``find_near_duplicates`` marks as kept."""
    _, components_df, n_linked = _find_components(docs_df, similarity)
    duplicates_df = components_df.filter("doc_id <> component").select("doc_id")
    return lookup_join(
        wrap_rows_in_struct(docs_df, "doc_id"),
        duplicates_df,
        n_linked,
        ["doc_id"],
        "left_anti",
    ).select("row.*")


def _find_components(
    docs_df: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, int]:
    """Return all sketches, the ``component`` of each linked ``doc_id``, and the number of linked ids."""
    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    sketches_df = materialize(
        _compute_sketches(texts_df, similarity, keep_text=False).drop(
            "text", "registers"
        ),
        "sketches",
    )
    canonical_df, exact_links_df = _deduplicate_sketches(sketches_df)
    cells = materialize(_build_candidate_cells(canonical_df), "cells")

    ids_df, n_ids = materialize_with_count(
        cells.select("doc_id").distinct(), "candidate-ids"
    )
    sketched_df = _compute_sketches(
        lookup_join(texts_df, ids_df, n_ids, ["doc_id"], "left_semi"),
        similarity,
        keep_text=True,
    )
    candidates = (
        sketched_df.filter("n_shingles > 0")
        .drop("bands")
        .dropDuplicates(["doc_id", "digest"])
    )
    candidates = materialize(candidates, "candidates")

    initial_cells_df = cells.withColumns(
        {"component": F.col("doc_id"), "is_probe": F.col("doc_id") == F.col("pivot")}
    )
    components_df, n_linked = _materialize_components(
        exact_links_df.union(_compare(initial_cells_df, candidates, similarity))
    )

    members_df = lookup_join(
        cells.filter("doc_id <> pivot"), components_df, n_linked, ["doc_id"], "left"
    )
    unresolved_df = _get_unresolved_members(
        members_df.withColumn("component", F.coalesce("component", "doc_id"))
    )
    if unresolved_df is not None:
        unresolved_df = _get_unresolved_members(
            _prune_unmatchable_members(unresolved_df, candidates, similarity)
        )
    if unresolved_df is not None:
        components_df, n_linked = _materialize_components(
            components_df.union(_compare(unresolved_df, candidates, similarity))
        )
    return sketches_df, components_df, n_linked


def _compute_sketches(
    texts_df: DataFrame, similarity: SimilarityConfig, keep_text: bool
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        banding = Banding(similarity.band_width)
        for batch in rebatch_by_text_size(batches):
            shingle_counts, digests, sketches = [], [], []
            for text in batch["text"].to_pylist():
                words = split_words(text)
                hashes = similarity.shingle_hashes(words)
                shingle_counts.append(len(hashes))
                digests.append(sha256(b" ".join(words)).digest())
                sketches.append(compute_registers(hashes))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": (
                        batch["text"]
                        if keep_text
                        else pa.nulls(len(batch), pa.binary())
                    ),
                    "n_shingles": shingle_counts,
                    "digest": digests,
                    "registers": [registers.tobytes() for registers in sketches],
                    "bands": pa.array(
                        map(banding.keys, sketches), pa.list_(pa.int64())
                    ),
                }
            )

    return texts_df.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _deduplicate_sketches(sketches_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one canonical sketch (lowest id) per distinct word sequence, and the links from its exact duplicates."""
    valid_df = sketches_df.filter("doc_id IS NOT NULL AND n_shingles > 0")
    canonical_df = valid_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("n_copies"),
        F.ceil(F.max("n_shingles") / _SHINGLES_PER_TEXT).alias("weight"),
        F.first("bands").alias("bands"),
    )
    canonical_df = materialize(canonical_df, "originals")
    duplicated_df = canonical_df.filter("n_copies > 1").select(
        "digest", F.col("doc_id").alias("original")
    )
    links = lookup_join(
        valid_df.select("digest", "doc_id"),
        *materialize_with_count(duplicated_df, "copied"),
        ["digest"]
    )
    return canonical_df, links.select("doc_id", "original")


def _build_candidate_cells(canonical_df: DataFrame) -> DataFrame:
    """Pair each ``pivot`` with every ``doc_id`` in its buckets, including itself."""
    entries_df = canonical_df.select(
        "doc_id", "weight", F.explode("bands").alias("bucket")
    )
    buckets_df = entries_df.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    shared_buckets_df, n_shared = materialize_with_count(
        buckets_df.filter("pivot < last").drop("last"), "buckets"
    )
    return (
        lookup_join(entries_df, shared_buckets_df, n_shared, ["bucket"])
        .drop("bucket")
        .distinct()
    )


def _materialize_components(links: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_count(
        find_components_from_pairs(links).selectExpr("node AS doc_id", "component"),
        "components",
    )


def _get_unresolved_members(members_df: DataFrame) -> DataFrame | None:
    """Return the members of cells with multiple components, or None if there are no such cells.

    Members outside their cell's largest component are flagged as probes.
    """
    by_cell = members_df.groupBy("pivot", "component").count().groupBy("pivot")
    cell_stats_df = by_cell.agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.count("*").alias("n"),
    )
    unresolved_cells_df, n_unresolved = materialize_with_count(
        cell_stats_df.filter("n > 1").drop("n"), "mixed-cells"
    )
    if not n_unresolved:
        return None
    members_df = lookup_join(members_df, unresolved_cells_df, n_unresolved, ["pivot"])
    return materialize(
        members_df.withColumn("is_probe", F.expr("component <> largest")).drop(
            "largest"
        ),
        "unsettled",
    )


def _prune_unmatchable_members(
    members_df: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that share too few shingles with other members to reach the similarity threshold."""

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            hashes = (
                similarity.shingle_hashes(split_words(text)).view(np.int64)
                for text in batch["text"].to_pylist()
            )
            yield batch.drop_columns("text").append_column(
                "shingles", pa.array(hashes, pa.list_(pa.int64()))
            )

    texts_df = candidates.join(
        members_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    # Never prune an id with multiple texts: its unique shingle count cannot be attributed to a single text.
    size = F.when(
        F.count("*").over(Window.partitionBy("doc_id")) == 1, F.col("n_shingles")
    ).alias("size")
    unmatchable_df = (
        texts_df.select("doc_id", size, "text")
        .mapInArrow(hash_shingles, "doc_id bigint, size bigint, shingles array<bigint>")
        .select("doc_id", "size", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
            F.count("*").alias("n_holders"),
        )
        .filter("n_holders = 1")
        .groupBy("doc_id", "size")
        .count()
        .filter(
            100 * (F.col("size") - F.col("count"))
            < similarity.min_percent * F.col("size")
        )
    )
    return lookup_join(
        members_df,
        *materialize_with_count(unmatchable_df.select("doc_id"), "loners"),
        ["doc_id"],
        "left_anti"
    )


def _compute_cell_layouts(cells: DataFrame) -> DataFrame:
    """Compute the probe and non-probe block counts and the total ``weight`` of each cell."""
    is_probe = F.col("is_probe")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("weight"))) / BLOCK_TEXTS)

    probe_component = F.when(is_probe, F.col("component"))
    return cells.groupBy("pivot").agg(
        count_blocks(is_probe).alias("probe_blocks"),
        count_blocks(~is_probe).alias("other_blocks"),
        (F.min(probe_component) < F.max(probe_component)).alias("probes_differ"),
        F.sum("weight").alias("weight"),
    )


def _assign_tiles(members_df: DataFrame) -> DataFrame:
    """Assign members to tiles so that each probe is compared once with every other member of its cell.

    Probes occupy a cell's first blocks and non-probes the rest. A tile is a pair of blocks. The tiles of a cell get
    consecutive ``turn`` values, starting at a hash-based offset, for round-robin partitioning.
    """
    is_probe, block, probe_blocks, other_blocks = map(
        F.col, ("is_probe", "block", "probe_blocks", "other_blocks")
    )
    row_hash = F.xxhash64("doc_id", "pivot")
    blocks_df = members_df.withColumn(
        "block",
        F.when(is_probe, F.pmod(row_hash, probe_blocks)).otherwise(
            probe_blocks + F.pmod(row_hash, other_blocks)
        ),
    )
    first_partner = F.when(is_probe & ~F.col("probes_differ"), probe_blocks).otherwise(
        0
    )
    last_partner = probe_blocks - 1 + F.when(is_probe, other_blocks).otherwise(0)
    low = F.least(block, "partner")
    high = F.greatest(block, "partner")
    tile_index = (
        low * (probe_blocks + other_blocks) - F.shiftright(low * (low + 1), 1) + high
    )
    return blocks_df.withColumn(
        "partner", F.explode(F.sequence(first_partner, last_partner))
    ).select(
        F.concat_ws(":", "pivot", tile_index).alias("tile"),
        (F.hash("pivot") + tile_index).alias("turn"),
        (block == low).alias("is_left"),
        (block == high).alias("is_right"),
        "doc_id",
        "component",
    )


def _partition_tiles(cells: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the texts and sketches of all tiles, with each ``tile`` in a single partition.

    A cell's tiles are distributed round-robin to avoid skew. Hash partitioning would put several full tiles of a hot
    cell in one task while leaving other tasks idle.
    """
    layouts_df, metrics = materialize_with_metrics(
        _compute_cell_layouts(cells),
        "cell-layouts",
        n_cells=F.count("*"),
        most_tiles=F.expr("coalesce(max(probe_blocks + other_blocks), 0)"),
        load=F.expr("coalesce(sum(weight * probe_blocks), 0)"),
    )
    assignments_df = _assign_tiles(
        lookup_join(cells, layouts_df.drop("weight"), metrics["n_cells"], ["pivot"])
    )
    hot_ids = (
        hot_keys(assignments_df, "doc_id", limit=_TILES_PER_TASK)
        if metrics["most_tiles"] > _TILES_PER_TASK
        else None
    )
    tiles_df = salted_join(
        assignments_df, candidates.drop("digest"), ["doc_id"], hot_ids
    )
    n_partitions = min(
        get_shuffle_partitions(cells.sparkSession), 1 + metrics["load"] // BLOCK_TEXTS
    )
    return tiles_df.repartitionById(
        n_partitions, F.pmod("turn", F.lit(n_partitions)).cast("int")
    ).drop("turn")


def _compare(
    cells: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs of components linked by a match between a probe and another member of its cell."""

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(rebatch_by_text_size(batches), "tile"):
            bounds = np.cumsum(
                [
                    0,
                    *(
                        len(list(rows))
                        for _, rows in groupby(batch["tile"].to_pylist())
                    ),
                ]
            ).tolist()
            links = [
                link
                for start, end in pairwise(bounds)
                for link in _link_tile(batch[start:end], similarity)
            ]
            yield pa.record_batch(
                list(np.array(links, np.int64).reshape(-1, 2).T), names=["one", "other"]
            )

    tiles_df = _partition_tiles(cells, candidates).sortWithinPartitions(
        "tile", "doc_id", "text"
    )
    return tiles_df.mapInArrow(link_batches, "one bigint, other bigint")


def _link_tile(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the verified links between a tile's sides, highest estimated similarity first."""
    left, right = (
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("is_left", "is_right")
    )
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), np.uint16
    ).reshape(len(tile), -1)
    shingle_counts, components = (
        tile["n_shingles"].to_numpy(),
        tile["component"].to_pylist(),
    )
    estimates = estimate_jaccard(
        registers[left], shingle_counts[left], registers[right], shingle_counts[right]
    )
    rows, columns = np.nonzero(estimates >= similarity.lowest_estimate)
    if np.array_equal(left, right):
        rows, columns = rows[rows < columns], columns[rows < columns]
    order = np.argsort(-estimates[rows, columns], kind="stable")

    get_shingles = cache(
        lambda row: similarity.shingles(split_words(tile["text"][row].as_py()))
    )
    for left_row, right_row in zip(
        left[rows[order]].tolist(), right[columns[order]].tolist()
    ):
        left_component, right_component = components[left_row], components[right_row]
        if left_component != right_component and similarity.holds(
            get_shingles(left_row), get_shingles(right_row)
        ):
            components = [
                left_component if component == right_component else component
                for component in components
            ]
            yield left_component, right_component

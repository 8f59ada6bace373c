"""NumPy routines that tasks apply to one Arrow batch at a time."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Intermediate matrices have at most this many cells, which keeps them in the processor's cache.
_BLOCK_CELLS = 1 << 16
# Two scores closer than this, relative to the squared lengths involved, may be in the wrong order.
_ROUNDING_TOLERANCE = 1e-12
# Squared distances beyond this count as this, so that sums of them stay finite.
_MAX_SQUARED_DISTANCE = 1e280


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """A non-empty Arrow array of equally long lists as a matrix, without copying."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key`` so that no value of it is divided between two."""
    unfinished = []
    for batch in batches:
        last_start = batch[key].index(batch[key][-1]).as_py()
        if last_start or (unfinished and unfinished[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*unfinished, batch[:last_start]])
            unfinished = []
        unfinished.append(batch[last_start:])
    if unfinished:
        yield pa.concat_batches(unfinished)


def buffer_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = 1 << 27
) -> Iterator[pa.RecordBatch]:
    """Release results only when the input is used up or much has gathered.

    A worker shares one socket for both, and that can stall for good if it is ever full in both directions.
    """
    held, n_bytes = [], 0
    for batch in batches:
        held.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) > max_bytes:
            yield from held
            held, n_bytes = [], 0
    yield from held


def top_n_by_total_weight(
    groups: np.ndarray, members: np.ndarray, weights: np.ndarray, n: int
) -> tuple[np.ndarray, ...]:
    """The group, rank, member and summed weight of each group's ``n`` heaviest members; ties go to the lowest.

    Groups and members are small non-negative codes. A member with a zero among its weights is left out.
    """
    keys = groups.astype(np.int64) << 32 | members
    order = np.argsort(keys)
    keys, weights = keys[order], weights[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    is_kept = np.minimum.reduceat(weights, starts) > 0
    keys = keys[starts][is_kept]
    totals = np.add.reduceat(weights, starts)[is_kept]

    groups = keys >> 32
    order = np.lexsort((-totals, groups))
    ranks = np.arange(1, len(keys) + 1) - np.searchsorted(groups, groups)
    best = order[ranks <= n]
    return groups[best], ranks[ranks <= n], keys[best] & 0xFFFFFFFF, totals[best]


def _build_item_bitmaps(baskets: pa.Array, vocabulary: np.ndarray) -> np.ndarray:
    """One bit per basket for each item of the sorted ``vocabulary``, so that one machine word tests 64 baskets."""
    items = baskets.flatten().to_numpy()
    holders = baskets.value_parent_indices().to_numpy()
    codes = np.searchsorted(vocabulary, items).clip(max=len(vocabulary) - 1)
    is_known = vocabulary[codes] == items
    words, bits = np.divmod(holders[is_known], 64)
    bitmaps = np.zeros((len(vocabulary), len(baskets) // 64 + 1), dtype=np.uint64)
    np.bitwise_or.at(
        bitmaps, (codes[is_known], words), np.uint64(1) << bits.astype(np.uint64)
    )
    return bitmaps


def count_itemset_support(
    baskets: pa.Array, vocabulary: np.ndarray, sets: np.ndarray
) -> np.ndarray:
    """How many of the baskets contain each set, given as a row of positions in the sorted ``vocabulary``."""
    bitmaps = _build_item_bitmaps(baskets, vocabulary)
    counts = np.empty(len(sets), dtype=np.int64)
    step = max(_BLOCK_CELLS // bitmaps.shape[1], 1)
    for start in range(0, len(sets), step):
        first, *others = sets[start : start + step].T
        shared = bitmaps[first]
        for column in others:
            shared &= bitmaps[column]
        counts[start : start + step] = np.bitwise_count(shared).sum(
            axis=1, dtype=np.uint32
        )
    return counts


def suggest_top_n_items(
    baskets: pa.Array, vocabulary: np.ndarray, rules: np.ndarray, n: int
) -> np.ndarray:
    """The basket, rule and rank of the first ``n`` rules that each suggest another item that a basket lacks.

    A rule is a row of positions in the sorted ``vocabulary``: the item it suggests, then the items it requires.
    """
    held = _build_item_bitmaps(baskets, vocabulary)
    lacking = ~held
    n_found = np.zeros(64 * held.shape[1], dtype=np.int64)
    found = [np.empty((3, 0), dtype=np.int64)]
    step = max(_BLOCK_CELLS // held.shape[1], 1)
    for start in range(0, len(rules), step):
        suggested, *required = rules[start : start + step].T
        applies = lacking[suggested] & np.packbits(n_found < n, bitorder="little").view(
            "<u8"
        )
        for column in required:
            applies &= held[column]
        rule, word = np.nonzero(applies)
        is_set = np.unpackbits(
            applies[rule, word].astype("<u8").view(np.uint8), bitorder="little"
        )
        cell, bit = np.divmod(np.flatnonzero(is_set.view(bool)), 64)
        rule, basket = rule[cell], 64 * word[cell] + bit

        _, firsts = np.unique(
            basket * len(vocabulary) + suggested[rule], return_index=True
        )
        basket, rule = np.divmod(np.sort(basket[firsts] * step + rule[firsts]), step)
        rank = (
            n_found[basket]
            + np.arange(1, len(basket) + 1)
            - np.searchsorted(basket, basket)
        )
        found.append(np.stack([basket, start + rule, rank])[:, rank <= n])
        n_found += np.bincount(basket, minlength=len(n_found))
        np.bitwise_xor.at(
            lacking,
            (suggested[rule], basket // 64),
            np.uint64(1) << (basket % 64).astype(np.uint64),
        )
    return np.hstack(found)


def nearest_scaled(
    points: np.ndarray, centres: np.ndarray, divisors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre and the squared distance to it, ties going to the first centre.

    The squared difference in each dimension is divided by that centre's entry in ``divisors``.
    """
    nearest = np.zeros(len(points), dtype=np.int64)
    lowest = np.full(len(points), np.inf)
    for index, (centre, divisor) in enumerate(zip(centres, divisors)):
        squared = (np.square(points - centre) / divisor).sum(axis=1)
        closer = squared < lowest
        nearest[closer], lowest[closer] = index, squared[closer]
    return nearest, lowest


def squared_distances(ones: np.ndarray, others: np.ndarray | float) -> np.ndarray:
    """The squared distances between vectors along the last axis, held at a finite ceiling."""
    with np.errstate(over="ignore"):
        return np.minimum(np.square(ones - others).sum(axis=-1), _MAX_SQUARED_DISTANCE)


def nearest_euclidean(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre and the squared distance to it, ties going to the first centre.

    A matrix product ranks the centres. Points for which rounding could change the winner are measured again term
    by term, so the answer does not depend on which other points share the batch.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        nearest, doubtful = _nearest_by_matmul(points, centres)
        # Points whose every squared distance overflows are measured once more, at a smaller scale.
        for scale in (1.0, 2.0**-600):
            if doubtful.any():
                scaled = points[doubtful] * scale, centres * scale
                nearest[doubtful], lowest = nearest_scaled(
                    *scaled, np.ones_like(centres)
                )
                doubtful[doubtful] = np.isinf(lowest)
    return nearest, squared_distances(points, centres[nearest])


def _nearest_by_matmul(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each point's likely nearest centre, and whether that is in doubt."""
    origin = np.median(centres, axis=0)
    targets = centres - origin
    lengths = np.square(targets).sum(axis=1)
    nearest = np.empty(len(points), dtype=np.int64)
    doubtful = np.empty(len(points), dtype=bool)
    step = max(_BLOCK_CELLS // len(centres), 1)
    for start in range(0, len(points), step):
        block = points[start : start + step] - origin
        scores = block @ (-2 * targets.T)
        scores += lengths
        rows = np.arange(len(block))
        best = scores.argmin(axis=1)
        safe = scores[rows, best] + _ROUNDING_TOLERANCE * (
            np.square(block).sum(axis=1) + lengths[best]
        )
        scores[rows, best] = np.inf
        nearest[start : start + step], doubtful[start : start + step] = best, ~(
            scores.min(axis=1) > safe
        )
    return nearest, doubtful


def sum_by_label(values: np.ndarray, labels: np.ndarray, n_labels: int) -> np.ndarray:
    """The column sums of the rows that carry each label."""
    width = values.shape[1]
    cells = (labels[:, None] * width + np.arange(width)).ravel()
    return np.bincount(
        cells, weights=values.ravel(), minlength=n_labels * width
    ).reshape(n_labels, width)


def find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """For each of the nodes 0 to ``n_nodes`` - 1, the lowest node that the given edges connect it to."""
    roots = np.arange(n_nodes)
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, jumped := roots[roots]):
            roots = jumped
    return roots

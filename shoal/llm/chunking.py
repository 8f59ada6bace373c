"""Content-defined chunking with a gear rolling hash (Xia et al., 2014)."""

from dataclasses import dataclass

import numpy as np

# One random value per byte value. The legacy RandomState generator is reproducible across NumPy versions.
GEAR = np.random.RandomState(0).randint(1 << 16, size=256).astype(np.uint16)

_INSIDE_WORD = np.uint32(1 << 16)
_INSIDE_CHARACTER = np.uint32(1 << 17)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling hash ``hash = 2 * hash + GEAR[byte]`` at each byte. Its window is 16 bytes."""
    hashes = GEAR.take(data)
    for span in (1, 2, 4, 8):
        hashes[span:] += hashes[:-span] << span
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Splits text where the gear hash is a strict local minimum within ``radius`` bytes.

    Chunks are about twice the radius long and vary far less in size than with bit-mask chunking. Boundaries depend
    only on nearby bytes, so an insertion moves only adjacent boundaries. Word starts are preferred, and UTF-8
    characters are never split. Spans with no boundary are split every ``max_bytes``.
    """

    radius: int = 20
    max_bytes: int = 160

    def __post_init__(self):
        if self.radius < 4 or self.max_bytes < 2 * self.radius:
            raise ValueError(
                "The radius must be at least 4 bytes, and max_bytes at least twice the radius"
            )

    def bounds(self, text: bytes) -> np.ndarray:
        """Return the start offset of each chunk, followed by the length of the text."""
        data = np.frombuffer(text, np.uint8)
        if len(data) < 2:
            return np.arange(len(data) + 1)
        scores = (
            gear_hashes(data[:-1])
            + _INSIDE_WORD * (data[:-1] > 0x20)
            + _INSIDE_CHARACTER * (data[1:] >> 6 == 2)
        )
        bounds = np.concatenate(
            [[0], _find_strict_minima(scores, self.radius) + 1, [len(data)]]
        )
        oversized_indices = np.flatnonzero(np.diff(bounds) > self.max_bytes)
        forced_cuts = [
            cut
            for i in oversized_indices
            for cut in self._forced_cuts(text, bounds[i], bounds[i + 1])
        ]
        return np.union1d(bounds, forced_cuts) if forced_cuts else bounds

    def _forced_cuts(self, text: bytes, start: int, end: int) -> list[int]:
        offsets = range(start + self.max_bytes, end, self.max_bytes)
        return [
            next(
                (cut for cut in range(offset, offset - 4, -1) if text[cut] >> 6 != 2),
                offset,
            )
            for offset in offsets
        ]


def _find_strict_minima(scores: np.ndarray, radius: int) -> np.ndarray:
    """Return the indices of strict local minima within ``radius``, excluding positions inside a UTF-8 character."""
    padding = np.full(radius, _INSIDE_CHARACTER)
    rolling_min = np.concatenate([padding, scores, padding])
    span = 1
    while span < radius:
        step = min(span, radius - span)
        rolling_min = np.minimum(rolling_min[step:], rolling_min[:-step])
        span = span + step
    return np.flatnonzero(
        (scores < rolling_min[: len(scores)]) & (scores < rolling_min[radius + 1 :])
    )

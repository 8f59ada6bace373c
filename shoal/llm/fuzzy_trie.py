"""Fuzzy lexicon lookup by intersecting Levenshtein automata with a trie.

Each word's automaton is stored as one bitmask per edit distance (Wu and Manber, 1992): bit i of mask e is set if the
characters consumed so far are within e edits of the word's length-i prefix. The traversal prunes a branch as soon as
no term in its subtree can match. The automata for a batch of words advance together, one trie level at a time.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MAX_EDITS = 2
# Limited by the bitmask width. Truncating longer words is safe, as the extra characters cannot produce a match.
_MAX_WORD_LENGTH = 31
MAX_TERM_LENGTH = _MAX_WORD_LENGTH - MAX_EDITS - 1
_WORD_BATCH_SIZE = 2048


class TrieEntry(NamedTuple):
    """A term that matches words within edit distance ``edits``, or by prefix if ``is_stem`` is set."""

    term: str
    edits: int = 0
    is_stem: bool = False


class FuzzyTrie:
    """An array-backed trie. Nodes are numbered in breadth-first order, so each node's children are contiguous."""

    def __init__(self, entries: Sequence[TrieEntry]):
        if any(
            not 0 < len(entry.term) <= MAX_TERM_LENGTH or entry.edits > MAX_EDITS
            for entry in entries
        ):
            raise ValueError(
                f"A term has 1 to {MAX_TERM_LENGTH} characters and allows at most {MAX_EDITS} edits"
            )
        prefixes = {
            "",
            *(
                entry.term[: end + 1]
                for entry in entries
                for end in range(len(entry.term))
            ),
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        parents = np.array(
            [nodes[prefix[:-1]] for prefix in nodes if prefix], dtype=np.intp
        )
        self._n_children = np.bincount(parents, minlength=len(nodes))
        self._first_child = 1 + np.cumsum(self._n_children) - self._n_children
        self._alphabet, self._letter = np.unique(
            [ord(prefix[-1:] or " ") for prefix in nodes], return_inverse=True
        )

        self._edits = np.array([entry.edits for entry in entries], dtype=np.intp)
        self._term_at, self._stem_at = np.full((2, len(nodes)), -1)
        self._edits_below = np.zeros(len(nodes), dtype=np.intp)
        for index, entry in reversed(list(enumerate(entries))):
            (self._stem_at if entry.is_stem else self._term_at)[
                nodes[entry.term]
            ] = index
            path = [nodes[entry.term[: end + 1]] for end in range(len(entry.term))]
            self._edits_below[path] = np.maximum(self._edits_below[path], entry.edits)

    def match(self, words: Sequence[str]) -> dict[str, tuple[int, int]]:
        """Map each matching word to the index and edit distance of its best entry.

        Exact matches rank first, then stem matches, then fuzzy matches by edit distance. Entry order breaks ties.
        """
        matches = {}
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            word_idx, edits, is_stem, entry_idx = self._accepted(batch)
            worst_first = np.lexsort((entry_idx, is_stem, edits))[::-1]
            for index, *match in zip(
                *(
                    column[worst_first].tolist()
                    for column in (word_idx, entry_idx, edits)
                )
            ):
                matches[batch[index]] = tuple(match)
        return matches

    def _accepted(self, words: Sequence[str]) -> np.ndarray:
        """Return a (4, n_matches) array of word index, edit distance, stem flag and entry index."""
        lengths = np.fromiter(map(len, words), np.uint32, len(words)).clip(
            max=_MAX_WORD_LENGTH
        )
        last_bit = np.uint32(1) << lengths
        char_masks = self._letter_positions(words)
        used_bits = last_bit - 1 | last_bit
        word_idx, node = np.arange(len(words)), np.zeros(len(words), dtype=np.intp)
        masks = [used_bits & (2 << edits) - 1 for edits in range(MAX_EDITS + 1)]
        matches = []
        while len(word_idx):
            fan_out = self._n_children[node]
            node = np.repeat(
                self._first_child[node] - np.cumsum(fan_out) + fan_out, fan_out
            ) + np.arange(fan_out.sum())
            word_idx, *masks = (
                np.repeat(column, fan_out) for column in (word_idx, *masks)
            )
            masks = _advance_automata(
                masks, char_masks[word_idx, self._letter[node]], used_bits[word_idx]
            )
            active = np.flatnonzero(
                _min_edit_distance(masks) <= self._edits_below[node]
            )
            word_idx, node, *masks = (
                column[active] for column in (word_idx, node, *masks)
            )

            terminals = np.flatnonzero(self._term_at[node] >= 0)
            term, accept_bit = (
                self._term_at[node[terminals]],
                last_bit[word_idx[terminals]],
            )
            edits = _min_edit_distance([mask[terminals] & accept_bit for mask in masks])
            matches.append(
                np.array([word_idx[terminals], edits, 0 * terminals, term])[
                    :, edits <= self._edits[term]
                ]
            )
            stems = np.flatnonzero((self._stem_at[node] >= 0) & (masks[0] > 0))
            matches.append(
                np.array(
                    [
                        word_idx[stems],
                        0 * stems,
                        0 * stems + 1,
                        self._stem_at[node[stems]],
                    ]
                )
            )
        return np.hstack(matches)

    def _letter_positions(self, words: Sequence[str]) -> np.ndarray:
        """Build a bitmask per word and alphabet character, with bit i set if it is the word's i-th character."""
        code_points = (
            np.array(words, dtype=f"U{_MAX_WORD_LENGTH}")
            .view(np.uint32)
            .reshape(len(words), -1)
        )
        word_idx, position = np.nonzero(np.isin(code_points, self._alphabet))
        char_masks = np.zeros((len(words), len(self._alphabet)), dtype=np.uint32)
        char_idx = np.searchsorted(self._alphabet, code_points[word_idx, position])
        np.add.at(char_masks, (word_idx, char_idx), (2 << position).astype(np.uint32))
        return char_masks


def _advance_automata(
    masks: list[np.ndarray], char_masks: np.ndarray, used_bits: np.ndarray
) -> list[np.ndarray]:
    """Advance the automata by one character, applying match, insertion, substitution and deletion transitions."""
    next_masks = [masks[0] << 1 & char_masks]
    for mask, prev_mask in zip(masks[1:], masks):
        next_masks.append(
            (mask << 1 & char_masks | prev_mask | (prev_mask | next_masks[-1]) << 1)
            & used_bits
        )
    return next_masks


def _min_edit_distance(masks: list[np.ndarray]) -> np.ndarray:
    """Return the first nonzero mask's index. Each mask is a superset of the previous, so counting zeros suffices."""
    return sum((mask == 0).view(np.uint8) for mask in masks)

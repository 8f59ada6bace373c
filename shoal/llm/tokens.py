"""Encode text using a ``tokenizers`` file, serializing token ids as little-endian unsigned 32-bit integers."""

import json
import os
import struct
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
BYTES_PER_ID = 4

# The pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Byte-level tokenizers map visible Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_REMAPPED_BYTES = dict(
    enumerate(
        (byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()),
        0x100,
    )
)
# Bytes that can start a whitespace character in UTF-8.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# A space followed by a word in Unicode ranges stable enough that all regex engines classify their letters alike.
_PLAIN_WORD = r"^ [!-~\x{c0}-\x{7bf}\x{ac00}-\x{d7a3}][\x00-\x{7bf}\x{1e00}-\x{206f}\x{ac00}-\x{d7a3}]*$"
# Rank-based merging is quadratic in word length.
_MAX_PLAIN_BYTES = 200


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer definition, defaulting to the byte-level BPE in the ``TOKENIZER_DIR`` directory."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def serialize_token_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Produces the tokenizer's ids without adding special tokens, several times faster for standard byte-level BPE.

    In byte-level BPE, tokens never cross the space before a word, so each distinct word in a batch is encoded only
    once. Merges are determined by token ranks, which ``tiktoken`` applies faster. Encoding falls back to the original
    tokenizer for other tokenizer types, texts containing an added token, and words that are too long or do not match
    ``_PLAIN_WORD``.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        ranks = _get_merge_ranks(self._tokenizer)
        self._ranked = ranks and tiktoken.Encoding(
            "", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = ranks and np.bincount(
            list(ranks.values()), list(map(len, ranks))
        ).astype(np.int64)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the serialized token ids of each UTF-8 text, without truncation."""
        if not self._ranked:
            return [self._encode_whole(text.decode()) for text in texts]
        return [
            (
                self._encode_whole(text.decode())
                if any(token in text for token in self._added_tokens)
                else ids
            )
            for text, ids in zip(texts, self._encode_by_word(texts))
        ]

    def _encode_whole(self, text: str) -> bytes:
        return serialize_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _encode_by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        data = np.frombuffer(b"".join([*texts, b"  "]), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = (data[:-1] == 0x20) & ~_MAY_START_SPACE[data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _split_at_offsets(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary.cast(pa.large_string())).take(
            words.indices
        )
        return _join_by_offsets(ids, np.searchsorted(word_offsets, text_offsets))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. Plain words are encoded as one string and their ids split at the words' byte offsets."""
        byte_lengths = pc.binary_length(words).to_numpy()
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD)) & (
            byte_lengths <= _MAX_PLAIN_BYTES
        )
        [plain_text] = _join_by_offsets(words.filter(is_plain), [0, is_plain.sum()])
        ids = self._ranked.encode_to_numpy(plain_text).astype("<u4")
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]),
            np.append(0, np.cumsum(byte_lengths[is_plain])),
            "right",
        )
        fallback_ids = pa.array(
            map(self._encode_whole, words.filter(~is_plain).to_pylist()),
            pa.large_binary(),
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(
            [_split_at_offsets(ids, token_offsets * BYTES_PER_ID), fallback_ids]
        ).take(indices)


def _get_merge_ranks(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Map token bytes to ids for a standard byte-level BPE whose ids determine its merges; otherwise return None.

    The ids determine the merges if the merges are ordered by resulting id and every token's text encodes to that token.
    """
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    if not isinstance(model, models.BPE) or not isinstance(
        pre_tokenizer, pre_tokenizers.ByteLevel
    ):
        return None
    if (
        tokenizer.normalizer is not None
        or model.ignore_merges
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
    ):
        return None
    merged = [
        "".join(pair) for pair in json.loads(tokenizer.to_str())["model"]["merges"]
    ]
    ids = {
        token: model.token_to_id(token)
        for token in [*pre_tokenizer.alphabet(), *merged]
    }
    if (
        None in ids.values()
        or merged != sorted(merged, key=ids.get)
        or any(len(model.tokenize(t)) > 1 for t in merged)
    ):
        return None
    return {
        token.translate(_REMAPPED_BYTES).encode("latin-1"): token_id
        for token, token_id in ids.items()
    }


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of the bytes between consecutive offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _join_by_offsets(parts: pa.Array, offsets: Sequence[int]) -> list:
    """Concatenate the parts between consecutive offsets."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, parts), pa.scalar("", parts.type)
    ).to_pylist()

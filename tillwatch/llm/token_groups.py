"""Align two tokenizations of a text into groups of tokens that cover the same bytes.

Neither tokenizer merges a word with the following space, so a group never crosses that boundary. Texts are therefore
split there into *words*, each including its leading spaces, and every distinct word is tokenized and aligned once.
"""

import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor

from tillwatch.llm.batches import balanced_slices, sizes_to_offsets
from tillwatch.llm.pieces import (
    MULTIBYTE_WHITESPACE,
    split_at_safe_boundaries,
    load_tokenizer,
)

# The symbol SentencePiece uses for a space.
SPACE_MARKER = "▁"
# A byte-level vocabulary maps these bytes to themselves, and all others to consecutive characters from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The pre-tokenization regex that a byte-level tokenizer applies before merging.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Short Latin-script words without trailing whitespace. They split identically under every Unicode version.
PLAIN_WORD = r"^[\x00-\x{24F}]*[\x21-\x7E\xA1-\x{24F}]$"
PLAIN_WORD_BYTES = 256
# An id pair is packed into one integer, with the first tokenizer's id shifted left by this many bits.
ID_BITS = 32
# Batch sizes in bytes of text: one for tokenizer library calls, one for alignment and lookups.
LIBRARY_BYTES, STEP_BYTES = 16 << 10, 512 << 10


class Tokens(NamedTuple):
    """The flattened token ``ids`` of a sequence of words, and the token count of each word."""

    ids: np.ndarray
    sizes: np.ndarray


class TokenizerPair:
    """A byte-level ``tokenizers`` JSON file (A) and a SentencePiece model (B). Only the driver needs the files."""

    def __init__(self, a_file: str, b_file: str):
        self.a = load_tokenizer(a_file)
        self.b = SentencePieceProcessor(model_file=b_file)
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        byte_decoder = dict(enumerate(non_printable, start=0x100))
        a_vocab = (
            self.a.id_to_token(token_id) or ""
            for token_id in range(max(self.a.get_vocab().values()) + 1)
        )
        self.a_bytes = pa.array(
            [
                token.translate(byte_decoder).encode("latin-1", "replace")
                for token in a_vocab
            ]
        )
        self.a_by_rank = self._by_rank()

        pieces = self.b.id_to_piece(list(range(self.b.get_piece_size())))
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces):
            raise ValueError(f"{b_file} makes tokens that span words")
        self.b_bytes = pa.array(
            (
                bytes.fromhex(piece[3:5])
                if self.b.is_byte(token_id)
                else piece.replace(SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        )

    def tokens(self, words: pa.Array) -> tuple[Tokens, Tokens]:
        """Encode space-prefixed ``words`` with A and B. A word that fails to round-trip in either gets no tokens."""
        # Spark already runs one task per core. encode_special_tokens is lost on serialization, so set it in the task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a.encode_special_tokens = True
        a = self._a_tokens(words)
        b = _encode_words(words, self._b_ids)
        is_lossless = _tokens_match_words(a, self.a_bytes, words) & _tokens_match_words(
            b, self.b_bytes, words
        )
        return tuple(
            Tokens(ids[np.repeat(is_lossless, sizes)], sizes * is_lossless)
            for ids, sizes in (a, b)
        )

    def _by_rank(self) -> tiktoken.Encoding | None:
        """Convert A to a tiktoken encoding, which is several times faster, or return None if the ids could differ.

        Merging by rank gives the same ids if they follow merge order and each merged token's bytes encode to itself.
        """
        config = json.loads(self.a.to_str())
        expected_pre_tokenizer = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        if (
            config["normalizer"]
            or not expected_pre_tokenizer.items()
            <= (config["pre_tokenizer"] or {}).items()
        ):
            return None
        vocab = config["model"]["vocab"]
        merged = ["".join(pair) for pair in config["model"].get("merges", ())]
        if (
            any(not token["special"] for token in config["added_tokens"])
            or [vocab.get(token) for token in merged]
            != list(range(256, 256 + len(merged)))
            or any(len(self.a.model.tokenize(token)) > 1 for token in merged)
        ):
            return None
        ranks = {
            token: rank
            for rank, token in enumerate(self.a_bytes[: 256 + len(merged)].to_pylist())
        }
        return tiktoken.Encoding(
            "a", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )

    def _a_tokens(self, words: pa.Array) -> Tokens:
        """Encode plain words in a single tiktoken call when possible, and all others with ``tokenizers``."""
        if self.a_by_rank is None:
            return _encode_words(words, self._a_ids)
        is_plain = np.asarray(pc.match_substring_regex(words, PLAIN_WORD)) & (
            _byte_lengths(words) <= PLAIN_WORD_BYTES
        )
        plain = words.filter(is_plain)
        fallback_tokens = _encode_words(words.filter(~is_plain), self._a_ids)
        text = _join_strings(plain.cast(pa.string()), np.array([0, len(plain)]), "")[
            0
        ].as_py()
        ids = self.a_by_rank.encode_to_numpy(text, disallowed_special=()).astype(
            np.int32
        )
        sizes = np.diff(
            np.searchsorted(
                sizes_to_offsets(_byte_lengths(self.a_bytes)[ids]),
                sizes_to_offsets(_byte_lengths(plain)),
            )
        )
        original_order = (
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )
        indices, sizes = _run_indices(
            sizes_to_offsets(np.append(sizes, fallback_tokens.sizes)), original_order
        )
        return Tokens(np.append(ids, fallback_tokens.ids)[indices], sizes)

    def _a_ids(self, words: list[str]) -> list[list[int]]:
        def encode(texts: list[str]) -> list[list[int]]:
            return [
                encoding.ids
                for encoding in self.a.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]

        if len(words[0]) <= LIBRARY_BYTES:
            return encode(words)
        pieces = split_at_safe_boundaries(pa.array(words))
        batches = balanced_slices(list(map(len, pieces.distinct)), LIBRARY_BYTES)
        ids_by_piece = [
            ids for batch in batches for ids in encode(pieces.distinct[batch])
        ]
        return [
            [
                token_id
                for code in pieces.codes.tolist()
                for token_id in ids_by_piece[code]
            ]
        ]

    def _b_ids(self, words: list[str]) -> list[list[int]]:
        """Encode ``words`` with B. SentencePiece adds the leading space itself, except for empty input."""
        encoded = self.b.encode([word[1:] for word in words], num_threads=1)
        return [ids or [self.b.piece_to_id(SPACE_MARKER)] for ids in encoded]


class _AlignedWords:
    """Token alignment for a batch of words. ``a_groups`` and ``b_groups`` hold each token's batch-wide group index."""

    def __init__(self, words: pa.Array, tokenizers: TokenizerPair):
        self.a, self.b = tokenizers.tokens(words)
        a_ends = np.cumsum(
            _byte_lengths(tokenizers.a_bytes)[self.a.ids], dtype=np.int64
        )
        b_ends = np.cumsum(
            _byte_lengths(tokenizers.b_bytes)[self.b.ids], dtype=np.int64
        )
        a_group_ids, b_group_ids = (
            sizes_to_offsets(np.isin(ends, other_ends, kind="table")).astype(np.int32)
            for ends, other_ends in ((a_ends, b_ends), (b_ends, a_ends))
        )
        self.a_groups = a_group_ids[:-1]
        self.b_groups = b_group_ids[:-1]
        self.group_offsets = a_group_ids[sizes_to_offsets(self.a.sizes)]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each group's id pairs, the link count per pair and the pair count per word.

        Identical ids in a group are aggregated first, so a long run of one letter avoids a quadratic cross product.
        """
        a_groups, a_ids, a_counts = _value_counts_per_group(self.a_groups, self.a.ids)
        b_groups, b_ids, b_counts = _value_counts_per_group(self.b_groups, self.b.ids)
        b_indices, n_matches = _run_indices(
            sizes_to_offsets(np.bincount(b_groups)), a_groups
        )
        pairs = np.repeat(a_ids << ID_BITS, n_matches) | b_ids[b_indices]
        pairs_per_word = np.diff(
            sizes_to_offsets(n_matches)[np.searchsorted(a_groups, self.group_offsets)]
        )
        return (
            pairs,
            np.repeat(a_counts, n_matches) * b_counts[b_indices],
            pairs_per_word,
        )

    def written(self) -> pa.Array:
        sides = [
            _join_strings(
                pa.array(tokens.ids).cast(pa.string()),
                sizes_to_offsets(np.bincount(groups)),
                ",",
            )
            for tokens, groups in ((self.a, self.a_groups), (self.b, self.b_groups))
        ]
        return _join_strings(
            pc.binary_join_element_wise(*sides, "|"), self.group_offsets, ";"
        )


class AlignedTexts:
    """Token groups and links for a batch of non-null texts, each tokenized with a leading space.

    ``pairs`` holds the distinct linked id pairs. Empty texts, and texts that fail to round-trip through either
    tokenizer, have no tokens.
    """

    def __init__(self, texts: pa.Array, tokenizers: TokenizerPair):
        words, self._codes, self._offsets = _split_into_words(texts)
        self._steps = list(balanced_slices(_byte_lengths(texts), STEP_BYTES))
        batches = list(balanced_slices(_byte_lengths(words), STEP_BYTES)) or [slice(0)]
        self._words = [_AlignedWords(words[batch], tokenizers) for batch in batches]
        pairs, self._n_links, n_pairs = map(
            np.concatenate, zip(*(batch.links() for batch in self._words))
        )
        self._pair_codes, self.pairs = pd.factorize(pairs)
        self._pair_offsets = sizes_to_offsets(n_pairs)

        n_words = np.diff(self._offsets)
        is_lossless = self._per_text(n_pairs == 0) == 0
        self._codes = self._codes[np.repeat(is_lossless, n_words)]
        self._offsets = sizes_to_offsets(n_words * is_lossless)

    def texts_per_pair(self) -> np.ndarray:
        """Return the document frequency of each id pair in ``pairs``."""
        counts = np.zeros(len(self.pairs), np.int64)
        for codes, offsets in self._in_steps():
            text_idx, codes, _ = _value_counts_per_group(
                np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), codes
            )
            indices, n_pairs = _run_indices(self._pair_offsets, codes)
            _, pair_codes, _ = _value_counts_per_group(
                np.repeat(text_idx, n_pairs), self._pair_codes[indices]
            )
            counts += np.bincount(pair_codes, minlength=len(counts))
        return counts

    def sizes(self) -> dict[str, np.ndarray]:
        """Return the token, group and link counts of each text."""
        per_word = zip(
            *(
                (batch.a.sizes, batch.b.sizes, np.diff(batch.group_offsets))
                for batch in self._words
            )
        )
        counts = map(self._per_text, map(np.concatenate, per_word))
        return dict(zip(("n_a", "n_b", "n_groups"), counts)) | {
            "n_links": self.over_links(np.ones_like(self.pairs))
        }

    def over_links(self, pair_values: np.ndarray) -> np.ndarray:
        """Sum ``pair_values``, which has one value per entry in ``pairs``, over the links of each text."""
        return self._per_text(
            np.diff(
                sizes_to_offsets(pair_values[self._pair_codes] * self._n_links)[
                    self._pair_offsets
                ]
            )
        )

    def written(self) -> Iterator[tuple[slice, pa.Array]]:
        """Yield each batch's slice of the texts, with their groups serialized as ``a1,a2|b1;a3|b2,b3``."""
        for batch, (codes, offsets) in zip(self._steps, self._in_steps()):
            yield batch, _join_strings(self._written_words.take(codes), offsets, ";")

    @cached_property
    def _written_words(self) -> pa.Array:
        return pa.concat_arrays([batch.written() for batch in self._words])

    def _in_steps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in self._steps:
            offsets = self._offsets[batch.start : batch.stop + 1]
            yield self._codes[offsets[0] : offsets[-1]], offsets - offsets[0]

    def _per_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.diff(sizes_to_offsets(word_values[codes])[offsets])
                for codes, offsets in self._in_steps()
            ]
        )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split space-prefixed texts into dictionary-encoded words, returning the distinct words, codes and offsets.

    Text ``i`` consists of the words indexed by ``codes[offsets[i]:offsets[i + 1]]``.
    """
    raw = b"".join(
        text and b" " + text
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    text_offsets = sizes_to_offsets(_byte_lengths(texts) + (_byte_lengths(texts) > 0))
    values = np.frombuffer(raw, np.uint8)
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[1:-1] = (values[:-1] > ord(" ")) & (values[1:] == ord(" "))
    is_boundary[[match.end() for match in MULTIBYTE_WHITESPACE.finditer(raw)]] = False
    is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(raw)
    ).dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(bounds, text_offsets),
    )


def _byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).to_numpy()


def _encode_words(
    words: pa.Array, encode: Callable[[list[str]], list[list[int]]]
) -> Tokens:
    strings = np.asarray(words).tolist()
    ids = [np.empty(0, np.int32)]
    sizes = [np.empty(0, np.int32)]
    for encoded in (
        encode(strings[batch])
        for batch in balanced_slices(_byte_lengths(words), LIBRARY_BYTES)
    ):
        sizes.append(np.fromiter(map(len, encoded), np.int32, len(encoded)))
        ids.append(np.fromiter(chain.from_iterable(encoded), np.int32, sizes[-1].sum()))
    return Tokens(np.concatenate(ids), np.concatenate(sizes))


def _tokens_match_words(
    tokens: Tokens, token_bytes: pa.Array, words: pa.Array
) -> np.ndarray:
    """Return a mask of the words whose tokens decode to exactly the original bytes."""
    decoded = _join_strings(
        token_bytes.take(tokens.ids), sizes_to_offsets(tokens.sizes), b""
    )
    return pc.equal(decoded, words.cast(pa.binary())).to_numpy(zero_copy_only=False)


def _join_strings(
    values: pa.Array, offsets: np.ndarray, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), values), separator
    )


def _value_counts_per_group(
    groups: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group, value and count of each distinct (group, value) pair, in sorted order."""
    keys, counts = np.unique(
        groups.astype(np.int64) << ID_BITS | values, return_counts=True
    )
    return keys >> ID_BITS, keys & (1 << ID_BITS) - 1, counts


def _run_indices(
    offsets: np.ndarray, selected_runs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated element indices of ``selected_runs`` and the length of each run."""
    starts = offsets[selected_runs]
    lengths = offsets[selected_runs + 1] - starts
    return (
        np.repeat(starts - sizes_to_offsets(lengths)[:-1], lengths)
        + np.arange(lengths.sum()),
        lengths,
    )

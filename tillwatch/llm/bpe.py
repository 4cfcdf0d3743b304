"""Byte-pair encoding and decoding of documents with a compiled token automaton."""

import hashlib
import json
import re
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwatch.llm.automaton import TokenAutomaton
from tillwatch.llm.batches import (
    BatchFunction,
    BatchCache,
    add_computed_columns,
    sizes_to_offsets,
    text_or_empty,
)
from tillwatch.llm.pieces import (
    NEVER_MATCH_PATTERN,
    FastPreTokenizer,
    split_at_safe_boundaries,
    load_tokenizer,
)

ID_BYTES = 4
PIECES_PER_BATCH = 4096
# Code point offset added to the last symbol of a word, if the vocabulary has an end-of-word suffix.
WORD_END_SHIFT = 0x1000
# The automaton treats each special token as a unique single-symbol word, numbered from this code point.
FIRST_SPECIAL_CODE_POINT = 0x10000


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Visible Latin-1 bytes represent themselves; the rest start at U+0100."""
    substitutes = map(chr, count(256))
    return {
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes): byte
        for byte in range(256)
    }


class BytePairCodec:
    """A byte-level BPE codec loaded from a ``tokenizers`` JSON file, compiled once and serialized with the tasks.

    The library is only used for normalization and pre-tokenization, as configured in the file. The automaton produces
    the tokens. All methods process rows independently, without a shuffle, so extra columns, duplicate rows and empty
    input need no special handling.
    """

    def __init__(self, tokenizer_file: str):
        tokenizer = load_tokenizer(tokenizer_file)
        spec = json.loads(tokenizer.to_str())
        alphabet = _byte_alphabet()
        _require_supported(spec, tokenizer_file)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        shift = WORD_END_SHIFT if suffix else 0
        symbols = {vocabulary[symbol]: symbol for symbol in alphabet}
        symbols |= {
            vocabulary[symbol + suffix]: chr(ord(symbol) + shift) for symbol in alphabet
        }
        merges = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b])
            for a, b in spec["model"]["merges"]
        ]
        specials = {
            token["content"]: chr(code)
            for code, token in enumerate(spec["added_tokens"], FIRST_SPECIAL_CODE_POINT)
        }
        symbols |= {
            tokenizer.token_to_id(content): chr(ord(symbol) + shift)
            for content, symbol in specials.items()
        }
        self._encoder = _Encoder(
            TokenAutomaton.compile(symbols, merges),
            _PreTokenizer(tokenizer, specials),
            shift,
        )

        labels = [
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(max(tokenizer.get_vocab().values()) + 1)
        ]
        as_bytes = spec["decoder"] is not None
        labels = [
            (
                bytes(map(alphabet.get, s))
                if as_bytes and s not in specials
                else s.encode()
            )
            for s in labels
        ]
        self._decoder = partial(
            _decode_paths, pa.array(labels, pa.binary()), b"" if as_bytes else b" "
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids`` for the full ``text``, with no added tokens, truncation or padding.

        Null or empty text yields an empty array. A special token's string in a text is encoded as that token. Very long
        texts are encoded in chunks, which gives the same ids; only a single very long word cannot be split. An existing
        ``token_ids`` column is overwritten.
        """
        return add_computed_columns(
            docs, text_or_empty(), self._encoder, "token_ids array<int>"
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded_text`` column, skipping nulls and unknown ids.

        Tokens are converted back to bytes if the file has a byte-level decoder, and joined with spaces if it has none.
        """
        ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array())
        return add_computed_columns(
            encoded_df, ids, self._decoder, "decoded_text string"
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Like ``encode``, but also add ``n_tokens`` and two checksums for auditing without storing the decoded text.

        ``ids_sha256`` hashes the ids as little-endian 32-bit integers, and ``decoded_sha256`` the output of ``decode``
        as UTF-8. Everything runs in one UDF, so a task needs one Python worker and the decoded text never leaves it.
        """
        schema = "token_ids array<int>, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
        return add_computed_columns(
            docs,
            text_or_empty(),
            partial(_round_trip, self._encoder, self._decoder),
            schema,
        )


def _require_supported(spec: dict, name: str) -> None:
    model = spec["model"]
    decoder = spec["decoder"] or {"type": "ByteLevel"}
    token_options = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    ]
    unsupported_options = [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        token[option] for token in spec["added_tokens"] for option in token_options
    ]
    is_byte_level = (
        '"ByteLevel"' in json.dumps(spec["pre_tokenizer"])
        and decoder["type"] == "ByteLevel"
    )
    if model["type"] != "BPE" or any(unsupported_options) or not is_byte_level:
        raise ValueError(
            f"{name} is not a byte-level BPE tokenizer with plain merges and special tokens"
        )


class _PreTokenizer(FastPreTokenizer):
    """Splits text into normalized words in the byte alphabet, mapping each special token to its own symbol."""

    def __init__(self, tokenizer: Tokenizer, specials: dict[str, str]):
        super().__init__(tokenizer)
        self.specials = specials
        self.special = re.compile(
            f"({'|'.join(map(re.escape, sorted(specials, key=len, reverse=True))) or NEVER_MATCH_PATTERN})"
        )

    def __call__(self, text: str) -> list[str]:
        if self.one_word.fullmatch(text):
            return [text.translate(self.spellings)]
        words = []
        for part in self.special.split(text):
            words += (
                [self.specials[part]]
                if part in self.specials
                else self.by_library(part)
            )
        return words


class _Encoder:
    def __init__(
        self, automaton: TokenAutomaton, split: _PreTokenizer, word_end_shift: int
    ):
        self.automaton = automaton
        self.split = split
        self.word_end_shift = word_end_shift
        self.piece_ids = BatchCache(self._encode_pieces)

    def __call__(self, texts: pa.Array) -> dict:
        pieces = split_at_safe_boundaries(texts)
        packed = self.piece_ids(pieces.distinct)
        offsets = sizes_to_offsets(np.fromiter(map(len, packed), np.int64)) // ID_BYTES
        piece_tokens = pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        ).take(pieces.codes)
        return {
            "token_ids": pa.ListArray.from_arrays(
                piece_tokens.offsets.take(pieces.offsets), piece_tokens.values
            )
        }

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        for batch in batched(map(self.split, pieces), PIECES_PER_BATCH):
            ids, offsets = self.automaton.encode(
                list(chain.from_iterable(batch)), self.word_end_shift
            )
            packed, offsets = (
                ids.tobytes(),
                ID_BYTES * offsets[sizes_to_offsets(list(map(len, batch)))],
            )
            yield from (packed[start:end] for start, end in pairwise(offsets.tolist()))


def _decode_paths(labels: pa.Array, separator: bytes, paths: pa.Array) -> dict:
    ids = paths.flatten().fill_null(-1).to_numpy()
    is_valid = (ids >= 0) & (ids < len(labels))
    offsets = sizes_to_offsets(paths.value_lengths().to_numpy())
    if not is_valid.all():
        ids = ids[is_valid]
        offsets = sizes_to_offsets(is_valid)[offsets]
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, labels.take(ids)), separator
    )
    return {
        "decoded_text": [text.decode(errors="replace") for text in joined.to_pylist()]
    }


def _round_trip(encode: BatchFunction, decode: BatchFunction, texts: pa.Array) -> dict:
    token_ids = encode(texts)["token_ids"]
    return {
        "token_ids": token_ids,
        "n_tokens": token_ids.value_lengths(),
        "ids_sha256": [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in token_ids
        ],
        "decoded_sha256": [
            hashlib.sha256(text.encode()).hexdigest()
            for text in decode(token_ids)["decoded_text"]
        ],
    }

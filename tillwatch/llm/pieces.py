"""Split texts at boundaries that no token can span, so each distinct piece is tokenized once, independently."""

import os
import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, normalizers, pre_tokenizers

# Translation tables that map each byte to 0 or 1.
IS_VISIBLE = bytes(byte > ord(" ") for byte in range(256))
IS_WHITESPACE = bytes(byte in b" \t\n" for byte in range(256))
IS_LETTER_OR_DIGIT = bytes(bytes([byte]).isalnum() for byte in range(256))
IS_DELIMITER = bytes(byte in b".,;:/+=&\r" for byte in range(256))
# Non-ASCII whitespace, encoded as UTF-8.
MULTIBYTE_WHITESPACE = re.compile(
    "|".join(filter(str.isspace, map(chr, range(0x80, 0x3001)))).encode()
)
# Chinese and Japanese have no spaces, so split at commas and full stops (UTF-8) that follow kana or common ideographs.
CJK_PUNCTUATION = re.compile("、|，|。".encode())
CJK_LETTER = re.compile("[ぁ-ゖァ-ヺ一-龥]")
CJK_LETTER_BYTES = 3
# A tokenizer is only compatible with splitting if it encodes this text identically whole and piece by piece.
PROBE_TEXT = (
    "It's one of the  few, e.g. in New York.\n 12 000 €\u00a0 été (да нет)\nwww.example.com - a b"
    "\t1;\t12,5;3.14:a9+/b=c&d end\r\nこれは、本です。但是，好的。"
)
# Latin, Greek and Cyrillic, whose letters do not combine with each other under Unicode normalization.
COMMON_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
NEVER_MATCH_PATTERN = "(?!)"


class Pieces(NamedTuple):
    """Dictionary-encoded pieces: text ``i`` concatenates ``distinct[code]`` over ``codes[offsets[i]:offsets[i + 1]]``."""

    distinct: list[str]
    codes: np.ndarray
    offsets: np.ndarray


def split_at_safe_boundaries(texts: pa.Array) -> Pieces:
    """Split non-null texts before whitespace that follows a word and before punctuation that follows a letter or digit.

    Word-splitting tokenizers start a new word at these boundaries, and Unicode normalization does not cross them.
    A text with no such boundary is returned as a single piece.
    """
    texts = texts.cast(pa.large_string())
    _, text_offsets, data = texts.buffers()
    text_offsets = np.frombuffer(text_offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    raw = data[text_offsets[0] : text_offsets[-1]].to_pybytes()

    def byte_mask(table: bytes) -> np.ndarray:
        return np.frombuffer(raw.translate(table), bool)

    def follows_cjk_letter(offset: int) -> bool:
        return bool(
            CJK_LETTER.fullmatch(
                raw[max(0, offset - CJK_LETTER_BYTES) : offset].decode(errors="replace")
            )
        )

    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[1:-1] = (
        byte_mask(IS_VISIBLE)[:-1] & byte_mask(IS_WHITESPACE)[1:]
        | byte_mask(IS_LETTER_OR_DIGIT)[:-1] & byte_mask(IS_DELIMITER)[1:]
    )
    is_boundary[[match.end() for match in MULTIBYTE_WHITESPACE.finditer(raw)]] = False
    is_boundary[
        [
            match.start()
            for match in CJK_PUNCTUATION.finditer(raw)
            if follows_cjk_letter(match.start())
        ]
    ] = True
    is_boundary[text_offsets - text_offsets[0]] = True
    piece_offsets = np.flatnonzero(is_boundary) + text_offsets[0]
    pieces = pa.LargeStringArray.from_buffers(
        len(piece_offsets) - 1, pa.py_buffer(piece_offsets), data
    ).dictionary_encode()
    distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Pieces(
        distinct_pieces,
        pieces.indices.to_numpy(),
        np.searchsorted(piece_offsets, text_offsets),
    )


class FastPreTokenizer:
    """Normalizes and pre-tokenizes text without special tokens into the words passed to the tokenizer's model.

    The ``tokenizers`` library is slow on short texts, and nearly every piece is a single run of letters. Its output for
    each common letter is therefore cached in ``spellings``, a translation table for pieces that match ``one_word``.
    This fast path is enabled only if it agrees with the library on a probe of all letters and no special token can
    occur inside such a word.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.normalizer = tokenizer.normalizer or normalizers.Sequence([])
        self.pre_tokenizer = tokenizer.pre_tokenizer or pre_tokenizers.Sequence([])
        prefixes = [
            prefix for prefix in " \n" if len(self.by_library(f"{prefix}a")) == 1
        ]
        letters = "".join(
            letter
            for letter in COMMON_LETTERS
            if len(self.by_library(f"a{letter}a")) == 1
        )
        self.spellings = {
            ord(char): self.by_library(f"{char}a")[0][:-1]
            for char in [*prefixes, *letters]
        }
        probes = [f"{prefix}{letters}{letters[::-1]}Σ" for prefix in ["", *prefixes]]
        probes_match = letters and all(
            self.by_library(probe) == [probe.translate(self.spellings)]
            for probe in probes
        )
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        special_tokens += list(map(self.normalizer.normalize_str, special_tokens))
        is_safe = probes_match and not any(
            content.strip().isalpha() or content in prefixes
            for content in special_tokens
        )
        self.one_word = re.compile(
            f"(?:{'|'.join(prefixes)})?[{letters}]+" if is_safe else NEVER_MATCH_PATTERN
        )

    def by_library(self, text: str) -> list[str]:
        return [
            word
            for word, _ in self.pre_tokenizer.pre_tokenize_str(
                self.normalizer.normalize_str(text)
            )
        ]


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` JSON file with truncation and padding disabled. Raise if its tokens span safe boundaries."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text = " ".join(
        [
            PROBE_TEXT,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
            PROBE_TEXT,
        ]
    )
    pieces = split_at_safe_boundaries(pa.array([text]))
    piece_token_ids = [
        tokenizer.encode(pieces.distinct[code], add_special_tokens=False).ids
        for code in pieces.codes
    ]
    if (
        list(chain.from_iterable(piece_token_ids))
        != tokenizer.encode(text, add_special_tokens=False).ids
    ):
        raise ValueError(
            f"{path} makes tokens that span words, so its texts cannot be cut into pieces"
        )
    return tokenizer


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

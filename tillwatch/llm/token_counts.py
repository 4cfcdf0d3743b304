"""Exact token counts using the ``tokenizers`` library. Token ids never leave the Spark task."""

import os
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillwatch.llm.batches import (
    BatchCache,
    add_computed_columns,
    balanced_slices,
    sizes_to_offsets,
    text_or_empty,
)
from tillwatch.llm.pieces import (
    FastPreTokenizer,
    split_at_safe_boundaries,
    load_tokenizer,
)

# The library uses about 100 bytes of memory per input byte, and is fastest when that fits in the CPU cache.
BATCH_BYTES = 4 << 10


def count_tokens(
    docs: DataFrame, tokenizer_file: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text`` for a ``tokenizers`` JSON file, with no tokens added or truncated.

    Texts are split at safe boundaries, and pieces not yet cached by the task are encoded in batches of ``batch_bytes``,
    so the library needs no more memory for a very long text than for many short ones. Only a run without whitespace or
    punctuation is encoded unsplit, using about 200 times its size in memory. A special token's string counts as that
    token. Null and empty texts have zero tokens. Rows are processed independently without a shuffle, so other columns,
    duplicate rows and empty input need no special handling. The file is only needed on the driver.
    """
    return add_computed_columns(
        docs,
        text_or_empty(),
        _TokenCounter(tokenizer_file, batch_bytes),
        "n_tokens bigint",
    )


class _TokenCounter:
    """Counts tokens per text. Plain words skip normalization and pre-tokenization, which cost more than merging."""

    def __init__(self, tokenizer_file: str, batch_bytes: int):
        self.tokenizer = load_tokenizer(tokenizer_file)
        self.batch_bytes = batch_bytes
        self.speller, self.lengths = FastPreTokenizer(self.tokenizer), BatchCache(
            self._piece_lengths
        )

    def __call__(self, texts: pa.Array) -> dict:
        pieces = split_at_safe_boundaries(texts)
        lengths = np.array(self.lengths(pieces.distinct), np.int64)
        return {
            "n_tokens": np.diff(sizes_to_offsets(lengths[pieces.codes])[pieces.offsets])
        }

    def _piece_lengths(self, pieces: list[str]) -> list[int]:
        is_plain = np.fromiter(
            map(self.speller.one_word.fullmatch, pieces), bool, len(pieces)
        )
        words = [
            piece.translate(self.speller.spellings)
            for piece in compress(pieces, is_plain)
        ]
        lengths = np.empty(len(pieces), np.int64)
        lengths[is_plain] = self._encoded_lengths(
            Tokenizer(self.tokenizer.model), words
        )
        lengths[~is_plain] = self._encoded_lengths(
            self.tokenizer, list(compress(pieces, ~is_plain))
        )
        return lengths.tolist()

    def _encoded_lengths(self, tokenizer: Tokenizer, texts: list[str]) -> list[int]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        lengths = []
        for batch in balanced_slices(
            [len(text.encode()) for text in texts], self.batch_bytes
        ):
            lengths += map(
                len, tokenizer.encode_batch_fast(texts[batch], add_special_tokens=False)
            )
        return lengths

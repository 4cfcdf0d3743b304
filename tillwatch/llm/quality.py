"""Quality rules: a hashed n-gram likelihood ratio between trusted and raw text (Xie et al., 2023), and two base rules.

Word unigrams and bigrams are hashed into buckets. The bucket counts of the trusted documents and of the raw corpus
define two multinomials, and a document's score is the mean log-probability ratio of its n-grams: near zero or above for
text that resembles the trusted documents, and well below zero for text found only in the raw corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import (
    add_computed_columns,
    bounded_slices,
    text_or_empty,
    to_utf8_bytes,
)

BUCKET_BITS = 18
PRIOR_COUNT = 10.0
MIN_LOG_RATIO = -0.1
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
WHITESPACE = b" \t\n\v\f\r"
# 2 ** 64 divided by the golden ratio, the standard multiplier for mixing hashes.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class NgramRatio:
    """The log ratio of each hash bucket's probability in trusted text to its probability in raw text."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        raw_df: DataFrame,
        trusted_df: DataFrame,
        bucket_bits: int = BUCKET_BITS,
        prior_count: float = PRIOR_COUNT,
    ) -> "NgramRatio":
        """Fit on every n-gram of both inputs. Tasks pre-aggregate their counts, and one total per bucket is collected.

        Both distributions are smoothed as if the trusted text had ``prior_count`` more n-grams in each bucket. Sparse
        buckets therefore get log ratios near zero, and an empty input gives all zeros.
        """
        trusted_counts = _bucket_counts(trusted_df, bucket_bits)
        raw_counts = _bucket_counts(raw_df, bucket_bits)
        expected_counts = (
            raw_counts * (trusted_counts.sum() / raw_counts.sum())
            if raw_counts.any()
            else trusted_counts
        )
        return cls(
            np.log((trusted_counts + prior_count) / (expected_counts + prior_count))
        )


def apply_quality_rules(
    docs: DataFrame, model: NgramRatio, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add quality metrics for the full ``text``, its ``log_ratio``, and the ``base_failed`` and ``kept`` flags.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in an
    8-word window that occurs more than once in the text). A text fails the base rules if it has under 20 words or over
    30% repeated words. Any other text is kept if its ``log_ratio`` is at least ``min_log_ratio``.

    Null and empty texts get 0 for every metric and fail. Rows are processed independently, so extra columns, duplicate
    rows and empty input need no special handling.
    """
    schema = ", ".join(
        [*(f"{name} bigint" for name in QUALITY_METRICS), "log_ratio double"]
    )
    metrics_df = add_computed_columns(
        docs, text_or_empty(), partial(_measure, model.log_ratios), schema
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= min_log_ratio),
        }
    )


class _Grams(NamedTuple):
    """The flattened n-gram hashes of a batch of texts, with each hash's source text index in ``owners``."""

    hashes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of_words(cls, texts: list[bytes]) -> "_Grams":
        hashes = [
            np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts
        ]
        return cls(
            np.concatenate(hashes),
            np.repeat(np.arange(len(texts)), list(map(len, hashes))),
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start index of every sliding window of ``width`` words within a single text."""
        n_windows = max(0, len(self.hashes) - width + 1)
        window_hashes = np.zeros(n_windows, np.uint64)
        for offset in range(width):
            window_hashes += self.hashes[offset : offset + n_windows]
            window_hashes *= HASH_MULTIPLIER
        starts = np.flatnonzero(self.owners[:n_windows] == self.owners[width - 1 :])
        return window_hashes[starts], starts

    def buckets(self, bits: int) -> "_Grams":
        """Return the bucket ids of the unigrams and bigrams."""
        bigram_hashes, starts = self.windows(2)
        bucket_ids = (np.concatenate([self.hashes, bigram_hashes]) >> 64 - bits).view(
            np.int64
        )
        return _Grams(bucket_ids, np.concatenate([self.owners, self.owners[starts]]))

    def repeated(self, width: int) -> np.ndarray:
        """Return a mask of the words in any window of ``width`` words that occurs more than once in the same text."""
        window_hashes, starts = self.windows(width)
        starts = starts[
            pd.Index(window_hashes + self.owners[starts].view(np.uint64)).duplicated(
                keep=False
            )
        ]
        is_repeated = np.zeros(len(self.hashes), bool)
        for offset in range(width):
            is_repeated[starts + offset] = True
        return is_repeated


def _bucket_counts(docs: DataFrame, bits: int) -> np.ndarray:
    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for texts in bounded_slices(batch.column(0)):
                counts += np.bincount(
                    _Grams.of_words(to_utf8_bytes(texts)).buckets(bits).hashes,
                    minlength=len(counts),
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts_df = docs.select(text_or_empty()).mapInArrow(
        count_partition_ngrams, "bucket bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), 1 << bits)


def _measure(log_ratios: np.ndarray, batch: pa.Array) -> dict:
    texts = to_utf8_bytes(batch)
    words = _Grams.of_words(texts)
    ngrams = words.buckets(len(log_ratios).bit_length() - 1)
    sum_per_text = partial(np.bincount, minlength=len(texts))
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "n_words": sum_per_text(words.owners),
        "word_chars": pc.utf8_length(batch).to_numpy()
        - _count_characters(texts, WHITESPACE),
        "n_symbols": _count_characters(texts, SYMBOLS),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": sum_per_text(words.owners[words.repeated(REPEAT_WINDOW)]),
        "log_ratio": sum_per_text(ngrams.owners, log_ratios[ngrams.hashes])
        / np.maximum(1, sum_per_text(ngrams.owners)),
    }


def _count_characters(texts: list[bytes], characters: bytes) -> np.ndarray:
    return np.array(
        [len(text) - len(text.translate(None, characters)) for text in texts], np.int64
    )

"""Substring deduplication using content-defined chunking with a gear rolling hash (Xia et al., 2014).

Chunk boundaries are placed at both ends of a text and after the word with the minimum gear hash in each sliding window
of ``cut_window`` words. A chunk extends from one boundary to the first boundary at least ``min_chunk_words`` later.
Every boundary starts a chunk, so chunks overlap and do not depend on where earlier chunks end: an insertion affects
only the chunks that touch it. Chunks are deduplicated by digest, keeping the first occurrence.

A non-whitespace run that is too long to be a word, such as Chinese text or encoded data, counts as one word per
``word_bytes``. It gets boundaries at both ends and after the minimum-hash character in each ``cut_window`` words.

With the defaults, every duplicate passage of 50 words or 400 unspaced bytes is detected regardless of context, and
nothing shorter than 24 words or 192 unspaced bytes is removed. Words between a passage's ends and its outermost
boundaries are retained, about four on each side.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.batches import sizes_to_offsets, text_or_empty
from tillwatch.llm.rows import (
    DOCUMENT_KEY,
    attach,
    select_key_and_text,
    unused_column_name,
)
from tillwatch.workspace import materialize

# The hash shifts by one bit per byte, so its width in bits is also the rolling window size in bytes.
GEAR_BITS = 16
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> GEAR_BITS for byte in range(256)],
    np.uint16,
)
IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
CHUNK_SCHEMA = "doc_id bigint, text_hash bigint, digest bigint, size int, start int, end int, known_repeat boolean"
UTF32_BYTES = 4
# The decoder strips one byte order mark, so prepend one to each slice to preserve any BOM in the text itself.
UTF32_BOM = "\ufeff".encode("utf-32-be")


def gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every byte, doubling the window size on each pass."""
    hashes = GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    window_size = 1
    while window_size < GEAR_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Chunks texts so that any two sharing a run of ``min_chunk_words + 2 * cut_window + 6`` words share a chunk."""

    min_chunk_words: int = 24
    cut_window: int = 10
    max_word_bytes: int = 32
    word_bytes: int = 8

    def chunks(self, text: bytes) -> np.ndarray:
        """Return one row per chunk: whitespace-normalized digest and byte size, then start and end in code points."""
        raw = np.frombuffer(text, np.uint8)
        word_bounds = np.flatnonzero(
            np.diff(IS_WORD_BYTE.take(raw), prepend=False, append=False)
        )
        word_sizes = word_bounds[1::2] - word_bounds[::2]
        min_size = self.min_chunk_words * self.word_bytes
        weighted_offsets = sizes_to_offsets(
            np.where(word_sizes > self.max_word_bytes, word_sizes, self.word_bytes)
        )
        if weighted_offsets[-1] < min_size:
            return np.empty((0, 4), np.int64)
        normalized = b" " + b" ".join(text.split())
        word_offsets = sizes_to_offsets(word_sizes + 1)
        cuts = self._cuts(normalized, word_offsets, word_sizes)
        word_idx = np.searchsorted(word_offsets, cuts, "right") - 1
        offset_in_word = np.maximum(cuts - word_offsets[word_idx] - 1, 0)
        weighted_cuts = weighted_offsets[word_idx] + offset_in_word
        start_idx = np.flatnonzero(weighted_cuts + min_size <= weighted_offsets[-1])
        end_idx = np.searchsorted(weighted_cuts, weighted_cuts[start_idx] + min_size)
        if end_idx[-1] < len(cuts) - 1:
            # One chunk must extend to the end of the text, or an exact duplicate would keep its trailing words.
            start_idx = np.append(start_idx, start_idx[-1])
            end_idx = np.append(end_idx, len(cuts) - 1)
        starts = cuts[start_idx] + (offset_in_word[start_idx] == 0)
        ends = cuts[end_idx]
        contents = (
            normalized[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )
        digests = np.fromiter(map(xxhash.xxh3_64_intdigest, contents), np.uint64)
        text_offsets = np.append(word_bounds[::2], len(raw))[word_idx] + offset_in_word
        text_offsets -= np.searchsorted(np.flatnonzero(raw >> 6 == 0b10), text_offsets)
        return np.column_stack(
            [
                digests.view(np.int64),
                ends - starts,
                text_offsets[start_idx],
                text_offsets[end_idx],
            ]
        )

    def _cuts(
        self, normalized: bytes, word_offsets: np.ndarray, word_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the sorted byte offsets of the chunk boundaries in a text with one space before each word."""
        hashes = gear_hashes(normalized)
        long_runs = np.flatnonzero(word_sizes > self.max_word_bytes)
        windows = sliding_window_view(
            hashes[word_offsets[1:] - 1], min(self.cut_window, len(word_sizes))
        )
        is_cut = np.zeros(len(word_offsets), bool)
        is_cut[[0, -1]] = is_cut[
            windows.argmin(axis=1) + np.arange(1, len(windows) + 1)
        ] = True
        is_cut[long_runs] = is_cut[long_runs + 1] = True
        cuts = [word_offsets[is_cut]]
        width = self.cut_window * self.word_bytes
        for run in long_runs[word_sizes[long_runs] > width]:
            start = word_offsets[run] + 2
            end = word_offsets[run + 1]
            is_continuation_byte = (
                np.frombuffer(normalized, np.uint8)[start:end] >> 6 == 0b10
            )
            ranks = (
                is_continuation_byte.astype(np.int64) << GEAR_BITS
                | hashes[start - 1 : end - 1]
            )
            cuts.append(start + _window_minima(ranks, width))
        return np.sort(np.concatenate(cuts))

    def chunk_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``CHUNK_SCHEMA`` batches for keyed documents. ``known_repeat`` flags duplicates within a batch."""
        for batch in filter(len, batches):
            keys = zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist())
            row_by_key = {
                (doc_id is None, doc_id, text_hash): row
                for row, (doc_id, text_hash) in enumerate(keys)
            }
            rows, texts = [row_by_key[key] for key in sorted(row_by_key)], batch["text"]
            doc_chunks = [
                self.chunks(texts[row].as_buffer().to_pybytes()) for row in rows
            ]
            key_cols = {
                name: batch[name].take(np.repeat(rows, list(map(len, doc_chunks))))
                for name in DOCUMENT_KEY
            }
            digest, size, start, end = np.concatenate(doc_chunks).T
            order = np.argsort(digest, kind="stable")
            known_repeat = np.zeros(len(order), bool)
            known_repeat[order[1:]] = (np.diff(digest[order]) == 0) & (
                np.diff(size[order]) == 0
            )
            span_cols = {
                "size": size.astype(np.int32),
                "start": start.astype(np.int32),
                "end": end.astype(np.int32),
            }
            yield pa.record_batch(
                {
                    **key_cols,
                    "digest": digest,
                    **span_cols,
                    "known_repeat": known_repeat,
                }
            )


def repeated_spans(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return one row per document that duplicates an earlier chunk, with its key and sorted, disjoint ``spans``.

    Each span is a (start, end) pair of zero-based code point offsets. ``end`` is exclusive, and the span includes the
    whitespace after its last word.
    """
    chunks = (
        select_key_and_text(docs)
        .withColumn("text", text_or_empty())
        .mapInArrow(chunker.chunk_batches, CHUNK_SCHEMA)
    )
    # Salt known duplicates to avoid skew: even a very common chunk sends only one row per batch to its unsalted key.
    window = Window.partitionBy(
        "digest", "size", F.when(F.col("known_repeat"), F.hash(*DOCUMENT_KEY, "start"))
    )
    rank = F.rank().over(
        window.orderBy(F.asc_nulls_last("doc_id"), "text_hash", "start")
    )
    duplicates = chunks.withColumn("rank", rank).where("known_repeat OR rank > 1")
    by_doc = duplicates.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("chunks")
    )
    return by_doc.select(*DOCUMENT_KEY, _merged(F.col("chunks")).alias("spans"))


def remove_repeated_passages(
    docs: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Remove duplicate chunks from ``text``, adding ``removed_spans`` (original offsets) and ``n_removed_chars``.

    The first occurrence of each chunk is kept, ordered by document id (nulls last), text hash and start offset.
    Duplicate rows count as one document and get identical output. Null, empty and short texts are unchanged, a fully
    duplicated text becomes blank, and empty input gives empty output. Each text is chunked in full, using memory
    proportional to its length, and duplicates within a text are also removed. Existing columns with the same names as
    the two outputs are overwritten; all others pass through.
    """

    def build_columns(match: Column) -> dict[str, Column]:
        spans = F.coalesce(match["spans"], F.array())
        n_removed = F.aggregate(
            spans,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        return {
            "text": _remove_spans(match["spans"]),
            "removed_spans": spans,
            "n_removed_chars": n_removed,
        }

    return attach(docs, materialize(repeated_spans(docs, chunker)), build_columns)


def trim_repeated_passages(
    docs: DataFrame, length_column: str | None = None, chunker: Chunker = Chunker()
) -> DataFrame:
    """Deduplicate like ``remove_repeated_passages``, but add no columns and drop documents left blank by trimming.

    If given, ``length_column`` is updated to the length in code points of each trimmed text.
    """
    flag_column = unused_column_name(docs, "was_cut")
    spans = materialize(repeated_spans(docs, chunker))
    trimmed = attach(
        docs,
        spans,
        lambda match: {
            "text": _remove_spans(match["spans"]),
            flag_column: match.isNotNull(),
        },
    )
    if length_column:
        length = F.when(F.col(flag_column), F.length("text")).otherwise(
            F.col(length_column)
        )
        trimmed = trimmed.withColumn(length_column, length)
    return trimmed.where(~F.col(flag_column) | F.col("text").rlike(r"\S")).drop(
        flag_column
    )


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct indices of each sliding window's first minimum, using doubling to avoid copying windows."""
    minima = values * len(values) + np.arange(len(values))
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    return np.unique(minima % len(values))


def _remove_spans(spans: Column) -> Column:
    """Remove ``spans`` from ``text``. Slices in UTF-32, because each UTF-8 slice would scan from the start."""

    def join_remaining(utf32: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            segment = utf32.substr(UTF32_BYTES * start + 1, UTF32_BYTES * (end - start))
            return F.decode(F.concat(F.lit(UTF32_BOM), segment), "UTF-32")

        length = (F.length(utf32) / UTF32_BYTES).cast("int")
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], length)
        return F.array_join(F.zip_with(starts, ends, decode_slice), "")

    encoded_once = F.array(F.encode(text_or_empty(), "UTF-32"))
    return F.when(spans.isNull(), F.col("text").cast("string")).otherwise(
        F.transform(encoded_once, join_remaining)[0]
    )


def _merged(chunks: Column) -> Column:
    """Merge sorted chunks into disjoint spans. End offsets never decrease, so only adjacent chunks are compared."""
    opening = F.filter(
        chunks,
        lambda chunk, i: (i == 0) | (chunk["start"] > F.get(chunks, i - 1)["end"]),
    )
    closing = F.filter(
        chunks,
        lambda chunk, i: F.coalesce(
            chunk["end"] < F.get(chunks, i + 1)["start"], F.lit(True)
        ),
    )
    return F.zip_with(
        opening,
        closing,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )

"""Align two tokenizers over a corpus: find the tokens that cover the same bytes, and each pair's document frequency.

The first pass aligns every text and records the linked id pairs. Each shard of the distinct pairs gets a minimal
perfect hash function, so tasks can count into dense vectors, which are summed by tree aggregation. The second pass
aligns the texts again and looks up their pairs, verifying the key in every slot. Texts and links are never shuffled.

Pairs are range-partitioned by their first id, so each shard can find the most frequent links of its ids locally. If the
shards are too large to send to every task at once, the second pass runs once for each group of shards that fits.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import balanced_slices, text_or_empty
from tillwatch.llm.perfect_hash import PerfectHash
from tillwatch.llm.rows import unused_column_name
from tillwatch.llm.token_groups import ID_BITS, AlignedTexts, TokenizerPair
from tillwatch.operators.vector_sums import tree_sum
from tillwatch.workspace import Relay, materialize

# Bytes of text aligned at a time. Larger slices have more repeated words, which are tokenized only once.
SLICE_BYTES = 24 << 20
# Maximum pairs per shard, and per lookup table sent to a task (about 70 MB). One id's pairs are never split.
SHARD_PAIRS, TABLE_PAIRS = 64 << 10, 4 << 20
SIZES = ("n_a", "n_b", "n_groups", "n_links")
LOOKED_UP = ("n_best", "count_sum")


class _Shard:
    """A deserialized shard for one range of first ids, with ``keys`` stored in the slots ``function`` assigns them."""

    def __init__(self, shard: int, words: bytes, level_words: bytes, keys: bytes):
        self.number = shard
        self.keys = np.frombuffer(keys, np.int64)
        self.function = PerfectHash(
            np.frombuffer(words, np.uint64), np.frombuffer(level_words, np.int64)
        )
        self.lowest, self.highest = self.keys.min(), self.keys.max()

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``pairs`` present in this shard, and their hash slots."""
        indices = np.flatnonzero((pairs >= self.lowest) & (pairs <= self.highest))
        slots = self.function.slots(pairs[indices])
        is_match = (slots >= 0) & (self.keys[slots] == pairs[indices])
        return indices[is_match], slots[is_match]


@dataclass(frozen=True)
class TokenAlignment:
    """The document frequency of each linked pair of an A id and a B id in a corpus.

    A text's tokens are split into *groups* at the byte offsets where both tokenizers end a token, and every A token is
    *linked* to every B token in its group. ``tallies`` holds the partial counts per slice, ``shards`` the hash
    functions, and ``tables`` the ranges of shards that fit in one task.
    """

    tokenizers: TokenizerPair
    tallies: DataFrame
    shards: DataFrame
    tables: Sequence[slice]

    @classmethod
    def fit(cls, docs: DataFrame, tokenizers: TokenizerPair) -> "TokenAlignment":
        """Count linked pairs over the full ``text`` of every row. Duplicate rows count as separate documents."""
        texts = docs.select(text_or_empty().alias("text"))
        counts = materialize(
            texts.mapInArrow(
                partial(_count_links, tokenizers), "pair bigint, n_documents bigint"
            )
        )
        pairs = materialize(counts.select("pair").distinct()).withColumn(
            "a_id", F.shiftright("pair", ID_BITS)
        )

        # One row per id, so the vocabulary size bounds what is collected and broadcast here.
        per_id = pairs.groupBy("a_id").count().toArrow().sort_by("a_id")
        n_pairs = per_id["count"].to_numpy()
        id_ranges = list(balanced_slices(n_pairs, SHARD_PAIRS))
        shard_ids = pa.array(
            [shard_id for shard_id, ids in enumerate(id_ranges) for _ in n_pairs[ids]],
            pa.int64(),
        )
        shard_lookup = docs.sparkSession.createDataFrame(
            per_id.select(["a_id"]).append_column("shard", shard_ids)
        )
        sharded = (
            pairs.join(F.broadcast(shard_lookup), "a_id")
            .select("shard", "pair")
            .groupBy("shard")
        )
        shards = sharded.applyInArrow(
            _build_shard_hash,
            "shard bigint, words binary, level_words binary, keys binary",
        )
        tables = list(
            balanced_slices([n_pairs[ids].sum() for ids in id_ranges], TABLE_PAIRS)
        ) or [slice(0, 0)]
        return cls(tokenizers, counts, materialize(shards), tables)

    def pair_counts(self) -> DataFrame:
        """Return ``a_id``, ``b_id`` and ``n_documents`` for every linked pair, mapping one vocabulary to the other."""
        totals = self.tallies.groupBy("pair").agg(
            F.sum("n_documents").alias("n_documents")
        )
        return totals.selectExpr(
            f"pair >> {ID_BITS} AS a_id",
            f"pair % {1 << ID_BITS} AS b_id",
            "n_documents",
        )

    def align(self, docs: DataFrame) -> DataFrame:
        """Add the token ``groups`` of each ``text``, formatted as ``a1,a2|b1;a3|b2,b3``, and six count columns.

        ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count its tokens, groups and links. ``count_sum`` is the sum of
        its links' corpus counts, and ``n_best`` is the number of links with the highest count for their A id, including
        ties. A pair never linked in the corpus has a count of 0 and is excluded from ``n_best``.

        A space is prepended to the text, and special token strings are treated as plain text. A text gets zero counts
        and empty groups if it is null or empty, or if either tokenizer cannot reproduce it exactly. Long texts are not
        truncated; memory is only a concern for megabytes of text without a space, which need about 100 times their
        size. Rows are processed independently, so extra columns, duplicate rows and empty input need no special
        handling. The results overwrite columns of the same name.
        """
        temp_col = unused_column_name(docs, "found")
        relay = Relay(docs.sparkSession)
        docs = docs.withColumns(
            dict.fromkeys((*SIZES, *LOOKED_UP), F.lit(0).cast("bigint"))
        )
        for shard_range in self.tables:
            is_last = shard_range is self.tables[-1]
            results = {name: F.col(name) + F.col(temp_col)[name] for name in LOOKED_UP}
            results |= {
                name: F.col(temp_col)[name] for name in (*SIZES, "groups") if is_last
            }
            docs = (
                docs.withColumn(temp_col, self._looked_up(shard_range))
                .withColumns(results)
                .drop(temp_col)
            )
            docs = docs if is_last else relay.store(docs)
        return docs

    def _looked_up(self, shard_range: slice) -> Column:
        """Return a struct column of each row's alignment results, using only the shards in ``shard_range``."""
        shard_rows = self.shards.where(
            F.col("shard").between(shard_range.start, shard_range.stop - 1)
        ).toArrow()
        shards = [_Shard(**row) for row in shard_rows.to_pylist()]
        counts = tree_sum(self.tallies, partial(_dense_counts, shards), np.int64)
        is_best = {
            shard.number: _is_most_frequent_link(shard.keys, counts[shard.number])
            for shard in shards
        }
        tokenizers = self.tokenizers

        @F.arrow_udf(
            ", ".join(
                [*(f"{name} bigint" for name in (*SIZES, *LOOKED_UP)), "groups string"]
            )
        )
        def align_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in _iter_text_slices(batches):
                yield from _iter_alignment_results(
                    AlignedTexts(texts, tokenizers), shards, [is_best, counts]
                )

        # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on one of its outputs.
        return align_udf.asNondeterministic()(text_or_empty())


def _iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield from (
            texts[part]
            for part in balanced_slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        )


def _count_links(
    tokenizers: TokenizerPair, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_pairs(aligned: AlignedTexts) -> pa.RecordBatch:
        counts = aligned.texts_per_pair()
        return pa.record_batch(
            {"pair": aligned.pairs[counts > 0], "n_documents": counts[counts > 0]}
        )

    return (
        count_pairs(AlignedTexts(texts, tokenizers))
        for texts in _iter_text_slices(b["text"] for b in batches)
    )


def _build_shard_hash(shard: pa.Table) -> pa.Table:
    pairs = shard["pair"].to_numpy()
    perfect_hash = PerfectHash.of(pairs)
    keys = np.empty_like(pairs)
    keys[perfect_hash.slots(pairs)] = pairs
    serialized = {
        name: [array.tobytes()]
        for name, array in (perfect_hash._asdict() | {"keys": keys}).items()
    }
    return pa.table({"shard": shard["shard"][:1]} | serialized)


def _dense_counts(
    shards: Sequence[_Shard], batches: Iterable[pa.RecordBatch]
) -> dict[int, np.ndarray]:
    counts = {shard.number: np.zeros(len(shard.keys), np.int64) for shard in shards}
    for batch in batches:
        for shard in shards:
            indices, slots = shard.find(batch["pair"].to_numpy())
            np.add.at(
                counts[shard.number], slots, batch["n_documents"].to_numpy()[indices]
            )
    return counts


def _is_most_frequent_link(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    a_ids = keys >> ID_BITS
    max_counts = np.zeros(a_ids.max() + 1, np.int64)
    np.maximum.at(max_counts, a_ids, counts)
    return counts == max_counts[a_ids]


def _iter_alignment_results(
    aligned: AlignedTexts, shards: Sequence[_Shard], slot_values: Sequence[dict]
) -> Iterator[pa.StructArray]:
    """Yield result batches. ``slot_values`` holds a link's contribution by ``LOOKED_UP`` metric, shard and slot."""
    pair_values = np.zeros((len(slot_values), len(aligned.pairs)), np.int64)
    for shard in shards:
        indices, slots = shard.find(aligned.pairs)
        pair_values[:, indices] = [
            values[shard.number][slots] for values in slot_values
        ]
    metrics = aligned.sizes() | dict(
        zip(LOOKED_UP, map(aligned.over_links, pair_values))
    )
    for row_slice, groups in aligned.written():
        columns = [pa.array(column[row_slice]) for column in metrics.values()]
        yield pa.StructArray.from_arrays([*columns, groups], [*metrics, "groups"])

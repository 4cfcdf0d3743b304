"""Near-duplicate detection with SimHash (Charikar, 2002) and covering locality-sensitive hashing (Pagh, 2016).

Each LSH table buckets the distinct fingerprints by the bits under one mask. The masks are built so that any
``max_distance`` bits all lie outside at least one of them, so there are no false negatives. A bucket too large for
pairwise comparison is split recursively in the same way, using the bits outside its mask.
"""

from functools import partial, reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.batches import add_computed_columns, text_or_empty, to_utf8_bytes
from tillwatch.llm.components import find_component_roots
from tillwatch.llm.rows import DOCUMENT_KEY, select_key_and_text, unused_column_name
from tillwatch.llm.salting import salted_lookup, with_group_minimum, with_group_size
from tillwatch.sources.schemas import quote_identifier
from tillwatch.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_SIZE = 1024
HASH_SEED = 42
FINGERPRINT_BITS = 64


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, a bigint holding the bitwise majority of the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle, and a
    null or blank text has fingerprint zero. Every shingle is counted regardless of text length, and ties resolve to 0.
    An existing ``fingerprint`` column is replaced, and all others are preserved.
    """
    return add_computed_columns(
        docs,
        text_or_empty(),
        partial(_compute_fingerprints, shingle_words),
        "fingerprint bigint",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row, with only ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the group's
    minimum id) and ``is_first``, which flags the document with that id. Null and blank texts are linked like any other.
    Null ids sort last, so ``component_id`` is null only if all ids in the group are null. Ties on id are broken by
    text hash, duplicate rows get identical results, and empty input gives empty output.
    Texts are never truncated. Other columns are not read, so their names cannot collide.
    """
    fingerprints_df = materialize(
        fingerprints(select_key_and_text(docs), shingle_words).drop("text")
    )
    roots_df = find_component_roots(
        near_duplicate_edges(
            fingerprints_df.select("fingerprint").distinct(), max_distance, bucket_size
        )
    )
    components_df = salted_lookup(
        fingerprints_df,
        roots_df.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    components_df = materialize(
        components_df.withColumn("parent", F.coalesce("parent", "fingerprint"))
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY)
    return with_group_minimum(components_df, ["parent"], "first", sort_key).select(
        *DOCUMENT_KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per group from ``near_duplicate_groups``, keeping its first document.

    If several rows share that id and text, the other columns break the tie.
    """
    key_col = unused_column_name(docs, "key")
    row_number_col = unused_column_name(docs, "copy")
    canonical_df = near_duplicate_groups(docs, shingle_words, max_distance).where(
        "is_first"
    )
    canonical_df = materialize(
        canonical_df.select(F.concat_ws(":", *DOCUMENT_KEY).alias(key_col))
    )
    tiebreaker = F.struct(
        *(quote_identifier(name) for name in docs.columns if name != "text")
    ).cast("string")
    keyed_df = docs.withColumn(
        key_col, F.concat_ws(":", "doc_id", F.xxhash64(F.col("text").cast("string")))
    )
    # Spark also applies this window limit before the shuffle, and the join does not need to shuffle the texts again.
    deduplicated_df = keyed_df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
    ).where(F.col(row_number_col) == 1)
    return deduplicated_df.join(canonical_df, key_col, "left_semi").drop(
        key_col, row_number_col
    )


def covering_masks(base_mask: int, max_distance: int) -> list[int]:
    """Return signed 64-bit masks extending ``base_mask``, so any ``max_distance`` other bits lie outside one of them.

    Each free bit is assigned a vector of ``max_distance + 1`` bits, and each table selects the bits whose vector has an
    odd dot product with the table id. ``max_distance`` vectors cannot span the space, so some table is orthogonal to
    all of them.
    """
    vectors = sorted(range(1, 2 << max_distance), key=int.bit_count)
    bit_values = [1 << bit for bit in range(FINGERPRINT_BITS - 1)] + [
        -1 << FINGERPRINT_BITS - 1
    ]
    free_bits = list(
        zip((value for value in bit_values if not value & base_mask), cycle(vectors))
    )
    return [
        base_mask
        + sum(
            value for value, vector in free_bits if (vector & table_id).bit_count() % 2
        )
        for table_id in vectors
    ]


def near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return (``node``, ``parent``) edges with the same connected components as all pairs within ``max_distance``.

    The input fingerprints must be distinct. A bucket yields fewer edges than it has members. ``bucket_size`` limits the
    cost of comparing one bucket and does not affect the components.
    """
    if max_distance < 0 or bucket_size < 1 << max_distance:
        raise ValueError(
            "max_distance must not be negative, and bucket_size must be at least 2 ** max_distance"
        )
    within_limit = (F.col("size") <= bucket_size) | (
        FINGERPRINT_BITS - F.bit_count("mask") < bucket_size.bit_length()
    )
    oversized_df, oversized_masks, candidate_dfs = (
        fingerprints_df.withColumn("mask", F.lit(0).cast("bigint")),
        [0],
        [],
    )
    while oversized_masks:
        mask_families = [covering_masks(mask, max_distance) for mask in oversized_masks]
        refined_masks = F.map_from_arrays(F.lit(oversized_masks), F.lit(mask_families))
        masked_df = oversized_df.select(
            "fingerprint",
            F.explode(F.array_distinct(refined_masks[F.col("mask")])).alias("mask"),
        )
        bucketed_df = masked_df.selectExpr(
            "fingerprint", "bigint(mask) AS mask", "fingerprint & mask AS bucket"
        )
        collisions_df = materialize(
            with_group_size(bucketed_df, ["mask", "bucket"], "size").where("size > 1")
        )
        candidate_dfs.append(collisions_df.where(within_limit))
        oversized_df = collisions_df.where(~within_limit)
        oversized_masks = [
            row.mask for row in oversized_df.select("mask").distinct().collect()
        ]
    buckets_df = (
        reduce(DataFrame.union, candidate_dfs)
        .groupBy("mask", "bucket")
        .agg(F.collect_set("fingerprint").alias("node"))
    )
    parents_df = add_computed_columns(
        buckets_df,
        F.col("node"),
        partial(_bucket_components, max_distance),
        "parent array<bigint>",
    )
    return parents_df.select(F.inline(F.arrays_zip("node", "parent"))).where(
        "parent < node"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict:
    majority_bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row, text in enumerate(to_utf8_bytes(texts)):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        majority_bits[row] = bit_counts > len(hashes) // 2
    return {"fingerprint": np.packbits(majority_bits).view(np.int64)}


def _bucket_components(max_distance: int, buckets: pa.Array) -> dict:
    """Label each bucket member with the minimum fingerprint of its connected component within that bucket."""
    parents = []
    for bucket in buckets:
        members = bucket.values.to_numpy()
        adjacency = (
            np.bitwise_count((members[:, None] ^ members).view(np.uint64))
            <= max_distance
        )
        labels, previous_labels = members, None
        while not np.array_equal(labels, previous_labels):
            labels, previous_labels = (
                np.where(adjacency, labels, labels[:, None]).min(axis=1),
                labels,
            )
        parents.append(labels)
    return {"parent": parents}

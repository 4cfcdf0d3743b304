"""Find benchmark items inside documents with a size-partitioned MinHash containment search, in pure Spark SQL.

The *containment* of an item in a document is the fraction of the item's distinct shingles found in the document. Their
Jaccard similarity is tiny when the document is long, so fixed-length signatures would not collide. As in LSH Ensemble
(Zhu et al., 2016), the index is therefore partitioned by set size and tuned to each partition's upper bound:

1. Items are partitioned by size at powers of two. An item's signature is its k smallest shingle hashes, where k
   exceeds the number of shingles that the partition's largest item can be missing and still count as contained.
2. A document's signature is all its hashes up to the largest in the index, so it grows with the document.
3. A pair is a candidate if the signatures share as many hashes as a contained item must. There are no false negatives.
4. Candidates are verified with an exact count of the item's shingles that occur anywhere in the document.
"""

import math
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.rows import (
    DOCUMENT_KEY,
    attach,
    select_key_and_text,
    unused_column_name,
)
from tillwatch.llm.salting import salted_lookup, with_group_size
from tillwatch.workspace import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Signature hashes a contained item is guaranteed to match, so that one common phrase does not produce a candidate.
MIN_SIGNATURE_HITS = 2
# Signature hashes per broadcast, about 100 MB. A larger index is searched in blocks, with one scan per block.
BLOCK_ENTRIES = 2_000_000


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Return a row per document and item (``item_id``, ``text``) whose ``containment`` is at least ``min_containment``.

    Words are lowercased runs of letters and digits. An item shorter than a shingle is treated as one shingle, and
    matches every document that contains its words consecutively. Null texts and texts with no words match nothing. Ids
    may be null or non-unique, rows are deduplicated by id and text, and empty input returns no rows. Long documents are
    searched in full, and their length does not reduce the containment. Other columns of either table are not read.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    keyed_items = items.select(
        F.xxhash64("item_id", "text").alias("item"), "item_id", "text"
    )
    item_shingles = _hash_shingles(
        keyed_items, ["item", "item_id"], [shingle_words]
    ).distinct()
    item_shingles = materialize(
        item_shingles.withColumn("size", F.count("*").over(Window.partitionBy("item")))
    )
    index = materialize(_build_signature_index(item_shingles, min_containment))
    widths = _get_shingle_widths(items, shingle_words)
    candidates = _find_candidates(
        _hash_shingles(select_key_and_text(docs), DOCUMENT_KEY, widths),
        index,
        block_entries,
    )

    doc_keys = materialize(candidates.select(*DOCUMENT_KEY).distinct())
    candidate_docs = attach(
        select_key_and_text(docs), doc_keys, lambda match: {"listed": match.isNotNull()}
    ).where("listed")
    doc_shingles = _hash_shingles(candidate_docs, DOCUMENT_KEY, widths).toDF(
        "in_doc", "in_text", "present"
    )
    join_cond = F.expr(
        "shingle = present AND text_hash = in_text AND doc_id <=> in_doc"
    )
    shared = salted_lookup(candidates, item_shingles, ["item"]).join(
        doc_shingles.hint("merge"), join_cond, "left_semi"
    )
    counts = shared.groupBy(*DOCUMENT_KEY, "item", "item_id", "size").count()
    contained = counts.where(
        F.col("size") - F.col("count")
        <= _max_missing_shingles(F.col("size"), min_containment)
    )
    return contained.select(
        *DOCUMENT_KEY, "item_id", (F.col("count") / F.col("size")).alias("containment")
    )


def flag_contaminated(docs: DataFrame, items: DataFrame, **search_options) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the ``item_id`` and ``containment`` of the highest-containment item.

    See ``find_contained_items`` for ``search_options`` and edge cases. Ties are broken by the smallest item id. A clean
    document has a null item id and a containment of 0. Existing columns with these four names are overwritten.
    """
    top_item = F.min_by(
        "item_id", F.struct(-F.col("containment"), F.isnull("item_id"), "item_id")
    )
    matches = find_contained_items(docs, items, **search_options).groupBy(*DOCUMENT_KEY)
    summary = matches.agg(
        F.count("*").alias("n_items"),
        top_item.alias("item_id"),
        F.max("containment").alias("share"),
    )
    return attach(
        docs,
        materialize(summary),
        lambda match: {
            "contaminated": match.isNotNull(),
            "n_items": F.coalesce(match["n_items"], F.lit(0)),
            "item_id": match["item_id"],
            "containment": F.coalesce(match["share"], F.lit(0.0)),
        },
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **search_options) -> DataFrame:
    """Drop the rows in which ``find_contained_items`` finds an item, leaving the rest unchanged."""
    contaminated = materialize(
        find_contained_items(docs, items, **search_options)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    clean_col = unused_column_name(docs, "clean")
    return (
        attach(docs, contaminated, lambda match: {clean_col: match.isNull()})
        .where(F.col(clean_col))
        .drop(clean_col)
    )


def count_hits_per_item(
    docs: DataFrame, items: DataFrame, **search_options
) -> DataFrame:
    """Return one row per ``item_id``, with the ``n_documents`` that contain it and the ``n_words`` in its text.

    This shows which test items have leaked, and which are so short or common that ``drop_contaminated`` would remove
    clean documents because of them. Texts that share an id, including null, count as one item with the shortest text's
    length. An item that is null, has no words or is never matched has zero documents. Duplicate documents count once.
    """
    matches = (
        find_contained_items(docs, items, **search_options)
        .select(*DOCUMENT_KEY, "item_id")
        .distinct()
    )
    lengths = items.select(
        "item_id", F.greatest(F.size(_words()), F.lit(0)).alias("n_words")
    )
    combined = lengths.unionByName(matches, allowMissingColumns=True)
    return combined.groupBy("item_id").agg(
        F.count("text_hash").alias("n_documents"), F.min("n_words").alias("n_words")
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)


def _get_shingle_widths(items: DataFrame, shingle_words: int) -> list[int]:
    """Return the widths to shingle documents at: ``shingle_words`` and the word count of every shorter item."""
    sizes = items.select(F.size(_words()).alias("n_words")).where(
        F.col("n_words").between(1, shingle_words - 1)
    )
    return [shingle_words, *sorted(row.n_words for row in sizes.distinct().collect())]


def _hash_shingles(
    df: DataFrame, keys: Sequence[str], widths: Sequence[int]
) -> DataFrame:
    """Return one row per distinct shingle hash of each text, across all ``widths``."""

    def hash_ngrams(width: int) -> Column:
        starts = F.when(
            F.size("words") > 0,
            F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1))),
        )
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice("words", start, width))
        )

    words = df.select(*keys, _words().alias("words"))
    return words.select(
        *keys,
        F.explode(F.array_distinct(reduce(F.concat, map(hash_ngrams, widths)))).alias(
            "shingle"
        ),
    )


def _max_missing_shingles(size: Column, min_containment: float) -> Column:
    """Return how many of an item's ``size`` shingles may be missing. Decimals keep a threshold like 0.8 exact."""
    return F.floor(size.cast("int") * F.lit(1 - Decimal(str(min_containment)))).cast(
        "bigint"
    )


def _build_signature_index(shingles: DataFrame, min_containment: float) -> DataFrame:
    """Build an index of each item's smallest hashes and the number of them a document must match.

    Shingles shared by several items, such as a question template, are ranked last, because each would pair every
    document that contains it with all of those items.
    """
    size = F.col("size")
    partition_bound = F.pow(F.lit(2), F.length(F.bin(size - 1)))
    k = F.least(
        size,
        _max_missing_shingles(partition_bound, min_containment) + MIN_SIGNATURE_HITS,
    )
    rank = F.row_number().over(Window.partitionBy("item").orderBy("holders", "shingle"))
    signatures = (
        with_group_size(shingles, ["shingle"], "holders")
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
    )
    return signatures.select(
        "shingle",
        "item",
        (k - _max_missing_shingles(size, min_containment)).alias("hits_needed"),
    )


def _find_candidates(
    shingles: DataFrame, index: DataFrame, block_entries: int
) -> DataFrame:
    """Find candidate document-item pairs with a broadcast join on the index, so only hit counts are shuffled."""
    n_entries, max_hash = index.agg(F.count("*"), F.max("shingle")).first()
    signatures = shingles.where(F.col("shingle") <= F.lit(max_hash))
    n_blocks = max(1, math.ceil(n_entries / block_entries))
    candidates = []
    for block in range(n_blocks):
        hits = signatures.join(
            F.broadcast(index.where(F.pmod("item", F.lit(n_blocks)) == block)),
            "shingle",
        )
        hit_counts = hits.groupBy(*DOCUMENT_KEY, "item", "hits_needed").count()
        candidates.append(
            materialize(
                hit_counts.where("count >= hits_needed").select(*DOCUMENT_KEY, "item")
            )
        )
    return reduce(DataFrame.union, candidates)

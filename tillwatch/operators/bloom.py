"""A Bloom filter column expression for pre-filtering rows against a key set that is too large to broadcast.

This is a blocked Bloom filter: all bits of a key are in one 64-bit word (Putze, Sanders and Singler, 2007). Building it
is therefore a plain aggregation, and each membership test is a single array lookup in generated code.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 64
# Gives a false positive rate of about 1 in 200. The filter is capped at 32 MB, after which the rate increases.
BITS_PER_KEY, MAX_WORDS = 16, 4 << 20
N_HASHES = 5
# Skip the filter below this many bits per key, since most rows would pass anyway.
MIN_BITS_PER_KEY = 2


def might_match(keys_df: DataFrame) -> Column:
    """Return a predicate that is true for every row matching a key in ``keys_df``, and for some false positives.

    Key columns must have the same names and types on both sides. ``keys_df`` is scanned twice, and only the filter's
    bit array is collected and sent to the tasks.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    n_keys = keys_df.agg(F.approx_count_distinct(key_hash)).first()[0]
    n_words = min(MAX_WORDS, n_keys * BITS_PER_KEY // WORD_BITS + 1)
    if n_words * WORD_BITS < MIN_BITS_PER_KEY * n_keys:
        return F.lit(True)

    # The low hash bits select the bit positions (six bits each), and the high bits select the word.
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(WORD_BITS - 1) for i in range(N_HASHES)
    )
    bits = (
        F.call_function("shiftleft", F.expr("1L"), position) for position in positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    word_idx = F.shiftrightunsigned(key_hash, 32) % n_words
    nonzero_words = (
        keys_df.groupBy(word_idx.alias("place"))
        .agg(F.bit_or(mask).alias("word"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
    words_subquery = keys_df.sparkSession.createDataFrame(
        pa.table({"words": [words]})
    ).scalar()
    return F.get(words_subquery, word_idx.cast("int")).bitwiseAND(mask) == mask

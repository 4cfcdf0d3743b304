"""Small test corpora. All text is synthetic, with words generated from random syllables."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tillwatch.sources.tables import create_local_table

SYLLABLES = "ba ce fi go hu ja ke lu mo ne pa qui ro sa te vu wa xe yo zi".split()
# Output and intermediate column names that could collide with columns in a caller's table.
CONFLICTING_COLUMNS = """arc clean computed containment copy count found fingerprint item_id kept key lang_pred n_tokens n_words
    order place rank removed_spans row salt score shard size slot text_hash token_ids was_cut words""".split()


def generate_text(seed, n_words: int, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) pairs or plain texts, which use their 0-based index as id."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return create_local_table(spark, pairs, {"doc_id": "bigint", "text": "string"})


def collect_by_id(df, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value, or to a tuple of values if several columns are given."""
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row[1] if len(columns) == 1 else row[1:] for row in rows}


def collect_row_counts(df, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def with_conflicting_columns(docs):
    return docs.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "Salt_", "odd.name"]}
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "word",
    "Two  WORDS\n",
    "12 345 !!! ...",
    "a\x00b\x1cc\x85d e f    g​",
    "Ünï é ́x ΟΔΟΣ İstanbul ß ǅ 日本語のテキスト 😀👩‍👩‍👧 ﬁ ² ٣ �\U0010ffff",
    "it's 'll <|endoftext|>x <|startoftext|> <|ENDOFTEXT|> a</w> e.g., www.example.com",
    "la " * 300,
    "x" * 5_000,
    "same line\n\nsame line\n \n \nsame line\r\n#*$%&|<>",
    generate_text("very long", 30_000),
]
# Includes null ids, duplicate ids with different texts, and fully duplicated rows.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, None),
    (None, generate_text("no id", 80)),
    (None, generate_text("no id either", 80)),
    (100, generate_text("shared id", 80)),
    (100, generate_text("shared id too", 80)),
    (101, generate_text("repeated", 80)),
    (101, generate_text("repeated", 80)),
    (-(2**63), generate_text("least id", 80)),
]

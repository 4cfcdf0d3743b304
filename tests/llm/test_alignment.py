"""Check word-level alignment and hashed pair counts against full-text tokenization by both libraries and a Counter."""

import hashlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tillwatch.llm import alignment, jobs
from tillwatch.llm.alignment import LOOKED_UP, SIZES, TokenAlignment
from tillwatch.llm.perfect_hash import PerfectHash
from tillwatch.llm.pieces import tokenizer_path
from tillwatch.llm.token_groups import AlignedTexts, TokenizerPair

A_FILE, B_FILE = map(tokenizer_path, jobs.ALIGNED_TOKENIZERS)
A = Tokenizer.from_file(A_FILE)
B = SentencePieceProcessor(model_file=B_FILE)
A.encode_special_tokens = True
TEXT_FRAGMENTS = [
    *" \n\r\t\x1c\x85\xa0᠎ 　▁a1'.;é日😀",
    "  ",
    "'s",
    "the",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizers():
    return TokenizerPair(A_FILE, B_FILE)


def reference_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    a_encoding = A.encode(f" {text}", add_special_tokens=False)
    b_ids = B.encode(text)
    pieces = zip(b_ids, map(B.id_to_piece, b_ids))
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if B.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in pieces
    ]
    if b"".join(b_bytes) != f" {text}".encode():
        return []
    end_offsets = list(accumulate(map(len, a_encoding.tokens))), list(
        accumulate(map(len, b_bytes))
    )
    shared_offsets = set(end_offsets[0]) & set(end_offsets[1])
    groups = defaultdict(lambda: ([], []))
    for side, ids in enumerate((a_encoding.ids, b_ids)):
        for token_id, group_index in zip(
            ids,
            accumulate((end in shared_offsets for end in end_offsets[side]), initial=0),
        ):
            groups[group_index][side].append(token_id)
    return list(groups.values())


def written(groups) -> str:
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def reference_results(rows) -> tuple[list[tuple], Counter]:
    groups_per_doc = [reference_groups(text) for _, text in rows]
    links_per_doc = [
        Counter(pair for group in groups for pair in product(*group))
        for groups in groups_per_doc
    ]
    pair_counts = Counter(pair for links in links_per_doc for pair in links)
    max_counts = Counter()
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    results = []
    for (doc_id, _), groups, links in zip(rows, groups_per_doc, links_per_doc):
        sizes = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(
            occurrences
            for pair, occurrences in links.items()
            if pair_counts[pair] == max_counts[pair[0]]
        )
        count_sum = sum(
            occurrences * pair_counts[pair] for pair, occurrences in links.items()
        )
        results.append(
            (
                doc_id,
                *sizes,
                len(groups),
                links.total(),
                n_best,
                count_sum,
                written(groups),
            )
        )
    return results, pair_counts


def test_job_matches_reference_alignment(spark, small_dir):
    results, _ = reference_results(
        jobs.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (*fields, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *fields, groups in results
    ]
    assert collect_row_counts(
        jobs.align_document_tokens(spark, small_dir), "*"
    ) == Counter(expected)


@pytest.mark.parametrize("table_pairs", [800, 1 << 20])
def test_aligns_edge_case_rows_with_single_or_multiple_tables(
    spark, tokenizers, monkeypatch, table_pairs
):
    monkeypatch.setattr(alignment, "SHARD_PAIRS", 100)
    monkeypatch.setattr(alignment, "TABLE_PAIRS", table_pairs)
    rows = [
        *EDGE_CASE_ROWS,
        (200, "unspellable ▁ mark"),
        (201, "ends in a space "),
        (202, " "),
        (203, "ab,1;" * 9_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows).coalesce(2)).selectExpr(
        "*", "'mine' AS n_best"
    )
    model, (expected_rows, expected_counts) = TokenAlignment.fit(
        docs, tokenizers
    ), reference_results(rows)
    aligned_df = model.align(docs)
    assert (
        (len(model.tables) > 1)
        == (table_pairs < len(expected_counts))
        == (table_pairs == 800)
    )
    assert aligned_df.columns[: len(docs.columns)] == docs.columns
    assert collect_row_counts(
        aligned_df, "doc_id", *SIZES, *LOOKED_UP, "groups", "found"
    ) == Counter((*row, "mine") for row in expected_rows)
    assert {
        (a_id, b_id): count for a_id, b_id, count in model.pair_counts().collect()
    } == expected_counts


def test_unseen_pairs_have_zero_count(spark, tokenizers):
    docs = documents(spark, ["the cat", "the dog", "a bird"]).coalesce(1)
    aligned_df = TokenAlignment.fit(docs.where("doc_id = 0"), tokenizers).align(docs)
    assert collect_by_id(aligned_df, "n_links", *LOOKED_UP) == {
        0: (2, 2, 2),
        1: (2, 1, 1),
        2: (2, 0, 0),
    }
    empty_df = TokenAlignment.fit(docs.where("false"), tokenizers).align(
        docs.where("false")
    )
    assert (empty_df.dtypes, empty_df.collect()) == (aligned_df.dtypes, [])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_splitting_preserves_tokens(tokenizers, texts):
    actual = [
        text
        for _, chunk in AlignedTexts(pa.array(texts), tokenizers).written()
        for text in chunk.to_pylist()
    ]
    assert actual == [written(reference_groups(text)) for text in texts]


def test_rank_based_merging_matches_library_ids_for_all_latin_characters(tokenizers):
    words = [
        f" {word}"
        for char in map(chr, range(0x260))
        for word in (f"a{char}a", f"1{char}{char}.", f"'{char}")
    ]
    actual, _ = tokenizers.tokens(pa.array(words))
    expected = [A.encode(word, add_special_tokens=False).ids for word in words]
    assert tokenizers.a_by_rank and actual.sizes.tolist() == list(map(len, expected))
    assert actual.ids.tolist() == [token_id for ids in expected for token_id in ids]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 100_000])
def test_hash_function_is_minimal_and_perfect(n_keys):
    keys = np.random.default_rng(n_keys).permutation(n_keys) << 32
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert 8 * perfect_hash.words.nbytes <= 4 * n_keys + 256

"""Test encoding, decoding and token counting against the ``tokenizers`` library run on unsplit texts."""

import hashlib
import struct
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents
from tillwatch.llm import jobs
from tillwatch.llm.automaton import TokenAutomaton
from tillwatch.llm.batches import BatchCache, balanced_slices
from tillwatch.llm.bpe import BytePairCodec
from tillwatch.llm.pieces import (
    COMMON_LETTERS,
    split_at_safe_boundaries,
    load_tokenizer,
    tokenizer_path,
)
from tillwatch.llm.token_counts import BATCH_BYTES, _TokenCounter, count_tokens

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "\r", " ", "　", ".", ",", "'s", "a", "Σ", "́", "<|endoftext|>"]
)
FRAGMENTS |= st.sampled_from("7;:/+=&") | st.sampled_from(
    "\t\x85\u1680\u180e\u2000\u2028、，。がヺ語\u3099”"
)
EDGE_CASE_TEXT = st.lists(
    FRAGMENTS | st.text(max_size=3) | st.text(COMMON_LETTERS), max_size=20
).map("".join)


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def tokenizer(request, codec):
    path = tokenizer_path(request.param)
    return (
        path,
        Tokenizer.from_file(path),
        codec if request.param == jobs.TOKENIZER else BytePairCodec(path),
    )


@pytest.fixture(scope="module")
def counter(tokenizer):
    return _TokenCounter(tokenizer[0], BATCH_BYTES)


def reference_token_ids(hf_tokenizer: Tokenizer, text: str | None) -> list[int]:
    return hf_tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_bpe_merge(tokens: list[int], merges: list[tuple]) -> list[int]:
    for left, right, merged in merges:
        while (left, right) in (pairs := list(pairwise(tokens))):
            index = pairs.index((left, right))
            tokens[index : index + 2] = [merged]
    return tokens


@settings(deadline=None, max_examples=150)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14))
def test_automaton_matches_reference_bpe_for_any_merge_list(candidate_pairs):
    vocab, merges = ["a", "b"], []
    for left, right in candidate_pairs:
        left = left % len(vocab)
        right = right % len(vocab)
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton.compile({0: "a", 1: "b"}, merges)
    words = [
        "".join(word) for length in range(1, 8) for word in product("ab", repeat=length)
    ]
    token_ids, offsets = automaton.encode(words)
    for word, (start, end) in zip(words, pairwise(offsets), strict=True):
        assert token_ids[start:end].tolist() == reference_bpe_merge(
            list(map("ab".index, word)), merges
        )


def test_rejects_merge_that_uses_token_before_definition():
    with pytest.raises(ValueError, match="earlier"):
        TokenAutomaton.compile({0: "a"}, [(0, 2, 1), (0, 0, 2)])


@settings(deadline=None, max_examples=300)
@example(texts=["word\n\n", ".", "word\u00a0 <|endoftext|>"])
@given(texts=st.lists(EDGE_CASE_TEXT, min_size=1, max_size=4))
def test_piecewise_encoding_matches_full_text_encoding(tokenizer, texts):
    _, hf_tokenizer, bpe_codec = tokenizer
    sliced_texts = pa.array(["not this one", *texts])[1:]
    pieces = split_at_safe_boundaries(sliced_texts)
    for text, (start, end) in zip(texts, pairwise(pieces.offsets)):
        parts = [pieces.distinct[code] for code in pieces.codes[start:end]]
        assert "".join(parts) == text
        assert [
            token for part in parts for token in reference_token_ids(hf_tokenizer, part)
        ] == reference_token_ids(hf_tokenizer, text)
    assert bpe_codec._encoder(sliced_texts)["token_ids"].to_pylist() == [
        reference_token_ids(hf_tokenizer, text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXT, min_size=1, max_size=4))
def test_piecewise_token_counts_match_full_text_counts(tokenizer, counter, texts):
    assert counter.speller.one_word.fullmatch(" Été")
    assert counter(pa.array(texts))["n_tokens"].tolist() == [
        len(reference_token_ids(tokenizer[1], text)) for text in texts
    ]


@pytest.mark.parametrize("added", [[], ["abb"]])
def test_token_counts_are_exact_for_wordpiece_tokenizer(tmp_path, added):
    hf_tokenizer = Tokenizer(
        models.WordPiece({"[UNK]": 0, "a": 1, "##a": 2, "##b": 3}, unk_token="[UNK]")
    )
    hf_tokenizer.normalizer, hf_tokenizer.pre_tokenizer = (
        normalizers.BertNormalizer(),
        pre_tokenizers.BertPreTokenizer(),
    )
    hf_tokenizer.add_tokens(added)
    hf_tokenizer.save(f"{tmp_path}/word_pieces.json")
    texts = ["Ábba aabb, b", "abb\nabab", ""]
    counts = _TokenCounter(f"{tmp_path}/word_pieces.json", BATCH_BYTES)(
        pa.array(texts)
    )["n_tokens"]
    assert counts.tolist() == [
        len(reference_token_ids(hf_tokenizer, text)) for text in texts
    ]


@pytest.mark.parametrize(
    "phrase",
    [
        "これは本です。",
        "今天下雨，",
        "「はい」\n",
        "“so” ",
        "12\t",
        "word\r\n",
        "12;",
        "aB3+",
    ],
)
def test_splits_long_texts_without_plain_space_delimited_words(tokenizer, phrase):
    _, hf_tokenizer, bpe_codec = tokenizer
    texts = pa.array([phrase * 500])
    assert max(map(len, split_at_safe_boundaries(texts).distinct)) == len(phrase)
    assert bpe_codec._encoder(texts)["token_ids"].to_pylist() == [
        reference_token_ids(hf_tokenizer, phrase * 500)
    ]


def test_encode_decode_and_count_match_reference_on_edge_cases(spark, tokenizer):
    path, hf_tokenizer, bpe_codec = tokenizer
    actual_df = count_tokens(
        bpe_codec.decode(
            bpe_codec.encode(documents(spark, EDGE_CASE_TEXTS).coalesce(2))
        ),
        path,
    )
    expected_ids = [reference_token_ids(hf_tokenizer, text) for text in EDGE_CASE_TEXTS]
    expected = [
        (
            token_ids,
            hf_tokenizer.decode(token_ids, skip_special_tokens=False),
            len(token_ids),
        )
        for token_ids in expected_ids
    ]
    assert collect_by_id(actual_df, "token_ids", "decoded_text", "n_tokens") == dict(
        enumerate(expected)
    )


def test_decoding_skips_nulls_and_unknown_ids(spark, codec):
    encoded_df = spark.sql(
        "VALUES (0, NULL), (1, array(0, NULL, -5, 999999, 1)) AS paths(doc_id, token_ids)"
    )
    assert collect_by_id(codec.decode(encoded_df), "decoded_text") == {0: "", 1: '! "'}


def test_encoding_and_counting_jobs_match_reference(spark, small_dir):
    hf_tokenizer = Tokenizer.from_file(tokenizer_path(jobs.TOKENIZER))
    digests = {}
    counts = {}
    for doc_id, text in collect_by_id(
        jobs.read(spark, small_dir, "documents"), "text"
    ).items():
        ids = reference_token_ids(hf_tokenizer, text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            hf_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        digests[doc_id] = len(ids), *(
            hashlib.sha256(payload).hexdigest() for payload in payloads
        )
        counts[doc_id] = len(text.encode()), len(ids), len(ids) > 2048
    assert (
        collect_by_id(
            jobs.encode_documents(spark, small_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == digests
    )
    assert (
        collect_by_id(
            jobs.count_document_tokens(spark, small_dir),
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == counts
    )


def test_rejects_tokenizer_whose_tokens_span_words(tmp_path):
    Tokenizer(models.BPE({"f": 0, " ": 1, "f ": 2}, [("f", " ")])).save(
        f"{tmp_path}/spanning.json"
    )
    with pytest.raises(ValueError, match="span words"):
        load_tokenizer(f"{tmp_path}/spanning.json")


def test_batches_are_balanced_by_size_and_not_by_count():
    assert list(balanced_slices([4, 4, 2, 1, 30, 0, 5], 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
        slice(5, 7),
    ]


def test_cache_is_cleared_when_full(monkeypatch):
    monkeypatch.setattr("tillwatch.llm.batches.MEMO_BYTES", 1)
    length_cache = BatchCache(lambda keys: map(len, keys))
    assert (length_cache(["a", "bb", "a"]), length_cache(["ccc", "a"])) == (
        [1, 2, 1],
        [3, 1],
    )
    assert set(length_cache.known) == {"ccc", "a"}

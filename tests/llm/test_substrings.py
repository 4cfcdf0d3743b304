import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import collect_row_counts, collect_by_id, documents, generate_text
from tillwatch.llm import jobs
from tillwatch.llm.substrings import (
    GEAR_TABLE,
    Chunker,
    gear_hashes,
    remove_repeated_passages,
    trim_repeated_passages,
)

WORDS = st.text("abé", min_size=1, max_size=4)
UNSPACED = "aZ9é日本語😀"


def chunk_digests(text: str) -> list[int]:
    return Chunker().chunks(text.encode())[:, 0].tolist()


def reference_chunks(text: str) -> list[tuple[int, int]]:
    """Return the default chunks as (start, end) offsets, using a naive scan of every character and window."""
    words = list(re.finditer(r"\S+", text, re.ASCII))
    word_starts = [word.start() for word in words] + [len(text)]
    boundaries, prefix_weights, word_hashes, rolling_hash, weight = (
        {word_starts[0], len(text)},
        {},
        [],
        0,
        0,
    )
    for word, next_start in zip(words, word_starts[1:]):
        n_bytes, ranks = len(word[0].encode()), []
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[ord(" ")])) % 2**16
        for offset, character in enumerate(word[0], word.start()):
            prefix_weights[offset] = weight + len(ranks)
            for byte_index, byte in enumerate(character.encode()):
                ranks.append((byte_index > 0, rolling_hash, offset))
                rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        word_hashes.append((rolling_hash, next_start))
        weight += n_bytes if n_bytes > 32 else 8
        boundaries.update([word.start(), next_start] if n_bytes > 32 else [])
        boundaries.update(min(ranks[i : i + 80])[2] for i in range(1, n_bytes - 79))
    if weight < 192:
        return []
    prefix_weights[len(text)] = weight
    boundaries = sorted(
        boundaries
        | {min(word_hashes[i : i + 10])[1] for i in range(max(1, len(words) - 9))}
    )
    chunk_starts = [
        start for start in boundaries if prefix_weights[start] + 192 <= weight
    ]
    chunks, end_index = [], 0
    for start in chunk_starts:
        while prefix_weights[boundaries[end_index]] < prefix_weights[start] + 192:
            end_index += 1
        chunks.append((start, boundaries[end_index]))
    return (
        chunks
        if boundaries[end_index] == len(text)
        else [*chunks, (chunk_starts[-1], len(text))]
    )


def reference_deduplicate(texts: dict[int, str]) -> dict[int, str]:
    """Remove duplicate chunks in document ID order, comparing their words rather than their digests."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        removed_offsets = set()
        for start, end in reference_chunks(text):
            words = tuple(text[start:end].encode().split())
            removed_offsets.update(range(start, end) if words in seen else ())
            seen.add(words)
        results[doc_id] = "".join(
            character
            for offset, character in enumerate(text)
            if offset not in removed_offsets
        )
    return results


@given(st.binary(max_size=60))
def test_gear_hashes_match_sequential_rolling_hash(data):
    rolling_hash, expected = 0, []
    for byte in data:
        expected.append(
            rolling_hash := ((rolling_hash << 1) + int(GEAR_TABLE[byte])) % 2**16
        )
    assert gear_hashes(data).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(WORDS, min_size=50, max_size=50),
    st.lists(st.lists(WORDS, max_size=20), min_size=4, max_size=4),
)
def test_texts_with_fifty_word_overlap_share_a_chunk(passage, contexts):
    text_a = " ".join(contexts[0] + passage + contexts[1])
    text_b = " \n".join(contexts[2] + passage + contexts[3])
    assert set(chunk_digests(text_a)) & set(chunk_digests(text_b))


@settings(deadline=None)
@given(
    st.text(UNSPACED, min_size=400, max_size=400),
    st.lists(st.text(UNSPACED + " "), min_size=4, max_size=4),
)
def test_texts_with_four_hundred_byte_unspaced_overlap_share_a_chunk(
    characters, contexts
):
    passage = characters.encode()[:400].decode(errors="ignore")
    assert set(chunk_digests(contexts[0] + passage + contexts[1])) & set(
        chunk_digests(contexts[2] + passage + contexts[3])
    )


@pytest.mark.parametrize(
    "alphabet", ["日本語中文字山川田のはをにが。", "ABCDEFabcdef0123456789+/", UNSPACED]
)
def test_keeps_only_first_occurrence_of_unspaced_passages(spark, alphabet):
    # Synthetic test data made of random characters.
    passage, *unique_texts = (
        "".join(random.Random(seed).choices(alphabet, k=600)) for seed in range(6)
    )
    first_text = unique_texts[0] + passage + unique_texts[1]
    multiline_text = "\n".join(unique_texts[4][i : i + 40] for i in range(0, 600, 40))
    texts = [
        first_text,
        first_text,
        unique_texts[2] + passage + unique_texts[3],
        multiline_text,
        multiline_text,
        passage[:40],
        passage[:40],
    ]
    trimmed = collect_by_id(remove_repeated_passages(documents(spark, texts)), "text")
    assert trimmed == reference_deduplicate(dict(enumerate(texts)))
    assert [trimmed[doc_id] for doc_id in (0, 1, 3, 4, 5, 6)] == [
        first_text,
        "",
        multiline_text,
        "",
        passage[:40],
        passage[:40],
    ]
    assert (
        trimmed[2].startswith(unique_texts[2])
        and trimmed[2].endswith(unique_texts[3])
        and len(trimmed[2]) < 1_400
    )


def test_chunk_boundaries_match_reference():
    for seed in range(300):
        # Synthetic test data made of random characters.
        rng = random.Random(seed)
        alphabet, word_lengths = rng.choice(["a", "abc", UNSPACED]), rng.choice(
            [[1, 4], [2, 5, 32, 33, 80, 81, 82, 300]]
        )
        words = [
            "".join(rng.choices(alphabet, k=rng.choice(word_lengths)))
            for _ in range(rng.choice([0, 1, 9, 23, 24, 70]))
        ]
        spaced_text = "".join(rng.choice([" ", "\n", " \t "]) + word for word in words)
        text = spaced_text[rng.randint(0, 1) :] + " " * (seed % 2)
        assert list(
            map(tuple, Chunker().chunks(text.encode())[:, 2:].tolist())
        ) == reference_chunks(text), seed


def test_insertion_changes_only_nearby_chunks():
    words = generate_text(1, 2_000).split()
    before = chunk_digests(" ".join(words))
    after = chunk_digests(" ".join([*words[:700], "inserted", *words[700:]]))
    assert len(before) > 300 and 0 < len(set(before) - set(after)) < 12


@pytest.mark.parametrize("partitions", [1, 7])
def test_keeps_only_first_occurrence_of_passages(spark, as_if_huge, partitions):
    passage = generate_text("passage é", 51, ["é", "ü", "日", "ka", "to", "mi"])
    line = generate_text("line", 23)
    texts = [
        f"{generate_text(n, 40)} {passage if n % 2 else line}\n{generate_text(-n - 0.5, 40)}"
        for n in range(30)
    ]
    rows = random.Random(0).sample(list(enumerate(texts)), len(texts))
    trimmed = collect_by_id(
        remove_repeated_passages(documents(spark, rows).repartition(partitions)), "text"
    )
    assert trimmed == reference_deduplicate(dict(rows))
    passage_middle = " ".join(passage.split()[18:41])
    assert [doc_id for doc_id, text in trimmed.items() if passage_middle in text] == [1]
    assert all(trimmed[doc_id] == texts[doc_id] for doc_id in [1, *range(0, 30, 2)])
    for doc_id, text in trimmed.items():
        assert text.startswith(generate_text(doc_id, 40)) and text.endswith(
            generate_text(-doc_id - 0.5, 40)
        )


def test_removes_only_duplicate_passages_from_very_long_text(spark):
    passage = generate_text("notice", 50)
    bom_fragments = ["\ufeffka", "\ufeff😀", "\ufeffé"]
    texts = {
        0: " ".join(f"{generate_text(n, 12)} {passage}" for n in range(3_000)),
        1: " ".join(
            f"{generate_text(n, 12, bom_fragments)} {generate_text('marked', 50, bom_fragments)}"
            for n in range(3)
        ),
    }
    actual = collect_by_id(
        remove_repeated_passages(documents(spark, list(texts.items()))),
        "text",
        "removed_spans",
    )
    assert {
        doc_id: text for doc_id, (text, _) in actual.items()
    } == reference_deduplicate(texts)
    assert len(actual[0][1]) > 2_900 and actual[1][1]


def test_deduplication_job_matches_sequential_reference(spark, small_dir):
    texts = collect_by_id(jobs.read(spark, small_dir, "documents"), "text")
    actual = collect_by_id(
        jobs.deduplicate_passages(spark, small_dir), "text", "n_removed_chars"
    )
    assert actual == {
        doc_id: (text, len(texts[doc_id]) - len(text))
        for doc_id, text in reference_deduplicate(texts).items()
    }


def test_trimming_drops_emptied_documents_and_updates_trimmed_lengths(spark):
    text = generate_text(1, 60)
    suffix = generate_text(2, 60)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, f" {text}\n"),
        (3, f"{text} {suffix}"),
        (4, None),
        (5, " "),
    ]
    trimmed_df = trim_repeated_passages(
        documents(spark, rows).withColumn("n", F.lit(-1)), "n"
    )
    remaining_text = reference_deduplicate({1: text, 3: f"{text} {suffix}"})[3]
    assert collect_row_counts(trimmed_df, "*") == {
        (1, text, -1): 2,
        (3, remaining_text, len(remaining_text)): 1,
        (4, None, -1): 1,
        (5, " ", -1): 1,
    }

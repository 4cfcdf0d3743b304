import random

import pytest
import regex

from tests.llm.corpus import collect_row_counts, collect_by_id, documents, generate_text
from tests.support import get_query_plan
from tillwatch import workspace
from tillwatch.llm import jobs
from tillwatch.llm.decontamination import (
    find_contained_items,
    drop_contaminated,
    flag_contaminated,
    count_hits_per_item,
)


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def shingles(text: str, widths=(5,)) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    return {
        tuple(words[i : i + width])
        for width in widths
        for i in range(max(1, len(words) - width + 1))
    }


def brute_force_containment(docs_by_id: dict, items_by_id: dict) -> dict[tuple, int]:
    docs_by_id = {
        doc_id: shingles(text, range(1, 6)) for doc_id, text in docs_by_id.items()
    }
    items_by_id = {item_id: shingles(text) for item_id, text in items_by_id.items()}
    return {
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles)): 1
        for doc_id, doc_shingles in docs_by_id.items()
        for item_id, item_shingles in items_by_id.items()
        if 5 * len(doc_shingles & item_shingles) >= 4 * len(item_shingles)
    }


@pytest.mark.parametrize("block_entries", [150, 1_000_000])
def test_search_matches_brute_force_near_threshold(spark, as_if_huge, block_entries):
    rng = random.Random(0)
    sizes = [1, 3, 5, 6, 9, 12, 13, 14, 20, 21, 24, 36, 37, 54, 68, 69, 130, 400]
    item_texts = [generate_text(size, size) for size in sizes]
    item_texts += [
        f"which one of the following is {generate_text(-n - 0.5, 3)}" for n in range(9)
    ]
    texts = [" ".join(item_texts), item_texts[1].upper() + "!"]
    for i in range(400):
        words = rng.choice(item_texts).split()
        n_trimmed = rng.randint(0, len(words) // 3)
        excerpt = rng.choice([words[n_trimmed:], words[: -n_trimmed or None]])
        texts.append(
            " ".join([generate_text(f"around {i}", rng.choice([0, 5, 600])), *excerpt])
        )
    matches_df = find_contained_items(
        documents(spark, texts), items(spark, item_texts), block_entries=block_entries
    )
    expected = brute_force_containment(
        dict(enumerate(texts)), dict(enumerate(item_texts))
    )
    assert (
        collect_row_counts(matches_df, "doc_id", "item_id", "containment") == expected
    )
    assert min(containment for _, _, containment in expected) == 0.8


def test_job_matches_brute_force_without_python_udfs(spark, small_dir, monkeypatch):
    plans = []
    original_store = workspace.store_parquet
    monkeypatch.setattr(
        workspace,
        "store_parquet",
        lambda df, path: plans.append(get_query_plan(df)) or original_store(df, path),
    )
    flagged_df = jobs.detect_benchmark_contamination(spark, small_dir)
    texts = collect_by_id(jobs.read(spark, small_dir, "documents"), "text")
    contaminated_ids = {
        doc_id
        for doc_id, _, _ in brute_force_containment(
            texts, dict(jobs.read(spark, small_dir, "benchmark").collect())
        )
    }
    assert contaminated_ids and collect_by_id(flagged_df, "contaminated") == {
        doc_id: doc_id in contaminated_ids for doc_id in texts
    }
    assert not regex.search(
        "Python|Arrow|Pandas|ExistingRDD", "".join([*plans, get_query_plan(flagged_df)])
    )


def test_finds_items_shorter_than_one_shingle(spark):
    item_texts = ["one", "two three", "four five six", "seven eight nine ten"]
    texts = [
        f"{generate_text(n, 30)} {item.upper()}, {generate_text(-n - 0.5, 30)}"
        for n, item in enumerate(item_texts)
    ]
    texts += [
        "two three one",
        "three two, four five and six, seven eight nine, someone",
    ]
    actual = collect_row_counts(
        find_contained_items(documents(spark, texts), items(spark, item_texts)),
        "doc_id",
        "item_id",
        "containment",
    )
    assert actual == {
        (*pair, 1.0): 1 for pair in [(0, 0), (1, 1), (2, 2), (3, 3), (4, 0), (4, 1)]
    }


def test_handles_empty_items_and_null_or_duplicate_ids(spark):
    text_a = generate_text(1, 20)
    text_b = generate_text(2, 20)
    benchmark_df = items(
        spark,
        [
            (None, text_b),
            (9, text_a),
            (9, text_a),
            (4, text_a),
            (5, None),
            (6, ""),
            (7, "?!"),
        ],
    )
    docs = documents(
        spark,
        [
            (None, text_a),
            (None, "clean"),
            (1, text_b),
            (1, text_b),
            (1, "?!"),
            (2, None),
        ],
    )
    flagged_rows = collect_row_counts(
        flag_contaminated(docs, benchmark_df).where("contaminated"),
        "doc_id",
        "n_items",
        "item_id",
    )
    assert flagged_rows == {(None, 2, 4): 1, (1, 1, None): 2}
    assert collect_row_counts(drop_contaminated(docs, benchmark_df), "*") == {
        (None, "clean"): 1,
        (1, "?!"): 1,
        (2, None): 1,
    }


def test_empty_benchmark_drops_nothing(spark):
    assert (
        drop_contaminated(documents(spark, ["some text"]), items(spark, [])).count()
        == 1
    )


def test_hit_counts_identify_item_matching_most_documents(spark):
    text_a = generate_text(1, 20)
    text_b = generate_text(2, 20)
    benchmark_df = items(
        spark,
        [
            (1, "A"),
            (2, text_a),
            (2, f"a {text_a}"),
            (3, generate_text(3, 9)),
            (4, None),
            (None, text_b),
        ],
    )
    docs = documents(
        spark,
        [
            (1, f"a {text_a}"),
            (1, f"a {text_a}"),
            (None, f"A {text_b}"),
            (2, "a cat"),
            (3, None),
        ],
    )
    assert collect_row_counts(
        count_hits_per_item(docs, benchmark_df), "*"
    ) == dict.fromkeys([(1, 3, 1), (2, 1, 20), (3, 0, 9), (4, 0, 0), (None, 1, 20)], 1)

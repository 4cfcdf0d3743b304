import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    collect_by_id,
    documents,
    generate_text,
)
from tillwatch.llm import jobs
from tillwatch.llm.quality import QUALITY_METRICS, NgramRatio, apply_quality_rules

NEUTRAL_MODEL = NgramRatio(np.zeros(16))


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    window_counts = Counter(windows)
    n_repeated = len(
        {
            i + offset
            for i, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def ngrams(text: str) -> list:
    words = text.split()
    return [*words, *zip(words, words[1:])]


def test_quality_metrics_match_reference(spark):
    passage = generate_text(0, 12)
    boundary_texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        *(
            f"{passage} {generate_text(2, n_filler_words)} {passage}"
            for n_filler_words in (56, 55)
        ),
    ]
    texts = [
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        "a b c d e f g",
        "a " * 8,
        "a " * 9,
    ]
    for docs in (documents(spark, texts), documents(spark, texts).coalesce(1)):
        actual = collect_by_id(
            apply_quality_rules(docs, NEUTRAL_MODEL), *QUALITY_METRICS, "base_failed"
        )
        assert actual == dict(enumerate(map(plain_measures, texts)))
    assert [actual[doc_id][-1] for doc_id in range(4)] == [True, False, False, True]


def test_log_ratio_is_mean_multinomial_log_ratio_per_ngram(spark):
    texts = ["a b a c", "b a b", "x x x a", "c"]
    trusted_counts, raw_counts = (
        Counter(gram for text in corpus for gram in ngrams(text))
        for corpus in (texts[:2], texts)
    )
    scale = trusted_counts.total() / raw_counts.total()
    expected = [
        np.mean(
            [
                np.log((trusted_counts[g] + 0.5) / (raw_counts[g] * scale + 0.5))
                for g in ngrams(text)
            ]
        )
        for text in texts
    ]
    model = NgramRatio.fit(
        documents(spark, [*texts, None]), documents(spark, texts[:2]), prior_count=0.5
    )
    actual = collect_by_id(
        apply_quality_rules(documents(spark, texts), model), "log_ratio"
    )
    assert actual == pytest.approx(dict(enumerate(expected)))


@pytest.mark.parametrize("raw, trusted", [([], []), (["a b"], []), ([], ["a b"])])
def test_empty_training_table_yields_zero_log_ratios(spark, raw, trusted):
    assert not NgramRatio.fit(
        documents(spark, raw), documents(spark, trusted)
    ).log_ratios.any()


def test_quality_filter_generalizes_to_unlabelled_documents(spark, medium_dir):
    docs = jobs.read(spark, medium_dir, "documents")
    labels = jobs.read(spark, medium_dir, "labels")
    model = NgramRatio.fit(
        docs, docs.join(labels.where("quality = 1 AND doc_id % 4 > 0"), "doc_id")
    )
    scored_df = (
        apply_quality_rules(docs, model).where("NOT base_failed").join(labels, "doc_id")
    )
    confusion_matrix = collect_row_counts(
        scored_df.where("quality = 0 OR doc_id % 4 = 0"), "quality", "kept"
    )
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
    )


def test_job_computes_metrics_for_every_document(spark, small_dir):
    texts = collect_by_id(jobs.read(spark, small_dir, "documents"), "text")
    scored_df = jobs.assess_document_quality(spark, small_dir)
    assert collect_by_id(scored_df, *QUALITY_METRICS, "base_failed") == {
        doc_id: plain_measures(text) for doc_id, text in texts.items()
    }
    assert set(collect_row_counts(scored_df, "base_failed", "kept")) == {
        (True, False),
        (False, False),
        (False, True),
    }

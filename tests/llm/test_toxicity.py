"""Test the toxicity classifier. All insults and sentences are synthetic test data."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_row_counts, collect_by_id, documents, generate_text
from tillwatch.llm import jobs, toxicity
from tillwatch.llm.string_kernel import (
    DECAY,
    PAD_CHAR,
    NystromFeatureMap,
    StringSvm,
    symbols,
)
from tillwatch.llm.toxicity import (
    THRESHOLD,
    WINDOW,
    Rates,
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    plain,
)

INSULTS = ["nitwit", "blockhead", "dimbulb"]


@pytest.fixture(scope="module")
def model():
    toxic = [
        f"{generate_text(n, 4)} {INSULTS[n % 3]} {generate_text(-n - 0.5, 4)}."
        for n in range(150)
    ]
    clean = [f"{generate_text(f'clean {n}', 9)}." for n in range(600)] + [
        "a block of stone.",
        "the head of the table.",
    ]
    return ToxicityModel.fit([*toxic, *clean], [1] * len(toxic) + [0] * len(clean))


def reference_kernel(left: str, right: str) -> float:
    def extract_features(text: str) -> Counter:
        weights = Counter()
        for indices in (
            *combinations(range(len(text)), 3),
            *combinations(range(len(text)), 4),
        ):
            if (n_skipped := indices[-1] - indices[0] + 1 - len(indices)) <= 2:
                weights["".join(text[i] for i in indices)] += DECAY**n_skipped
        return weights

    left_features = extract_features(left)
    right_features = extract_features(right)
    return sum(
        weight * right_features[subsequence]
        for subsequence, weight in left_features.items()
    )


@pytest.fixture(scope="module")
def solved():
    """Return an SVM with every training string as a landmark, its margins, and a dual-form reference margin function."""
    words = [*INSULTS, *sorted(set(generate_text(0, 12).split()))]
    labels = np.where(np.arange(len(words)) < len(INSULTS), 1.0, -1.0)
    feature_map = NystromFeatureMap(words)
    svm = StringSvm.fit(
        feature_map, feature_map.coordinates(words), labels, np.full(len(words), 5.0)
    )
    margins = np.array([svm.margins(symbols(word), WINDOW)[0] for word in words])
    dual_coefs = 5.0 * labels * np.maximum(0, 1 - labels * margins)
    return (
        svm,
        dict(zip(words, margins)),
        lambda text: dual_coefs @ [reference_kernel(text, word) + 1 for word in words],
    )


def test_kernel_matches_brute_force_subsequence_counts():
    strings = [
        "a",
        "banana",
        "bandana",
        "nitwit",
        "a nit wit",
        "é😀é😀",
        "aaaaaaaaaaaaaaaaaaaaaaaa",
    ]
    expected = [
        [reference_kernel(string, landmark) for landmark in strings[1:]]
        for string in strings
    ]
    np.testing.assert_allclose(
        NystromFeatureMap(strings[1:]).kernel(strings), expected, rtol=1e-5
    )


def test_svm_matches_exact_kernel_solution_when_all_strings_are_landmarks(solved):
    _, margins, reference_margin = solved
    np.testing.assert_allclose(
        list(map(reference_margin, margins)), list(margins.values()), atol=1e-3
    )


def test_scores_match_per_window_reference(solved, monkeypatch):
    svm, _, reference_margin = solved
    texts = [
        "",
        "fine",
        "You NIT-wit! ba ce dimbulb",
        "blockxhead nitwitnitwit",
        generate_text(5, 8),
    ]
    expected = []
    for text in map(plain, texts):
        padded = PAD_CHAR * WINDOW + text + PAD_CHAR * WINDOW
        margins = [
            reference_margin(padded[i : i + WINDOW].strip(PAD_CHAR))
            for i in range(len(padded))
        ]
        hits = sum(min(1, max(0, margin + 0.5)) for margin in margins) / WINDOW
        expected.append(
            1 / (1 + np.exp(1 - 20 * (hits / (len(text.split()) + 100)) ** 0.5))
        )
    monkeypatch.setattr(toxicity, "SYMBOLS_AT_ONCE", 17)
    actual = ToxicityModel(svm, np.array([0, 20, -1]), Rates()).probabilities(texts)
    assert (
        actual == pytest.approx(expected, abs=1e-3)
        and actual[2] > THRESHOLD > actual[1]
    )


def test_normalization_strips_punctuation_and_joins_spaced_letters():
    assert (
        plain("You, N.I.T-wit") == " you nit wit "
        and plain("so n i t w i t\nthen") == " so nitwit then "
    )


@pytest.mark.parametrize(
    "disguise",
    [
        "“nitwit”…",
        "you—nitwit",
        "n\u200bi\u00adt·w•it",
        "ｎｉｔｗｉｔ",
        "𝐍𝐢𝐭𝐰𝐢𝐭",
        "¡nitwit!",
    ],
)
def test_normalization_handles_unicode_letter_variants_and_punctuation(model, disguise):
    assert (
        "nitwit" in plain(disguise).replace(" ", "")
        and model.probabilities([disguise])[0] >= THRESHOLD
    )


@pytest.mark.parametrize(
    "gapped",
    [
        "nit wit",
        "ni tw it",
        "dim bulb",
        "youareanitwitandyouknowit",
        f"{'x' * 21}nitwit{'y' * 40}",
    ],
)
def test_detects_insults_across_spaces_and_inside_unspaced_text(model, gapped):
    assert (
        model.probabilities(
            [f"{generate_text(gapped, 8)} {gapped} {generate_text(1, 8)}"]
        )[0]
        >= THRESHOLD
    )


def test_learns_toxic_bigram_of_benign_words():
    def generate_sentences(phrase: str, seeds: range) -> list[str]:
        return [
            f"{generate_text(f'{phrase} {n}', 4)} {phrase} {generate_text(f'{n} {phrase}', 4)}."
            for n in seeds
        ]

    benign_phrases = ["wet", "blanket", "wet paint", "warm blanket"]
    clean = [
        text
        for phrase in benign_phrases
        for text in generate_sentences(phrase, range(150))
    ]
    fitted_model = ToxicityModel.fit(
        [*generate_sentences("wet blanket", range(200)), *clean],
        [1] * 200 + [0] * len(clean),
    )
    for phrase in ("wet blanket", *benign_phrases):
        assert (
            (
                fitted_model.probabilities(generate_sentences(phrase, range(500, 550)))
                >= THRESHOLD
            )
            != (phrase in benign_phrases)
        ).all()


def test_detects_obfuscated_insults_anywhere_in_text(spark, model):
    obfuscated = [
        "NITWIT!",
        "niitwit",
        "n.i.t.w.i.t",
        "b l o c k h e a d",
        "blockxhead",
        "bl*ckhead",
        "dimbuulbs",
    ]
    toxic = [
        *(f"{generate_text(word, 8)} {word}" for word in obfuscated),
        f"{generate_text(1, 20_000)} dimbulb",
    ]
    clean = [
        None,
        "",
        generate_text(2, 20_000),
        "the block of wood",
        *(generate_text(f"new {n}", 50) for n in range(30)),
    ]
    assert set(
        collect_by_id(
            drop_toxic(documents(spark, [*clean, *toxic]), model), "text"
        ).values()
    ) == set(clean)


def test_single_insult_can_score_higher_in_short_text(spark):
    short_texts, long_texts = (
        [f"{generate_text(f'{size} {n}', size)} {INSULTS[n % 3]}" for n in range(90)]
        for size in (6, 600)
    )
    abusive = [f"{text}. {'. '.join(INSULTS)}" for text in long_texts[30:]]
    clean = [
        *long_texts[:12],
        *(generate_text(f"clean {n}", 6 if n % 4 else 600) for n in range(200)),
    ]
    fitted_model = ToxicityModel.fit(
        [*short_texts, *abusive, *clean], [1] * 150 + [0] * len(clean)
    )
    texts = [
        f"{generate_text(0, 6)} nitwit",
        f"{generate_text(0, 600)} nitwit",
        f"{generate_text(0, 20_000)} {' '.join(INSULTS)}",
    ]
    assert set(
        collect_by_id(drop_toxic(documents(spark, texts), fitted_model), "text")
    ) == {1}


def generate_toxic_text(seed, n_words: int, n_insults: int) -> str:
    words = generate_text(seed, n_words).split()
    for i in range(n_insults):
        words[i * n_words // n_insults] = f"{INSULTS[(n_words + i) % 3]}."
    return " ".join(words)


def test_sparse_hits_do_not_flag_very_long_text_as_toxic(spark):
    toxic = [generate_toxic_text(n, 70 + 5 * n, 1 + n // 14) for n in range(100)]
    clean = [
        generate_toxic_text(f"clean {n}", 70 + 5 * n, int(n % 10 == 9))
        for n in range(200)
    ]
    fitted_model = ToxicityModel.fit(
        [*toxic, *clean], [1] * len(toxic) + [0] * len(clean)
    )
    sparse_hit_text = generate_toxic_text("long", 50_000, 7)
    expected_clean = [sparse_hit_text, generate_toxic_text("longer", 200_000, 28)]
    expected_toxic = [
        generate_toxic_text("long", 50_000, 600),
        generate_toxic_text("short", 400, 7),
        f"{sparse_hit_text}{' nitwit' * 7}",
    ]
    assert set(
        collect_by_id(
            drop_toxic(
                documents(spark, [*expected_clean, *expected_toxic]), fitted_model
            ),
            "text",
        )
    ) == {0, 1}


def test_trains_on_long_labelled_texts(spark):
    docs_df = documents(
        spark, [generate_toxic_text(n, 2_500, 30 * (n % 2)) for n in range(40)]
    )
    fitted_model = fit_toxicity_model(
        docs_df, docs_df.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    )
    held_out_df = documents(
        spark, [generate_toxic_text("new", 2_500, n_insults) for n_insults in (0, 30)]
    )
    assert set(collect_by_id(drop_toxic(held_out_df, fitted_model), "text")) == {0}


@pytest.mark.parametrize(
    "labels", ["(0, 0), (1, NULL), (NULL, 1), (2, 1), (9, 1), (1, 7)", "(NULL, NULL)"]
)
def test_scores_are_below_threshold_without_toxic_examples(spark, labels):
    docs_df = documents(spark, ["fine words", "nitwit", None])
    labels_df = spark.sql(
        f"SELECT bigint(col1) AS doc_id, int(col2) AS toxic FROM VALUES {labels}"
    )
    (score,) = set(
        collect_by_id(
            fit_toxicity_model(docs_df, labels_df).score(docs_df), "score"
        ).values()
    )
    assert 0 < score < THRESHOLD


def test_rejects_training_set_with_only_toxic_examples(spark):
    docs_df = documents(spark, [generate_text(n, 20) for n in range(30)])
    with pytest.raises(ValueError, match="clean examples"):
        drop_toxic(
            docs_df,
            fit_toxicity_model(
                docs_df, docs_df.select("doc_id", F.lit(1).alias("toxic"))
            ),
        )


def test_held_out_documents_are_scored_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels_df = jobs.read(spark, medium_dir, "labels")
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    jobs.read(spark, medium_dir, "documents").repartition(4).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scored_df = jobs.score_document_toxicity(spark, str(tmp_path))
    assert collect_by_id(scored_df, "score") == pytest.approx(
        collect_by_id(jobs.score_document_toxicity(spark, medium_dir), "score"),
        abs=1e-5,
    )
    confusion_matrix = collect_row_counts(
        scored_df.where("held_out").join(labels_df, "doc_id"), "toxic", "predicted"
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        > 0.8
    )

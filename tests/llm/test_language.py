import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_row_counts, collect_by_id, documents, generate_text
from tillwatch.llm import jobs
from tillwatch.llm.gru import PAD, ByteGru
from tillwatch.llm.language import LanguageIdentifier, TrainingConfig
from tillwatch.llm.sampling import sample_per_class

# Two synthetic languages with identical letter frequencies, distinguishable only by letter order.
FORWARD, BACKWARD = ["abc", "def"], ["cba", "fed"]


@pytest.fixture(scope="module")
def identifier():
    examples = [
        (lang, generate_text(n, 30, syllables))
        for lang, syllables in (("fw", FORWARD), ("bw", BACKWARD))
        for n in range(20)
    ]
    return LanguageIdentifier.fit_examples(
        examples, TrainingConfig(steps=120, batch_windows=16)
    )


@pytest.fixture
def network():
    return ByteGru(
        *(
            weights.astype(np.float64)
            for weights in ByteGru.untrained(3, 4, np.random.default_rng(0))
        )
    )


def test_pooled_probabilities_match_per_byte_reference(network):
    def iter_hidden_states(window: bytes, direction: int):
        state = np.zeros(4)
        for byte in window:
            input_proj = network.inputs[:, direction, byte]
            hidden_proj = state @ network.recurrent[:, direction]
            reset, update = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
            yield (
                state := state
                + update * (np.tanh(input_proj[2] + reset * hidden_proj[2]) - state)
            )

    def iter_byte_probabilities(window: bytes):
        for forward_state, backward_state in zip(
            iter_hidden_states(window, 0),
            reversed(list(iter_hidden_states(window[::-1], 1))),
        ):
            exp_logits = np.exp(
                network.output[0] @ forward_state
                + network.output[1] @ backward_state
                + network.bias[:, 0]
            )
            yield exp_logits / exp_logits.sum()

    texts = [b"a", "zwölf Boxkämpfer jagen".encode()]
    per_byte_probs = [
        [
            probs
            for i in range(0, len(text), 7)
            for probs in iter_byte_probabilities(text[i : i + 7])
        ]
        for text in texts
    ]
    actual = LanguageIdentifier(("a", "b", "c"), network, window_bytes=7).probabilities(
        texts
    )
    np.testing.assert_allclose(
        actual, [np.mean(probs, axis=0) for probs in per_byte_probs], atol=1e-6
    )


def test_ties_resolve_to_first_language(spark, network):
    uniform_model = LanguageIdentifier(
        ("de", "en", "fr"), ByteGru(*map(np.zeros_like, network))
    )
    assert uniform_model.identify(documents(spark, ["word"])).first().lang_pred == "de"


def test_training_examples_cover_entire_text(spark, monkeypatch):
    monkeypatch.setattr(
        LanguageIdentifier, "fit_examples", lambda examples, training: examples
    )
    docs = documents(spark, ["a" * 500 + "b" * 500 + "c"]).withColumn(
        "lang", F.lit("en")
    )
    assert [passage for _, passage in LanguageIdentifier.fit(docs)] == [
        "a" * 500,
        "b" * 500,
        "c",
    ]


def test_backpropagation_matches_numerical_gradients(network):
    windows = np.array([[1, 2, 3, 1, 2], [3, 3, 1, PAD, PAD]], np.uint8)
    classes = np.array([2, 0])

    def compute_perturbed_loss(weights, index, delta) -> float:
        weights[index] += delta
        true_class_probs = network.probabilities(windows)[:, classes, [0, 1]]
        weights[index] -= delta
        return -np.log(true_class_probs[windows.T != PAD]).mean()

    for weights, gradient in zip(network, network.gradients(windows, classes)):
        for index in np.ndindex(
            weights[:, :, :4].shape if weights is network.inputs else weights.shape
        ):
            numerical_gradient = (
                compute_perturbed_loss(weights, index, 1e-6)
                - compute_perturbed_loss(weights, index, -1e-6)
            ) / 2e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-7)


def test_predictions_ignore_padding_and_use_bidirectional_context(network):
    def predict_proba(*window: int) -> np.ndarray:
        return network.probabilities(np.array([window], np.uint8))[:, :, 0]

    np.testing.assert_allclose(
        predict_proba(1, 2, 3, PAD, PAD), [*predict_proba(1, 2, 3), [0] * 3, [0] * 3]
    )
    assert not np.allclose(predict_proba(1, 2, 3)[1], predict_proba(9, 2, 3)[1])
    assert not np.allclose(predict_proba(1, 2, 3)[1], predict_proba(1, 2, 9)[1])


def test_prediction_uses_full_text_and_is_undetermined_without_letters(
    spark, identifier
):
    mostly_backward_text = (
        f"{generate_text(1, 2_000, FORWARD)} {generate_text(2, 6_000, BACKWARD)}"
    )
    texts = [
        generate_text(99, 5, FORWARD),
        mostly_backward_text,
        None,
        "",
        "12 + ½ = ٣ 😀",
    ]
    predictions = collect_by_id(
        identifier.identify(documents(spark, texts)), "lang_pred", "score"
    )
    assert predictions[0] == ("fw", pytest.approx(1, abs=0.1)) and predictions[1] == (
        "bw",
        pytest.approx(0.75, abs=0.05),
    )
    assert predictions[2] == predictions[3] == predictions[4] == ("und", 0)


def test_all_texts_are_undetermined_without_usable_labels(spark):
    docs = documents(spark, ["words", None, "123"]).withColumn(
        "lang", F.when(F.col("doc_id") > 0, "en")
    )
    assert collect_row_counts(
        LanguageIdentifier.fit(docs).identify(docs), "lang_pred", "score"
    ) == {("und", 0): 3}


def test_samples_are_capped_per_class_and_independent_of_partitioning(spark):
    df = spark.range(5_000).selectExpr(
        "id", "CASE WHEN id < 7 THEN 'rare' WHEN id > 99 THEN 'common' END AS label"
    )
    sample_df = sample_per_class(df, "label", 50)
    assert collect_row_counts(sample_df, "label") == {("rare",): 7, ("common",): 50}
    assert collect_row_counts(sample_df, "id") == collect_row_counts(
        sample_per_class(df.repartition(3), "label", 50), "id"
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = jobs.read(spark, medium_dir, "documents")
    masked_df = docs.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 5 = 0, 'leak', lang)")
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = (
        jobs.detect_document_languages(spark, str(tmp_path))
        .join(docs, "doc_id")
        .toPandas()
    )
    assert (
        set(predictions.lang_pred) <= {*predictions.lang, "und"}
        and predictions.score.between(0, 1).all()
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97

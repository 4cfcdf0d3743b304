"""Test every column-adding operator on null and duplicate ids, edge-case texts, name collisions and empty input."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillwatch.llm.decontamination import flag_contaminated
from tillwatch.llm.html_text import extract_main_text
from tillwatch.llm.jobs import TOKENIZER
from tillwatch.llm.language import LanguageIdentifier, TrainingConfig
from tillwatch.llm.pieces import tokenizer_path
from tillwatch.llm.quality import NgramRatio, apply_quality_rules
from tillwatch.llm.sharding import assign_shards
from tillwatch.llm.simhash import fingerprints
from tillwatch.llm.substrings import remove_repeated_passages
from tillwatch.llm.token_counts import count_tokens
from tillwatch.llm.toxicity import fit_toxicity_model
from tillwatch.workspace import materialize


def languages(docs, codec):
    labelled_df = docs.withColumn("lang", F.expr("string(doc_id % 2)"))
    return LanguageIdentifier.fit(labelled_df, TrainingConfig(steps=2)).identify(docs)


def quality(docs, codec):
    return apply_quality_rules(docs, NgramRatio.fit(docs, docs))


def leaks(docs, codec):
    benchmark_df = documents(docs.sparkSession, [generate_text("repeated", 20)])
    return flag_contaminated(
        docs,
        with_conflicting_columns(benchmark_df).withColumn("item_id", F.col("doc_id")),
    )


def toxicity(docs, codec):
    return fit_toxicity_model(
        docs, docs.withColumn("toxic", F.expr("int(doc_id = 101)"))
    ).score(docs)


# Each entry pairs an operator with the values expected for a null text in the input columns it overwrites.
OPERATORS = {
    "fingerprints": (lambda docs, codec: fingerprints(docs), {"fingerprint": 0}),
    "quality": (quality, {"kept": False, "n_words": 0}),
    "leaks": (leaks, {"containment": 0, "item_id": None}),
    "languages": (languages, {"lang_pred": "und", "score": 0}),
    "bpe": (
        lambda docs, codec: codec.decode(codec.round_trip(docs)),
        {"token_ids": [], "n_tokens": 0},
    ),
    "shards": (
        lambda docs, codec: assign_shards(docs, 1),
        {"shard": 0, "slot": pytest.approx(10, abs=10)},
    ),
    "passages": (
        lambda docs, codec: remove_repeated_passages(docs),
        {"text": None, "removed_spans": []},
    ),
    "pages": (
        lambda docs, codec: extract_main_text(docs.withColumn("html", F.col("text"))),
        {"text": ""},
    ),
    "counts": (
        lambda docs, codec: count_tokens(docs, tokenizer_path(TOKENIZER)),
        {"n_tokens": 0},
    ),
    "toxicity": (toxicity, {"score": pytest.approx(0, abs=0.3)}),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns(spark, codec, as_if_huge, name):
    operator, expected_for_null = OPERATORS[name]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS).coalesce(2))
    result_df = materialize(operator(docs, codec))
    assert result_df.columns[: len(docs.columns)] == docs.columns and len(
        set(result_df.columns)
    ) == len(result_df.columns)
    passthrough_columns = [
        f"`{column}`" for column in docs.columns if column not in expected_for_null
    ]
    assert collect_row_counts(result_df, *passthrough_columns) == collect_row_counts(
        docs, *passthrough_columns
    )
    assert (
        result_df.where("doc_id = 0").select(*expected_for_null).first().asDict()
        == expected_for_null
    )

    empty_df = operator(docs.where("false"), codec)
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])


def test_replaces_invalid_utf8_bytes(spark):
    # The text intentionally contains invalid UTF-8.
    docs = spark.sql("SELECT string(X'61FF2062') AS text")
    assert apply_quality_rules(docs, NgramRatio(np.zeros(2))).select(
        "n_words", "word_chars"
    ).first() == (2, 3)

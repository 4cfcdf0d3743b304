"""Corpus pipeline: toxicity filtering, near-duplicate and substring deduplication, decontamination and BPE encoding.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input columns. Null, empty and very long texts, null ids, duplicate rows, extra columns and empty tables
are all supported; see each stage's docstring for how they are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm.bpe import BytePairCodec
from tillwatch.llm.decontamination import drop_contaminated
from tillwatch.llm.jobs import TOKENIZER, read
from tillwatch.llm.pieces import tokenizer_path
from tillwatch.llm.simhash import drop_near_duplicates
from tillwatch.llm.substrings import trim_repeated_passages
from tillwatch.llm.toxicity import drop_toxic, fit_toxicity_model
from tillwatch.workspace import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table. Only the text is scored.

    Nothing is dropped if there are no toxic labels. Raises an error if the labels would classify every text as toxic.
    """
    return drop_toxic(
        docs,
        fit_toxicity_model(
            read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
        ),
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Null and wordless texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each long passage and recompute ``n_chars`` for trimmed texts.

    Documents with no words left after trimming are dropped. Null, empty and short texts are unchanged.
    """
    return trim_repeated_passages(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and wordless texts never match.

    An item of one or two common words matches most documents and removes them all, so review short items first:
    ``tillwatch.llm.decontamination.count_hits_per_item`` reports how many documents each item would remove.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` (empty for null text), the token count, and digests of the ids and the decoded text."""
    return BytePairCodec(tokenizer_path(TOKENIZER)).round_trip(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_copies),
    ("substring_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("bpe_encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if stage_index else docs, sf_dir)
    return docs

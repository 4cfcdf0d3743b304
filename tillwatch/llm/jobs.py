"""Job entry points that run each operator on a data directory with production settings.

The directory contains these Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import toxicity
from tillwatch.llm.alignment import LOOKED_UP, SIZES, TokenAlignment
from tillwatch.llm.bpe import BytePairCodec
from tillwatch.llm.decontamination import flag_contaminated
from tillwatch.llm.html_text import extract_main_text
from tillwatch.llm.language import LanguageIdentifier
from tillwatch.llm.neighbours import nearest_neighbours
from tillwatch.llm.pieces import tokenizer_path
from tillwatch.llm.quality import QUALITY_METRICS, NgramRatio, apply_quality_rules
from tillwatch.llm.salting import with_group_sum
from tillwatch.llm.sharding import assign_shards
from tillwatch.llm.simhash import near_duplicate_groups
from tillwatch.llm.substrings import remove_repeated_passages
from tillwatch.llm.token_counts import count_tokens
from tillwatch.llm.token_groups import TokenizerPair
from tillwatch.llm.vector_codes import compress_vectors
from tillwatch.workspace import materialize

TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
CONTEXT_TOKENS = 2048
QUERY_EVERY, N_NEIGHBOURS = 50, 5
N_SHARDS = 24
# About 50 MB as a broadcast table.
MAX_BROADCAST_IDS = 2_000_000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (edges: Hamming distance <= 2)."""
    groups = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def assess_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and a keep flag per document, using documents with quality label 1 as the trusted set."""
    docs = read(spark, data_dir, "documents")
    trusted_ids = read(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    trusted_docs = docs.join(
        (
            F.broadcast(trusted_ids)
            if trusted_ids.count() <= MAX_BROADCAST_IDS
            else trusted_ids
        ),
        "doc_id",
        "left_semi",
    )
    scored = apply_quality_rules(docs, NgramRatio.fit(docs, trusted_docs))
    return scored.select("doc_id", *QUALITY_METRICS, "base_failed", "kept", "log_ratio")


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles."""
    flagged = flag_contaminated(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "n_items", "containment", "item_id")


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on four fifths of them and holding out the rest for evaluation."""
    docs = read(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 5)
    predictions = LanguageIdentifier.fit(docs.where(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    codec = BytePairCodec(tokenizer_path(TOKENIZER, tokenizer_dir))
    encoded = codec.round_trip(read(spark, data_dir, "documents"))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards and return a manifest of stored sizes (with an 8-byte length field) and checksums.

    The balancing strategy (``law``) is ``rows``: shard row counts differ by at most one. A row's shard therefore depends
    on the other rows, so ``grown_shard`` (its shard after adding a 25th) is null. Text is read once and never shuffled.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    metadata_cols = (F.octet_length(text).cast("bigint") + 8).alias("size"), F.crc32(
        text
    ).alias("text_crc32")
    manifest = materialize(
        read(spark, data_dir, "documents").select("doc_id", *metadata_cols)
    )
    return assign_shards(manifest, N_SHARDS, identity=manifest.columns).select(
        *manifest.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report the removed spans."""
    deduplicated = remove_repeated_passages(read(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_removed_chars", "removed_spans")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, dropping boilerplate such as menus and ads."""
    extracted = extract_main_text(read(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the 2,048-token context window."""
    return count_tokens(
        read(spark, data_dir, "documents"), tokenizer_path(TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, training on two thirds of the labels and holding out the rest for evaluation."""
    docs = read(spark, data_dir, "documents")
    is_held_out = _in_fold(1, 3)
    scored = toxicity.fit_toxicity_model(
        docs, read(spark, data_dir, "labels").where(~is_held_out)
    ).score(docs)
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is a multiple of 50, find the top five of all embeddings by cosine similarity."""
    embeddings = read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.where(F.col("vec_id") % QUERY_EVERY == 0), embeddings, N_NEIGHBOURS
    )


def align_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how common its alignment links are in the corpus."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    tokenizers = TokenizerPair(
        *(tokenizer_path(name, tokenizer_dir) for name in ALIGNED_TOKENIZERS)
    )
    digest = (
        F.when(F.col("n_a") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    return (
        TokenAlignment.fit(docs, tokenizers)
        .align(docs)
        .select("doc_id", *SIZES, *LOOKED_UP, digest)
    )


def quantize_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each valid embedding to four bytes and report the squared error per row and per label."""
    compressed = compress_vectors(
        read(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    )
    # Wrap the label in a struct so that null labels compare equal.
    quantized = materialize(
        compressed.rows.select(
            "vec_id", "code", "error", F.struct("label").alias("label")
        )
    )
    digest = hashlib.sha256(
        ",".join(map(str, compressed.codebooks.ravel().tolist())).encode()
    ).hexdigest()
    return with_group_sum(
        quantized.dropna(subset="code"), ["label"], "label_error", F.col("error")
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)

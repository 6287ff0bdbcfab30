"""Queries that run each corpus operator with production settings on a directory's full tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from routebook.llm.byte_bpe import BytePairCodec, encode_texts
from routebook.llm.decontamination import find_leaks
from routebook.llm.embedding_dedup import find_near_duplicate_vectors
from routebook.llm.language_model import score_documents
from routebook.llm.licenses import scan_licenses
from routebook.llm.minhash_dedup import near_duplicate_documents
from routebook.llm.personal_data import BASE_KINDS, find_personal_data
from routebook.llm.quality import classify_quality
from routebook.llm.substring_dedup import remove_repeated_strings
from routebook.llm.token_counts import count_tokens, read_pieces
from routebook.llm.tokenizer_files import (
    BYTE_RANKS_FILE,
    SENTENCEPIECE_MODEL_FILE,
    get_tokenizer_path,
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links (cosine similarity >= 0.9) and cluster."""
    return find_near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))


def minhash_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (five-word shingles, Jaccard >= 0.75)."""
    return near_duplicate_documents(read_table(spark, source_dir, "documents"))


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's licence notices and restrictiveness score."""
    return scan_licenses(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("base_places").cast("long").alias("n_base"),
        array_min("base_places").alias("first_word"),
        array_max("base_places").alias("last_word"),
        array_join("base_labels", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation over the 32k vocabulary."""
    pieces = read_pieces(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    return count_tokens(read_table(spark, source_dir, "documents"), pieces)


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's PII match count per base kind and the offsets of all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the benchmark items leaked in each document (shingle containment >= 0.75)."""
    docs, items = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, items).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        coalesce(array_max("leaks.containment"), lit(0.0)).alias("containment"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def byte_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = BytePairCodec.from_file(get_tokenizer_path(BYTE_RANKS_FILE))
    encoded = encode_texts(
        read_table(spark, source_dir, "documents"), codec, round_trip=True
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality and toxicity, using its source as host and language as path."""
    docs, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 90% of the documents."""
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    return score_documents(read_table(spark, source_dir, "documents"), held_out)


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes; return per-document counts and output digests."""
    return remove_repeated_strings(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )

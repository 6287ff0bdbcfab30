"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns,
including any extras. Texts are processed in full, null text is treated as empty, and empty input
produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE TARGET
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from routebook.llm.byte_bpe import BytePairCodec, encode_texts
from routebook.llm.decontamination import drop_contaminated
from routebook.llm.minhash_dedup import drop_near_duplicates
from routebook.llm.personal_data import redact_personal_data
from routebook.llm.quality import drop_low_quality
from routebook.llm.queries import read_table
from routebook.llm.staging import stage_with_cleanup
from routebook.llm.tokenizer_files import BYTE_RANKS_FILE, get_tokenizer_path
from routebook.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop likely low-quality or toxic documents. Keep all rows if there are no training labels."""
    return drop_low_quality(docs, read_table(spark, source_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate cluster. Drop rows with a null ID."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``, preserving all rows."""
    return redact_personal_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded text's SHA-256 per row."""
    codec = BytePairCodec.from_file(get_tokenizer_path(BYTE_RANKS_FILE))
    return encode_texts(docs, codec, round_trip=True).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = stage_with_cleanup(partial(stage, spark, docs, source_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("target", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()

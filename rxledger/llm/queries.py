"""Queries that run the corpus operators with production settings on a directory of tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm import bpe, mixing, quality, toxicity, warc
from rxledger.llm.embedding_dedup import embedding_duplicates
from rxledger.llm.examples import is_held_out
from rxledger.llm.jaccard_join import jaccard_join
from rxledger.llm.substring_dedup import remove_repeated_passages
from rxledger.session import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the held-out set."""
    return table(spark, data_dir, "labels").filter(~is_held_out())


def word_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the corpus tokenizer from `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    return bpe.Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and number of direct matches."""
    return jaccard_join(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(docs, training_labels(spark, data_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and report what was removed."""
    cleaned = remove_repeated_passages(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_words", "removed_spans")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being well written and selection flag.

    Grades are 0 (poor and toxic), 1 (poor), 2 (well written but toxic) and 3 (well written).
    """
    docs = table(spark, data_dir, "documents")
    grade = 2 * F.col("quality") + 1 - F.coalesce("toxic", F.lit(0))
    ratings = training_labels(spark, data_dir).select("doc_id", grade.alias("grade"))
    model = quality.fit_quality_model(docs, ratings, grades=4)
    return quality.grade_documents(docs, model, min_grade=2).select(
        "doc_id",
        "expected_grade",
        "tail_probability",
        "selected",
        is_held_out().alias("held_out"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    return bpe.encode_and_decode(
        table(spark, data_dir, "documents"), word_tokenizer()
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's target."""
    plan = mixing.plan_mix(table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate component, match count and whether it is kept."""
    return embedding_duplicates(table(spark, data_dir, "embeddings"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC to `output_dir` or shared scratch space, then read the records back."""
    pages = table(spark, data_dir, "pages")
    archives = warc.write_archives(pages, output_dir or new_scratch_path(spark, "warc"))
    return warc.read_archives(archives, with_payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )

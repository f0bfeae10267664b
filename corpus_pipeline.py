"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output DataFrame, and the input table
directory. All stages except the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm import bpe, jaccard_join, mixing, queries, substring_dedup, toxicity
from rxledger.session import build_session, new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on this corpus and drop the documents it flags."""
    model = toxicity.fit_toxicity_model(docs, queries.training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document and drop documents this leaves blank."""
    metadata = F.struct("*").dropFields("doc_id", "text").alias("others")
    deduped_df = substring_dedup.remove_repeated_passages(
        docs.select("doc_id", "text", metadata)
    )
    is_unchanged = F.col("removed_words") == 0
    n_chars = F.when(is_unchanged, F.col("others.n_chars")).otherwise(F.length("text"))
    return (
        deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumn("others", F.col("others").withField("n_chars", n_chars))
        .select("doc_id", "text", "others.*")
        .to(docs.schema.toNullable())
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its target share of the total word count."""
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token IDs, with SHA-256 hashes of the IDs and decoded text."""
    return bpe.encode_and_decode(docs, queries.word_tokenizer()).select(
        "doc_id",
        "source",
        "n_tokens",
        "packed_ids",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage is checkpointed as Parquet to `<output>/<stage name>` and read back by the next, so
    losing an executor only recomputes tasks from one stage. `output` should be a new directory and
    defaults to a path in the shared scratch directory.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "sf_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    folders = vars(parser.parse_args())
    run(build_session(), **folders)

"""Selection of labelled documents for model training."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import broadcast_if_small
from rxledger.llm.batches import list_array, map_chunks
from rxledger.llm.frames import bounded_sample
from rxledger.llm.linear_models import SparseRows


def is_held_out() -> Column:
    """Flag a deterministic 25% of doc_ids for evaluation only. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return `text` and `label` for a hash-based sample of at most `limit` labelled doc_ids.

    Null IDs and labels are ignored. Texts are deduplicated and keyed by `text_key` so duplicates
    are not overweighted. If a text has conflicting labels, the maximum is used.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", label_col])
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
    )
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(
            broadcast_if_small(bounded_sample(doc_labels, "doc_id", limit), limit),
            "doc_id",
        )
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("text_key", F.xxhash64("text"))
    )


def collect_examples(
    examples: DataFrame, featurize: Callable[[pa.Array], SparseRows]
) -> tuple[SparseRows, np.ndarray]:
    """Collect a bounded sample's features and labels in an order independent of partitioning."""

    def featurize_batch(batch: pa.RecordBatch) -> list:
        lengths, columns, values = featurize(batch["text"])
        entries = columns.astype(np.int32), values.astype(np.float32)
        return [
            batch["text_key"],
            batch["label"],
            *(list_array(part, lengths) for part in entries),
        ]

    schema = "text_key long, label double, columns array<int>, values array<float>"
    table = map_chunks(examples, featurize_batch, schema).toArrow().sort_by("text_key")
    _, labels, columns, values = (column.combine_chunks() for column in table.columns)
    parts = columns.value_lengths(), columns.flatten(), values.flatten()
    return SparseRows(*(part.to_numpy() for part in parts)), labels.to_numpy()

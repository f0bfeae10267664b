"""Exact Jaccard similarity self-join of documents over word shingles."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rxledger.functions.joins import count_by_keys, lookup_join, measured
from rxledger.llm.batches import map_rows
from rxledger.llm.cells import with_components
from rxledger.llm.frames import Save, join_annotations, unique_column_name, workspace
from rxledger.llm.shingles import shingle_set, word_hashes
from rxledger.llm.signature_tree import BLOCK_TOKENS, exact_ratio, join_sets
from rxledger.session import materialize


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Match `docs` (doc_id, text) whose `width`-word shingles have Jaccard similarity >= `threshold`.

    Returns one row per input row: doc_id, n_shingles, component_id (the minimum doc_id in its
    connected component) and n_links (the number of other rows it matches directly). All pruning is
    lossless, so the result is exact barring 64-bit hash collisions:

    1. Prune texts with too many shingles that occur in no other text. This removes most texts.
    2. Deduplicate identical sets into one node and apply a prefix filter: matching nodes must share
       one of their rarest shingles.
    3. Use signature trees to prune the remaining candidate pairs and count their overlaps.

    A text shorter than `width` words forms a single shingle. Null or blank texts have no shingles
    and never match. Long texts are not truncated. Duplicate rows count as copies of each other, and
    rows that share a doc_id are each compared by their own text. A null doc_id is never chosen to
    identify a component. Other columns are ignored, and empty input produces empty output.
    """
    components = _find_near_duplicates(
        docs, exact_ratio(threshold), width, block_tokens
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep one row per `jaccard_join` component, preserving all columns.

    The row with the minimum doc_id is kept, deduplicated on (doc_id, text). Texts without words
    never match and are kept, as is each distinct text in a component whose doc_ids are all null.
    """
    components = _find_near_duplicates(
        docs, exact_ratio(threshold), width, BLOCK_TOKENS
    )
    count_col = unique_column_name(docs, "_leaders")
    canonical_count = F.count_if(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).alias(count_col)
    counts = components.groupBy(F.struct("doc_id", "text_key")).agg(canonical_count)
    # Most rows are kept as is, so join only against the keys to drop or deduplicate.
    duplicate_keys = measured(counts.filter(F.col(count_col) != 1))
    annotated = join_annotations(docs, F.struct(*_row_key_columns()), duplicate_keys)
    deduped = annotated.filter(F.col(count_col).isNull())
    is_repeated = F.col(count_col) > 1
    if not duplicate_keys.filter(is_repeated).isEmpty():
        deduped = deduped.union(
            annotated.filter(is_repeated).dropDuplicates(["doc_id", "text"])
        )
    return deduped.drop(count_col)


def _row_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
    ]


def _find_near_duplicates(
    docs: DataFrame, threshold: Fraction, width: int, block_tokens: int
) -> DataFrame:
    texts = docs.select(*_row_key_columns(), F.col("text").cast("binary"))
    with workspace(docs.sparkSession, "jaccard-join") as save:
        # Materialize first so the shingle shuffle data is released before the texts are shuffled.
        unshared_counts = save(_count_unshared_shingles(texts, threshold, width))
        shingled = _build_shingle_sets(
            lookup_join(texts, unshared_counts, ["text_key"]), threshold, width
        )
        shingled = save(shingled.withColumn("node", F.monotonically_increasing_id()))
        nodes = save(
            shingled.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min("node").alias("node"),
                F.count("*").alias("copies"),
                F.min("doc_id").alias("first_id"),
            )
        )
        sets = save(_distinct_sets(shingled, nodes))
        prefix_keys = save(_build_prefix_keys(sets, threshold, save))
        components = with_components(
            nodes, join_sets(prefix_keys, sets, threshold, block_tokens, save)
        )
        return materialize(
            lookup_join(shingled.drop("node"), components, ["digest"]).select(
                "doc_id",
                "text_key",
                "n_shingles",
                F.coalesce("component_id", "doc_id").alias("component_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
            )
        )


def _build_shingle_sets(texts: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Compute each row's shingle set size and digest, plus the set (`item`) for match candidates."""

    def build_row(
        doc_id: int, text_key: int, text: bytes, unshared: int | None
    ) -> tuple:
        shingles = shingle_set(word_hashes(text), width)
        size = len(shingles)
        is_candidate = (
            threshold.denominator * (size - (unshared or 0))
            >= threshold.numerator * size
        )
        return (
            doc_id,
            text_key,
            size,
            xxh3_128_digest(shingles),
            shingles if is_candidate else None,
        )

    return map_rows(
        texts,
        build_row,
        "doc_id long, text_key long, n_shingles long, digest binary, item array<long>",
    )


def _count_unshared_shingles(
    texts: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return a lower bound, per text_key, on the number of shingles that occur in no other text.

    At most 1 - `threshold` of a text's shingles can be missing from a text it matches. Counting
    over a slightly larger fraction of the hash range is enough to show that a text exceeds this.
    """
    max_hash = int(min(1, (1 - threshold) * Fraction(4, 3)) * (2**64 - 1)) - 2**63

    def sample_shingles(text_key: int, text: bytes) -> tuple:
        shingles = shingle_set(word_hashes(text), width)
        return text_key, shingles[shingles <= max_hash]

    shingle_owners = (
        map_rows(
            texts.select("text_key", "text"),
            sample_shingles,
            "owner long, low array<long>",
        )
        .select("owner", F.explode("low").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("text_key"), F.max("owner").alias("last"))
    )
    return count_by_keys(
        shingle_owners.filter("text_key = last"), "text_key", name="unshared"
    )


def _distinct_sets(shingled: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return `copies` and `item` per candidate node, joining only against nodes with duplicates."""
    duplicates = nodes.filter("copies > 1").select(
        "digest", F.col("node").alias("first"), "copies"
    )
    return (
        lookup_join(
            shingled.filter("item IS NOT NULL"), measured(duplicates), ["digest"]
        )
        .filter(F.col("node") == F.coalesce("first", "node"))
        .select("node", F.coalesce("copies", F.lit(1)).alias("copies"), "item")
    )


def _build_prefix_keys(sets: DataFrame, threshold: Fraction, save: Save) -> DataFrame:
    """Build each set's `keys`: its prefix in ascending frequency order, minus unshared shingles.

    The prefix is one longer than the number of shingles a match may lack, so matching sets always
    share a key. Boilerplate sorts last and only becomes a key for texts that contain little else.

    `home` is the minimum hash over all nodes that contain any of the keys. A frequent key has a low
    minimum, so nearly all its nodes are co-located regardless of their position in the corpus.
    Otherwise each node would have to be replicated to the `home` of every other.
    """
    sized_sets = sets.withColumn("size", F.size("item").cast("long"))
    postings = sized_sets.select("node", "size", F.explode("item").alias("shingle"))
    shared_shingles = save(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min(F.xxhash64("node")).alias("home"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    return (
        lookup_join(postings, shared_shingles, ["shingle"], "inner")
        .withColumn("place", F.row_number().over(frequency_window).cast("long"))
        .filter(
            threshold.denominator * F.col("place")
            >= threshold.numerator * F.col("size")
        )
        .groupBy("node", "size")
        .agg(F.collect_list("shingle").alias("keys"), F.min("home").alias("home"))
    )

"""Substring deduplication: remove paragraphs and passages that appear in an earlier document."""

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rxledger.functions.joins import lookup_join, union_by_name
from rxledger.llm.batches import arrow_schema, make_arrow_udf, map_rows
from rxledger.llm.cells import resolve_components
from rxledger.llm.frames import (
    Save,
    join_annotations,
    unique_column_name,
    with_fields,
    workspace,
)
from rxledger.llm.minhash import Banding
from rxledger.llm.shingles import distinct, ngram_hashes, shingle_set, word_hashes
from rxledger.llm.signature_tree import BLOCK_TOKENS, exact_ratio, join_sets
from rxledger.session import materialize

_MAX_DOC_ID = 2**63 - 1
_CUT_RESULT_SCHEMA = "text string, removed_words long, removed_spans array<struct<start: long, stop: long>>"

# Passages overlap and so outnumber paragraphs. Shuffle their bands in passes to bound disk usage.
_BAND_TURNS = 4


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.75,
    shingle_size: int = 5,
    recall: float = 0.995,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Remove spans from `docs` (doc_id, text) that duplicate text with a lower doc_id.

    A paragraph is a line of at least `min_words` words. Paragraphs that collide in a MinHash band
    are verified by the exact Jaccard similarity of their `shingle_size`-word shingles; the bands
    are tuned to detect a pair at `threshold` with probability `recall`. Verified pairs form
    connected components, and each component is kept only in its earliest document.

    Shorter lines are combined into passages: each maximal sequence of them, plus the smallest
    windows of at least `min_words` words that start or end at each line. Passages are matched the
    same way, against each other and against paragraphs. Because they overlap, transitive matches
    can extend into a document's original text. A passage is therefore removed only if at least a
    `threshold` fraction of its shingles occur in earlier documents within its component, and then
    only the lines that those shingles overlap are removed.

    A quotation that covers only part of its lines is neither a paragraph nor a passage. To catch
    these, every `min_words`-word n-gram also gets a single-hash band (its anchor, or minimizer),
    which adjacent n-grams usually share. Colliding n-grams are compared, and those that appear
    verbatim in an earlier document are removed too. Words are compared by 64-bit hash, ignoring
    whitespace and ASCII case.

    Returns all rows and columns, with `text` deduplicated, plus `removed_words` and `removed_spans`
    (code point ranges in the original text); existing columns with these names are replaced. Null,
    empty and short texts are unchanged, and long texts are processed in full. Duplicates within a
    doc_id are kept, so duplicate rows get the same result. Rows with a null doc_id are treated as
    a single document that sorts last. Empty input yields empty output.
    """
    reader = _Reader(min_words, shingle_size, Banding.tuned(threshold, recall))
    duplicate_spans = _find_duplicate_spans(
        docs, reader, exact_ratio(threshold), block_tokens
    )
    spans_col = unique_column_name(docs, "_cuts")
    result_type = pa.struct(arrow_schema(_CUT_RESULT_SCHEMA))
    dedup_udf = make_arrow_udf(
        lambda rows: _remove_spans_batch(rows, result_type), _CUT_RESULT_SCHEMA
    )
    # Prevent Spark from re-evaluating the UDF on every text when the result is filtered.
    dedup_udf = dedup_udf.asNondeterministic()
    annotated = join_annotations(
        docs, _row_key(), duplicate_spans.toDF("row_key", spans_col)
    )
    return with_fields(annotated, dedup_udf(F.struct("text", spans_col))).drop(
        spans_col
    )


def _find_duplicate_spans(
    docs: DataFrame, reader: "_Reader", threshold: Fraction, block_tokens: int
) -> DataFrame:
    """Return each row_key's word ranges seen in earlier documents, packed as start * 2^32 + stop."""
    texts = docs.select(
        _row_key().alias("row_key"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("doc_id"),
        F.col("text").cast("binary"),
    )
    with workspace(docs.sparkSession, "substring-dedup") as save:
        sketches = save(map_rows(texts, reader.sketch, _Reader.SKETCH))
        paragraphs = sketches.select("row_key", "doc_id", F.inline("paragraphs"))
        passages = _passages(sketches)
        candidates = save(_colliding_paragraphs(paragraphs))
        candidates = candidates.union(_colliding_passages(passages, save))
        # Compute full hashes only for collisions, in a second pass over the affected texts.
        candidate_rows = (
            union_by_name(
                [candidates.select("row_key", "node"), _colliding_anchors(sketches)]
            )
            .groupBy("row_key")
            .agg(F.collect_set("node"), F.collect_set("anchor"))
        )
        candidate_rows = lookup_join(texts, candidate_rows, ["row_key"], "inner")
        details = save(map_rows(candidate_rows, reader.detail, _Reader.DETAIL))
        layouts = save(details.select(F.inline("layouts")).dropDuplicates(["node"]))
        sets = details.select(F.inline("sets")).dropDuplicates(["node"])
        sets = sets.union(
            layouts.select("node", F.sort_array(F.array_distinct("shingles")))
        )
        sets = sets.withColumn("copies", F.lit(1).cast("long"))
        components = resolve_components(
            join_sets(candidates, sets, threshold, block_tokens, save)
        )
        line_spans = save(
            _find_repeated_lines(passages, layouts, components, threshold, save)
        )
        spans = _find_repeated_spans(
            _build_candidate_spans(sketches, details, components, reader.min_words)
        )
        packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("stop")
        return materialize(
            spans.union(line_spans).groupBy("row_key").agg(F.collect_set(packed))
        )


@dataclass(frozen=True)
class _Reader:
    """Hashes a single text. Offsets are in words, and a `node` identifies a paragraph's shingle set.

    A passage's node is a hash of its words and line breaks. For passage matching, shingles, bands
    and paragraph nodes are bitwise inverted so that passages never merge two paragraph components.
    """

    min_words: int
    width: int
    banding: Banding

    SKETCH = """
        row_key long, doc_id long, text_key long, n_words int, anchors array<long>,
        paragraphs array<struct<start: int, stop: int, node: long, size: long, bands: array<long>>>,
        passages array<struct<start: int, stop: int, node: long, size: long, bands: array<long>>>
    """
    DETAIL = """
        row_key long, doc_id long, starts array<int>, runs array<long>,
        sets array<struct<node: long, item: array<long>>>,
        layouts array<struct<
            node: long, shingles: array<long>, before: array<int>, after: array<int>
        >>
    """

    def sketch(self, row_key: int, doc_id: int, text: bytes | None) -> tuple:
        words = word_hashes(text)
        line_ends = _line_ends(text or b"")
        paragraphs = [
            (
                start,
                stop,
                _hash_key(shingles),
                len(shingles),
                self.banding.keys(shingles),
            )
            for start, stop, shingles in self._paragraphs(line_ends, words)
        ]
        passages = []
        for node, bounds in self._passages(line_ends, words):
            shingles = shingle_set(words[bounds[0] : bounds[-1]], self.width)
            passages.append(
                (
                    bounds[0],
                    bounds[-1],
                    node,
                    len(shingles),
                    self.banding.keys(shingles),
                )
            )
        anchors = distinct(self._anchors(words))
        return (
            row_key,
            doc_id,
            _hash_key(words),
            len(words),
            anchors,
            paragraphs,
            passages,
        )

    def detail(
        self, row_key: int, doc_id: int, text: bytes, nodes: list, anchors: list
    ) -> tuple:
        words = word_hashes(text)
        line_ends = _line_ends(text)
        candidate_nodes = set(nodes)
        starts = np.flatnonzero(
            np.isin(self._anchors(words), np.array(anchors, np.int64))
        )
        ngrams = ngram_hashes(words, self.min_words)[starts]
        sets = {
            _hash_key(shingles): shingles
            for _, _, shingles in self._paragraphs(line_ends, words)
        }
        passages = (
            dict(self._passages(line_ends, words))
            if candidate_nodes - sets.keys()
            else {}
        )
        layouts = [
            (n, *self._layout(words, passages[n])) for n in nodes if n in passages
        ]
        for node, shingles in sets.items():
            if ~node in candidate_nodes:
                layouts.append(
                    (~node, ~shingles, *np.zeros((2, len(shingles)), np.int32))
                )
        sets = [(n, sets[n]) for n in nodes if n in sets]
        return row_key, doc_id, starts.astype(np.int32), ngrams, sets, layouts

    def _paragraphs(
        self, line_ends: list[int], words: np.ndarray
    ) -> list[tuple[int, int, np.ndarray]]:
        return [
            (start, stop, shingle_set(words[start:stop], self.width))
            for start, stop in pairwise(line_ends)
            if stop - start >= self.min_words
        ]

    def _passages(
        self, line_ends: list[int], words: np.ndarray
    ) -> list[tuple[int, list[int]]]:
        """Return each passage's node and line boundaries (its start offset, then each line end)."""
        segments = [[0]]
        for start, stop in pairwise(line_ends):
            if stop - start >= self.min_words:
                segments.append([])
            segments[-1].append(stop)
        passages = []
        for offsets in (
            segment
            for segment in segments
            if segment[-1] - segment[0] >= self.min_words
        ):
            spans = {(0, len(offsets) - 1)}
            for i, offset in enumerate(offsets):
                spans.add((i, bisect_left(offsets, offset + self.min_words)))
                spans.add((bisect_right(offsets, offset - self.min_words) - 1, i))
            passages += [
                offsets[a : b + 1]
                for a, b in sorted(spans)
                if a >= 0 and b < len(offsets)
            ]
        return [
            (
                _hash_key(words[bounds[0] : bounds[-1]])
                ^ _hash_key(np.array(bounds) - bounds[0]),
                bounds,
            )
            for bounds in passages
        ]

    def _layout(self, words: np.ndarray, bounds: list[int]) -> tuple[np.ndarray, ...]:
        """Return a passage's shingles and its word counts before and after each shingle's lines."""
        offsets = np.array(bounds, np.int32) - bounds[0]
        shingle_size = min(self.width, offsets[-1])
        shingles = ngram_hashes(words[bounds[0] : bounds[-1]], shingle_size)
        starts = np.arange(len(shingles))
        before = offsets[offsets.searchsorted(starts, "right") - 1]
        return (
            ~shingles,
            before,
            offsets[-1] - offsets[offsets.searchsorted(starts + shingle_size)],
        )

    def _anchors(self, words: np.ndarray) -> np.ndarray:
        """Return the minimum n-gram hash (minimizer) of each sliding window of `min_words` words.

        The n-grams are long enough that they are unlikely to repeat by chance.
        """
        ngram_size = -(-self.min_words // 3)
        minimizers = ngram_hashes(words, ngram_size)
        window = ngram_size
        while window < self.min_words:
            step = min(window - ngram_size + 1, self.min_words - window)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            window = window + step
        return minimizers


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _hash_key(hashes: np.ndarray) -> int:
    return xxh3_64_intdigest(hashes) - 2**63


def _line_ends(text: bytes) -> list[int]:
    """Return 0 followed by the word offset at the end of each non-blank line."""
    lengths = (len(line.split()) for line in text.splitlines())
    return list(accumulate(filter(None, lengths), initial=0))


def _passages(sketches: DataFrame) -> DataFrame:
    """Union the passages built from short lines (`joined`) with the paragraphs they may match."""
    passages, paragraphs = (
        sketches.select("row_key", "doc_id", "text_key", F.inline(col_name))
        for col_name in ("passages", "paragraphs")
    )
    paragraphs = paragraphs.withColumns(
        {"node": F.bitwise_not("node"), "joined": F.lit(False)}
    )
    return passages.withColumn("joined", F.lit(True)).union(paragraphs)


def _colliding_paragraphs(paragraphs: DataFrame) -> DataFrame:
    """Return nodes with a band collision as `join_sets` candidates, each with one source row_key."""
    postings = paragraphs.select(
        "row_key", "node", "size", F.explode("bands").alias("band")
    )
    buckets = (
        postings.groupBy("band")
        .agg(F.min("node").alias("first"), F.max("node").alias("last"))
        .filter("first < last")
    )
    return _collect_band_keys(lookup_join(postings, buckets, ["band"], "inner"))


def _colliding_passages(passages: DataFrame, save: Save) -> DataFrame:
    """Like `_colliding_paragraphs`, but skip bands found in only one text or only in paragraphs."""
    postings = passages.withColumn("band", F.explode("bands")).select(
        "row_key",
        "text_key",
        "node",
        "size",
        "joined",
        F.bitwise_not("band").alias("band"),
    )
    is_shared = (F.max("joined") & (F.min("text_key") < F.max("text_key"))).alias(
        "shared"
    )
    collisions = []
    for shard_id in range(_BAND_TURNS):
        shard = postings.filter(
            F.pmod(F.xxhash64("band"), F.lit(_BAND_TURNS)) == shard_id
        )
        buckets = (
            shard.groupBy("band")
            .agg(F.min("node").alias("first"), F.max("node").alias("last"), is_shared)
            .filter("first < last AND shared")
            .select("band", "first")
        )
        collisions.append(
            save(
                lookup_join(
                    shard.drop("text_key", "joined"), buckets, ["band"], "inner"
                )
            )
        )
    return save(_collect_band_keys(union_by_name(collisions)))


def _collect_band_keys(collisions: DataFrame) -> DataFrame:
    return collisions.groupBy("node", "size").agg(
        F.collect_set("band").alias("keys"),
        F.min("first").alias("home"),
        F.min("row_key").alias("row_key"),
    )


def _colliding_anchors(sketches: DataFrame) -> DataFrame:
    """Return each row's anchors that also occur in a different text."""
    postings = sketches.select(
        "row_key", "text_key", F.explode("anchors").alias("anchor")
    )
    shared_anchors = (
        postings.groupBy("anchor")
        .agg((F.min("text_key") < F.max("text_key")).alias("shared"))
        .filter("shared")
    )
    return lookup_join(postings, shared_anchors, ["anchor"], "inner").select(
        "row_key", "anchor"
    )


def _build_candidate_spans(
    sketches: DataFrame, details: DataFrame, components: DataFrame, min_words: int
) -> DataFrame:
    """Return all candidate spans for removal, each with a `key` shared by its duplicates.

    Whole texts are included so that exact duplicates need no n-gram comparison.
    """
    paragraphs = sketches.select("row_key", "doc_id", F.inline("paragraphs"))
    paragraphs = lookup_join(paragraphs, components, ["node"]).select(
        "row_key",
        "doc_id",
        "start",
        "stop",
        F.coalesce("component", "node").alias("key"),
    )
    ngrams = details.select(
        "row_key", "doc_id", F.inline(F.arrays_zip("starts", "runs"))
    ).select("row_key", "doc_id", "starts", F.col("starts") + min_words, "runs")
    texts = sketches.filter(F.col("n_words") >= min_words).select(
        "row_key", "doc_id", F.lit(0), "n_words", "text_key"
    )
    return paragraphs.union(ngrams).union(texts)


def _find_repeated_spans(spans: DataFrame) -> DataFrame:
    """Return the row_key, start and stop of spans whose key occurs in an earlier document."""
    duplicate_keys = (
        spans.groupBy("key")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("first < last")
    )
    duplicates = lookup_join(spans, duplicate_keys, ["key"], "inner").filter(
        "doc_id > first"
    )
    return duplicates.select("row_key", "start", "stop")


def _find_repeated_lines(
    passages: DataFrame,
    layouts: DataFrame,
    components: DataFrame,
    threshold: Fraction,
    save: Save,
) -> DataFrame:
    """Return the row_key, start and stop of passage lines duplicated from earlier documents."""
    matched = save(
        lookup_join(passages.drop("text_key", "bands"), components, ["node"], "inner")
    )
    nodes = matched.groupBy("node", "size", "component").agg(
        F.min("doc_id").alias("doc_id")
    )
    shingles = nodes.join(layouts, "node").select(
        *nodes.columns, F.inline(F.arrays_zip("shingles", "before", "after"))
    )
    join_keys = ["component", "shingles"]
    duplicate_shingles = (
        shingles.groupBy(*join_keys)
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("first < last")
    )
    numerator, denominator = threshold.as_integer_ratio()
    margins = F.collect_set(F.struct("before", "after")).alias("margins")
    duplicate_nodes = (
        lookup_join(shingles, duplicate_shingles, join_keys, "inner")
        .filter("doc_id > first")
        .groupBy("node", "size")
        .agg(F.size(F.collect_set("shingles")).alias("taken"), margins)
        .filter(denominator * F.col("taken").cast("long") >= numerator * F.col("size"))
        .select("node", "margins")
    )
    return (
        lookup_join(matched, duplicate_nodes, ["node"], "inner")
        .select("row_key", "start", "stop", F.inline("margins"))
        .select(
            "row_key", F.expr("start + before AS start"), F.expr("stop - after AS stop")
        )
    )


def _remove_spans_batch(rows: pa.StructArray, result_type: pa.DataType) -> pa.Array:
    return pa.array(
        [
            (
                _remove_spans(
                    text.as_py(), *np.divmod(packed_spans.values.to_numpy(), 1 << 32)
                )
                if packed_spans.is_valid
                else (text.as_py(), 0, [])
            )
            for text, packed_spans in zip(*rows.flatten())
        ],
        result_type,
    )


def _remove_spans(
    text: str, starts: np.ndarray, stops: np.ndarray
) -> tuple[str, int, list]:
    """Remove each word range and the whitespace on one side, preserving an adjacent line break."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    in_word = (code_points != 32) & ((code_points < 9) | (code_points > 13))
    word_starts, word_ends = _find_true_runs(in_word)
    n_bins = len(word_starts) + 1
    is_removed = (
        np.cumsum(np.bincount(starts, None, n_bins) - np.bincount(stops, None, n_bins))
        > 0
    )
    # Gap i is the whitespace before word i.
    gap_starts = np.append(0, word_ends)
    gap_ends = np.append(word_starts, len(text))
    spans = []
    for start, stop in zip(*_find_true_runs(is_removed)):
        ends_line = (
            stop == len(word_starts) or "\n" in text[gap_starts[stop] : gap_ends[stop]]
        )
        offsets = gap_starts if start and ends_line else gap_ends
        spans.append((int(offsets[start]), int(offsets[stop])))
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    deduped_text = "".join(
        text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
    )
    return deduped_text, int(is_removed.sum()), spans


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of True values in `mask`."""
    bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return bounds[::2], bounds[1::2]

"""A homomorphic hash of the multiset of a text's paragraphs.

Each paragraph (a non-empty line) is hashed with SHA-512 to 64 signed 16-bit integers. A fingerprint
is the sum of these vectors modulo 2^32, encoded as 512 hex digits. It is order-independent and can
be updated incrementally by adding or subtracting a paragraph's vector. Vectors of different
paragraphs are nearly orthogonal, so two fingerprints also estimate the overlap between their
texts. The hash protects against accidental collisions, not adversarial ones.

Everything is a native column expression, so no Python UDFs run and no text is shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 64
MODULUS = 1 << 32

_LANES_PER_DIGEST = 32


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a `fingerprint` column computed from `text`, replacing any existing one.

    Null and empty texts get an all-zero fingerprint, and long texts are not truncated. Rows are
    hashed independently, so other columns, duplicate rows and empty input pass through.
    """
    return docs.withColumn("fingerprint", fingerprint("text"))


def fingerprint(text: Column | str) -> Column:
    """Hash the paragraphs of `text`, ignoring their order but counting repeats."""
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")

    def add_digest(sums: Column, digest: Column) -> Column:
        return F.transform(
            sums,
            lambda total, lane: total + _parse_hex_field(digest, lane, 4) - (1 << 15),
        )

    zeros = F.array_repeat(F.lit(0).cast("long"), LANES)
    return F.aggregate(
        F.transform(paragraphs, _hash_paragraph), zeros, add_digest, _encode_lanes
    )


def insert_paragraphs(current: Column | str, text: Column | str) -> Column:
    """Return the `current` fingerprint with the paragraphs of `text` added."""
    return _encode_lanes(
        F.zip_with(
            _decode_lanes(current), _decode_lanes(fingerprint(text)), lambda a, b: a + b
        )
    )


def delete_paragraphs(current: Column | str, text: Column | str) -> Column:
    """Return the `current` fingerprint with the paragraphs of `text` removed."""
    return _encode_lanes(
        F.zip_with(
            _decode_lanes(current), _decode_lanes(fingerprint(text)), lambda a, b: a - b
        )
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of shared paragraphs, from 0 to 1, to within about 0.12.

    Returns exactly 1 for equal fingerprints, and null if either is null.
    """

    def compute_terms(a: Column, b: Column) -> Column:
        a, b = a.cast("double"), b.cast("double")
        return F.array(2 * a * b, a * a + b * b)

    return F.aggregate(
        F.zip_with(_decode_lanes(left), _decode_lanes(right), compute_terms),
        F.array(F.lit(0.0), F.lit(0.0)),
        lambda sums, terms: F.array(sums[0] + terms[0], sums[1] + terms[1]),
        lambda sums: F.when(
            sums[1] > 0, F.greatest(sums[0] / sums[1], F.lit(0.0))
        ).otherwise(1.0),
    )


def aggregate_fingerprints(df: DataFrame, group_col: str) -> DataFrame:
    """Combine row fingerprints into one `fingerprint` per `group_col`, without reading the text.

    Use this to compare two copies of a corpus regardless of how their rows are ordered or split.
    Map-side partial aggregation means that large groups add no extra cost.
    """
    lanes = df.select(
        F.col(group_col).alias("key"), F.posexplode(_decode_lanes("fingerprint"))
    )
    total = (F.sum(F.col("col").cast("decimal(28,0)")) % MODULUS).cast("long")
    return (
        lanes.groupBy("key", "pos")
        .agg(total.alias("total"))
        .groupBy("key")
        .agg(
            F.array_sort(F.collect_list(F.struct("pos", "total")))["total"].alias(
                "sums"
            )
        )
        .select(
            F.col("key").alias(group_col),
            _encode_lanes(F.col("sums")).alias("fingerprint"),
        )
    )


def _hash_paragraph(paragraph: Column) -> Column:
    salts = range(LANES // _LANES_PER_DIGEST)
    digest = F.concat(
        *(F.sha2(F.concat(F.lit(f"{salt}:"), paragraph), 512) for salt in salts)
    )
    # Binary values can be sliced by offset, whereas strings are scanned from the start.
    return digest.cast("binary")


def _parse_hex_field(digest: Column, index: Column, width: int) -> Column:
    return F.conv(
        F.substring(digest, index * width + 1, width).cast("string"), 16, 10
    ).cast("long")


def _decode_lanes(encoded: Column | str) -> Column:
    """Decode a hex fingerprint into its lane sums, interpreted as signed 32-bit values."""
    half = MODULUS // 2
    return F.transform(
        F.regexp_extract_all(encoded, F.lit(".{8}"), 0),
        lambda digits: (F.conv(digits, 16, 10).cast("long") + half) % MODULUS - half,
    )


def _encode_lanes(sums: Column) -> Column:
    digits = F.transform(
        sums, lambda total: F.lpad(F.hex(F.pmod(total, MODULUS)), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))

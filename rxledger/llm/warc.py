"""Write web pages to WARC archives and read archives into DataFrames.

Tasks stream the files through Arrow's file systems, so a folder may be on any storage that both
Spark and Arrow can access: a shared disk, HDFS, S3 or Google Cloud Storage.
"""

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.joins import lookup_join, measured
from rxledger.llm.batches import (
    CHUNK_BYTES,
    arrow_schema,
    iter_chunks,
    use_small_batches,
)
from rxledger.llm.warc_records import Record, pack_record, read_records

ARCHIVE_BYTES = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = """
    archive string, offset long, record_type string, record_id string, refers_to_record string,
    url string, payload_digest string, page_id long, refers_to long, payload_bytes long,
    payload binary, error string
"""

_MANIFEST = "archives.parquet"
_BUFFER_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of `pages` (page_id, url, html) to a new `folder`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the lowest page_id is written as a
    response and the others as revisits of it. Each task writes its own archives, rolling over at
    about `archive_bytes`. Returns a manifest (`path`, `records`) that is also stored in the folder.
    It excludes files from failed tasks, so reading from it yields every page exactly once.

    Null html becomes an empty payload, and payloads are never truncated. A null url or page_id is
    omitted from its record, and null ids sort last. Spaces and control characters in a url are
    percent-encoded. Duplicate rows produce duplicate records. Other columns are ignored, and empty
    input produces no archives.
    """
    spark = pages.sparkSession
    use_small_batches(spark)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    duplicate_digests = (
        rows.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    folder_uri = _qualified_uri(spark, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _pack_page_record(warc_date, **page)
            for batch in batches
            for chunk in iter_chunks(batch)
            for page in chunk.to_pylist()
        )
        for first_member in members:
            path = f"{folder_uri}/{uuid.uuid4().hex}.warc.gz"
            record_count = _write_archive(
                path, chain([first_member], members), archive_bytes
            )
            yield pa.record_batch({"path": [path], "records": [record_count]})

    annotated = lookup_join(rows, measured(duplicate_digests), ["digest"])
    annotated.mapInArrow(write_partition, "path string, records long").write.parquet(
        f"{folder}/{_MANIFEST}"
    )
    return written_archives(spark, folder)


def written_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of the archives that `write_archives` completed in `folder`."""
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the `path` of every .warc.gz file under `folder`, regardless of any manifest."""
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    files = spark.read.load(folder, "binaryFile", **options)
    return files.select(F.col("_metadata.file_path").alias("path"))


def read_archives(
    archives: DataFrame, with_payloads: bool = True, keep_damaged: bool = False
) -> DataFrame:
    """Read `archives` (path) into one `RECORD_SCHEMA` row per record, verifying length and digests.

    A task decompresses one archive sequentially, so its memory use depends on the largest record.
    Every record must be a separate gzip member. A corrupt record fails the job; with `keep_damaged`
    it produces a row with only archive, offset and error. A revisit has no payload, but its
    `payload_bytes` and `payload_digest` describe the original payload. Null paths are skipped.
    """
    schema = arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            fs, fs_path = _locate(path)
            with fs.open_input_file(fs_path) as archive:
                rows, buffered_bytes = [], 0
                for record in read_records(io.BufferedReader(archive, _BUFFER_BYTES)):
                    if record.error and not keep_damaged:
                        raise ValueError(
                            f"{path} at byte {record.offset}: {record.error}"
                        )
                    rows.append(_record_to_row(path, record, with_payloads))
                    buffered_bytes += len(record.payload or b"") + 1024
                    if buffered_bytes > CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    paths = archives.select("path").dropna()
    return paths.repartitionByRange(max(paths.count(), 1), "path").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild pages (page_id, url, html) from response and revisit records.

    A revisit whose response is missing gets null html.
    """
    payloads = (
        records.filter("record_type = 'response'")
        .select(F.col("record_id").alias("refers_to_record"), "payload")
        .dropDuplicates(["refers_to_record"])
    )
    revisits = records.filter("record_type = 'revisit'").drop("payload")
    return (
        records.filter("record_type = 'response'")
        .unionByName(lookup_join(revisits, payloads, ["refers_to_record"]))
        .select(
            "page_id",
            "url",
            F.make_valid_utf8(F.col("payload").cast("string")).alias("html"),
        )
    )


def _pack_page_record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    first_id: int | None,
) -> bytes:
    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{target_page_id}.{digest}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_header += b"Content-Length: %d\r\n\r\n" % len(payload)
    if first_id in (None, page_id):
        return pack_record(fields, http_header + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(first_id),
        "Refers-To-Page-ID": first_id,
    }
    return pack_record(fields, http_header)


def _write_archive(path: str, members: Iterator[bytes], target_bytes: int) -> int:
    """Write `members` until exhausted or the file reaches `target_bytes`; return the record count.

    The file is written under a temporary name and renamed only once it is complete.
    """
    fs, fs_path = _locate(path)
    fs.create_dir(fs_path.rpartition("/")[0])
    with fs.open_output_stream(f"{fs_path}.open", None, _BUFFER_BYTES) as archive:
        for record_count, member in enumerate(members, 1):
            archive.write(member)
            if archive.tell() >= target_bytes:
                break
    fs.move(f"{fs_path}.open", fs_path)
    return record_count


def _record_to_row(path: str, record: Record, with_payload: bool) -> dict:
    fields = record.fields
    payload = None if fields.get("warc-type") == "revisit" else record.payload
    content_length = _parse_int(record.http_fields.get("content-length"))
    return {
        "archive": path,
        "offset": record.offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest", "").partition(":")[2]
        or None,
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": content_length if payload is None else len(payload),
        "payload": payload if with_payload else None,
        "error": record.error,
    }


def _parse_int(text: str | None) -> int | None:
    is_valid = (
        text and re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_valid else None


def _qualified_uri(spark: SparkSession, folder: str) -> str:
    """Return `folder` as a fully qualified URI, so that tasks use the same file system as Spark."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().toString()


def _locate(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="%/:@"))

"""Read and write WARC archives with payload deduplication.

Tasks read and write ``.warc.gz`` files directly through PyArrow filesystems. Each task attempt uses
unique file names, and Spark then commits a manifest of the files from successful attempts, so
failed or retried tasks cannot drop or duplicate records.
"""

import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    nullif,
    octet_length,
    sha2,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.llm.expressions import null_to_empty
from carelake.llm.rows import page_key
from carelake.llm.warc_records import Record, base32_sha1, pack_record, read_records
from carelake.operators.joins import broadcast_if_small
from carelake.operators.ranking import deduplicate_by_key
from carelake.session import shuffle_partitions
from carelake.storage.filesystem import resolve_arrow_filesystem

FILE_BYTES = 2**30
BUFFER_BYTES = 2**20
BATCH_BYTES = 8 * 2**20
FILES_PER_TASK = 2
MANIFEST = "_manifest"
MANIFEST_SCHEMA = "name string, n_records bigint, n_bytes bigint"
CAPTURE_SCHEMA = (
    "page_id bigint, url string, date string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, path string, offset bigint, length bigint"
)
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "urn:carelake:unknown-url"
UNSAFE_URL_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: Column,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one WARC record per row to a new folder and return its ``list_archives`` listing.

    Among rows with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    ID is written as a response and the others as revisits that refer to it. Exact duplicates of
    that row are also responses. IDs are stored in ``Page-ID`` and ``Refers-To-Page-ID`` headers.

    Null HTML becomes an empty payload and a null timestamp becomes the Unix epoch. A null URL is
    written as a placeholder and read back as null. Spaces and control characters in URLs are
    percent-encoded.
    """
    epoch_seconds = zeroifnull(unix_seconds(fetched_at))
    captures = pages.select(
        struct(page_key().alias("key"), epoch_seconds.alias("seconds"), "url").alias(
            "capture"
        ),
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumns({"digest": sha2("payload", 256), "size": octet_length("payload")})
    originals = (
        captures.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("capture").alias("original"), count("*").alias("count"))
        .where(col("count") > 1)
    )
    original = nullif(col("original"), col("capture"))
    records = captures.join(broadcast_if_small(originals), "digest", "left").select(
        _capture_identity(col("capture")).alias("own"),
        _capture_identity(original).alias("original"),
        "payload",
    )

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, output_dir = resolve_arrow_filesystem(folder)
        record_iter = (
            _build_page_record(**row) for batch in batches for row in batch.to_pylist()
        )
        for first_record in record_iter:
            filename = f"part-{uuid.uuid4().hex}.warc.gz"
            fs.create_dir(output_dir)
            with fs.open_output_stream(
                f"{output_dir}/{filename}", None, BUFFER_BYTES
            ) as stream:
                n_bytes, n_records = stream.write(_build_warcinfo_record(filename)), 0
                for record in itertools.chain([first_record], record_iter):
                    n_bytes, n_records = n_bytes + stream.write(record), n_records + 1
                    if n_bytes >= file_bytes:
                        break
            yield pa.record_batch(
                {"name": [filename], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    records.mapInArrow(write_files, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/{MANIFEST}/files"
    )
    return list_archives(pages.sparkSession, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path``, ``n_records`` and ``n_bytes`` for files committed by ``write_archives``."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}/files")
    path = concat(lit(f"{folder}/"), "name")
    return manifest.select(path.alias("path"), "n_records", "n_bytes")


def read_captures(archives: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Read one row per response or revisit record from the files in the ``path`` column.

    Archives written by other tools are supported. The size and digest of a response are computed
    from its payload. A digest mismatch or corrupt file fails the job. Payloads are returned as
    stored.
    """
    schema = StructType.fromDDL(CAPTURE_SCHEMA + ", payload binary" * with_payloads)
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, fs_path = resolve_arrow_filesystem(path)
            with fs.open_input_stream(fs_path, None, BUFFER_BYTES) as stream:
                for offset, length, record in read_records(stream):
                    if record.fields.get("warc-type") in ("response", "revisit"):
                        record_location = {
                            "path": path,
                            "offset": offset,
                            "length": length,
                        }
                        rows.append(_parse_capture(record) | record_location)
                        buffered_bytes += length + len(record.payload)
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    n_files = archives.count()
    n_partitions = max(
        min(n_files, shuffle_partitions(archives.sparkSession)),
        n_files // FILES_PER_TASK,
    )
    paths = archives.select("path").repartitionByRange(max(n_partitions, 1), "path")
    return paths.mapInArrow(read_files, schema)


def read_archived_pages(archives: DataFrame) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` per capture, resolving revisit payloads by digest."""
    captures = read_captures(archives, with_payloads=True)
    responses = captures.where(col("record_type") == "response")
    revisits = read_captures(archives).where(col("record_type") == "revisit")
    digests = broadcast_if_small(revisits.select("payload_digest").distinct())
    payloads = responses.select("payload_digest", "payload").join(
        digests, "payload_digest", "semi"
    )
    payloads = deduplicate_by_key(payloads, ["payload_digest"], ["payload"])
    resolved_df = responses.unionByName(
        revisits.join(payloads, "payload_digest", "left")
    )
    return resolved_df.select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )


def _capture_identity(capture: Column) -> Column:
    identity = struct(
        capture["key"]["id"].alias("page_id"),
        capture["key"]["content"].alias("content"),
        capture["seconds"].alias("seconds"),
        capture["url"].alias("url"),
    )
    return when(capture.isNotNull(), identity)


def _build_capture_metadata(
    page_id: int | None, content: int, seconds: int, url: str | None
) -> tuple:
    """Return a capture's deterministic record ID, URL, date and page ID."""
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {content} {seconds}")
    encoded_url = (
        UNKNOWN_URL
        if url is None
        else UNSAFE_URL_CHAR_PATTERN.sub(lambda m: f"%{ord(m[0]):02X}", url)
    )
    return (
        f"<{record_id.urn}>",
        encoded_url,
        _format_warc_date(datetime.fromtimestamp(seconds, UTC)),
        page_id,
    )


def _build_page_record(own: dict, original: dict | None, payload: bytes) -> bytes:
    header_names = ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date", "Page-ID")
    headers = {
        "WARC-Type": "revisit" if original else "response",
        **dict(zip(header_names, _build_capture_metadata(**own), strict=True)),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return pack_record(headers, HTTP_HEAD % len(payload) + payload)
    header_names = (
        "WARC-Refers-To",
        "WARC-Refers-To-Target-URI",
        "WARC-Refers-To-Date",
    )
    headers |= zip(
        (*header_names, "Refers-To-Page-ID"),
        _build_capture_metadata(**original),
        strict=True,
    )
    return pack_record(
        headers | {"WARC-Profile": REVISIT_PROFILE}, HTTP_HEAD % len(payload)
    )


def _build_warcinfo_record(filename: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": _format_warc_date(datetime.now(UTC)),
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return pack_record(
        headers, b"software: carelake\r\nformat: WARC File Format 1.1\r\n"
    )


def _parse_capture(record: Record) -> dict:
    headers, payload = record.fields, record.payload
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    payload_bytes = _parse_int(record.http_fields.get("content-length"))
    if headers["warc-type"] == "response":
        expected = digest
        digest = base32_sha1(payload)
        payload_bytes = len(payload)
        if (
            algorithm == "sha1"
            and len(expected) == len(digest)
            and expected.upper() != digest
        ):
            raise ValueError(
                f"The payload of {headers.get('warc-record-id')} fails its digest"
            )
    url = headers.get("warc-target-uri")
    return {
        "page_id": _parse_int(headers.get("page-id")),
        "url": None if url == UNKNOWN_URL else url,
        "date": headers.get("warc-date"),
        "record_type": headers["warc-type"],
        "refers_to": _parse_int(headers.get("refers-to-page-id")),
        "payload_bytes": payload_bytes,
        "payload_digest": digest or None,
        "payload": payload,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if re.fullmatch("-?[0-9]+", text or "") else None


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")

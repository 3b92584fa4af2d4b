"""Distributed reading and writing of web pages as WARC archives."""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from turnout import settings
from turnout.llm.batches import CHUNK_BYTES, split_by_weight, estimate_text_bytes
from turnout.llm.storage import create_file, open_file, require_empty_folder
from turnout.llm.warc_records import (
    Record,
    compress_record,
    decode_digest,
    compute_labelled_digest,
    read_records,
)
from turnout.operators.joins import lookup_join
from turnout.session import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
_UNSAFE_HEADER_CHARS = re.compile(r"[\s\x00-\x1f\x7f]")

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "original_id": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
# Columns copied directly from WARC headers. WARC-Page-ID is a custom header set by this module.
_COLUMN_TO_HEADER = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "original_id": "warc-refers-to",
}


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    archive_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return ``archive`` paths.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the highest ID
    is stored as a response and the others as revisits of it. ``folder`` must contain no data.
    Output rolls over to a new archive once the current one reaches ``archive_bytes``.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and whitespace in a URL
    is percent-encoded. Null IDs sort first. Duplicate rows are all written, as identical records.
    Other columns are ignored. Empty input produces no archives.
    """
    uri = require_empty_folder(pages.sparkSession, folder).uri
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            compress_record(*_page_to_record(page, date), compression_level)
            for batch in batches
            for start, stop in split_by_weight(
                estimate_text_bytes(batch["payload"]), CHUNK_BYTES
            )
            for page in batch[start:stop].to_pylist()
        )
        for index, first_member in enumerate(members):
            archive = (
                f"{uri}/pages-{TaskContext.get().partitionId():08d}-{index:06d}.warc.gz"
            )
            with create_file(archive) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    if file.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"archive": [archive]})

    # Sort deterministically so that a retried task writes identical archives.
    sorted_pages = _mark_revisits(pages, revisit_bytes).sortWithinPartitions(
        "page_id", "capture"
    )
    return materialize(sorted_pages.mapInArrow(write_partition, "archive string"))


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``archive`` paths matching a path or glob, without opening the files."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(pattern)
    )
    return files.select(F.col("_metadata.file_path").alias("archive"))


def read_archives(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Read each ``archive`` into one row per record, verifying framing and digests.

    ``payload`` excludes the HTTP headers, and ``payload_digest`` is hex-encoded. A revisit has an
    empty payload and references its response through ``original_id``. A corrupt record fails the
    job if ``strict``; otherwise it yields a row with ``error`` set and reading continues.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (
            path for batch in batches for path in batch["archive"].to_pylist()
        ):
            rows, buffered_bytes = [], 0
            with io.BufferedReader(open_file(archive), CHUNK_BYTES) as file:
                for record in read_records(file):
                    if record.error and strict:
                        raise ValueError(
                            f"{archive} at byte {record.offset}: {record.error}"
                        )
                    rows.append(_record_to_row(archive, record))
                    buffered_bytes += len(record.payload or b"") + 1024
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return (
        archives.select("archive")
        .repartition(settings.shuffle_partitions(archives.sparkSession))
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
        .withColumn("page_id", F.col("page_id").try_cast("long"))
    )


def build_inventory(records: DataFrame) -> DataFrame:
    """Return record metadata without payloads, joining each revisit to its original response.

    Adds ``payload_bytes``, the size of the full payload, and ``refers_to``, the response's page ID.
    Both are null for a revisit whose response is not in ``records``.
    """
    metadata = materialize(
        records.withColumn("payload", F.octet_length("payload").cast("long"))
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    original_ids = materialize(
        metadata.select(F.col("original_id").alias("record_id")).distinct()
    )
    originals = materialize(
        lookup_join(metadata.where(~is_revisit), original_ids, "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("original_id"))
        .agg(
            F.max("payload").alias("payload_bytes"), F.max("page_id").alias("refers_to")
        )
    )
    revisits = lookup_join(
        metadata.where(is_revisit).drop("payload"), originals, "original_id"
    )
    non_revisits = metadata.where(~is_revisit).withColumnRenamed(
        "payload", "payload_bytes"
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True)


def _mark_revisits(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add a ``capture`` key to each page and, for revisits, the key of the ``original`` capture."""
    captures = (
        pages.select(
            F.col("page_id").cast("long"),
            F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank")).alias("url"),
            F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
        )
        .withColumn("content", F.unhex(F.sha2("payload", 256)))
        .withColumn(
            "capture", F.concat_ws(" ", F.hex("content"), F.sha1("url"), "page_id")
        )
    )
    duplicate_payloads = materialize(
        captures.where(F.octet_length("payload") >= revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "capture")).alias("last"),
            F.count("*").alias("pages"),
        )
        .where(F.col("pages") > 1)
        .select("content", F.col("last.capture").alias("original"))
    )
    joined = lookup_join(captures, duplicate_payloads, "content").drop("content")
    return joined.withColumn("original", F.nullif("original", "capture"))


def _make_record_id(capture_key: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _page_to_record(page: dict, date: str) -> tuple[dict[str, str], bytes]:
    """Build the WARC headers and content block for a page."""
    payload = page["payload"]
    http_head = f"{_HTTP_RESPONSE_HEAD}\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": _make_record_id(page["capture"]),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_HEADER_CHARS.sub(
            lambda match: quote(match[0]), page["url"]
        ),
        "WARC-Payload-Digest": compute_labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["WARC-Page-ID"] = str(page["page_id"])
    if not page["original"]:
        return headers, http_head.encode() + payload
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(page["original"]),
    }
    return headers | revisit_headers, http_head.encode()


def _record_to_row(archive: str, record: Record) -> dict:
    digest = None if record.error else record.headers.get("warc-payload-digest")
    return {
        "archive": archive,
        "offset": record.offset,
        **{
            column: record.headers.get(header)
            for column, header in _COLUMN_TO_HEADER.items()
        },
        "payload_digest": digest and decode_digest(digest).hex(),
        "payload": record.payload,
        "error": record.error,
    }

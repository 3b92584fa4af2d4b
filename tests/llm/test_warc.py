"""Round-trip tests for WARC archives. All pages and corrupt records are synthetic."""

import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.llm.samples import sort_rows, with_conflicting_columns
from tests.support import assert_same_rows, run_sql_definition
from turnout.llm import queries, warc
from turnout.llm.warc_records import (
    compress_record,
    compute_labelled_digest,
    read_records,
)
from turnout.operators.frames import create_local_frame


def make_pages_df(spark, rows):
    return create_local_frame(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(2)


def make_resource_record(block: bytes, **headers) -> bytes:
    return compress_record({"WARC-Type": "resource", **headers}, block, 6)


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new))


def test_records_of_any_size_are_length_delimited_with_correct_offsets():
    rng = random.Random(0)
    blocks = [b"", b"\r\n\r\nWARC/1.1\r\n\r\n", bytes(5_000_000)]
    blocks += [rng.randbytes(rng.randrange(40_000)) for _ in range(60)]
    members = [make_resource_record(block) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [record.payload for record in records] == blocks
    assert [record.offset for record in records] == [
        sum(map(len, members[:index])) for index in range(len(members))
    ]


def test_reads_archive_lazily():
    archive = io.BytesIO(make_resource_record(random.Random(0).randbytes(1000)) * 1000)
    next(read_records(archive))
    assert archive.tell() < 20_000


def test_parses_header_variants_from_other_writers():
    block = b"HTTP/1.0 200 OK\n\nbody"
    header = (
        "WARC/1.0\r\nwarc-type: response\r\nX-Note: first\r\n\tsecond\r\n"
        f"WARC-Payload-Digest: SHA-256:{hashlib.sha256(b'body').hexdigest()}\r\n"
        f"content-type: application/http;msgtype=response\r\ncontent-length:{len(block)}\r\n\r\n"
    )
    (record,) = read_records(
        io.BytesIO(gzip.compress(header.encode() + block + b"\r\n\r\n"))
    )
    assert (record.payload, record.headers["x-note"]) == (b"body", "first second")


@pytest.mark.parametrize(
    "damaged, error",
    [
        (
            replace_in_gzip_member(
                make_resource_record(b"middle"), b"middle", b"muddle"
            ),
            "block-digest does not match",
        ),
        (
            make_resource_record(
                b"x", **{"WARC-Payload-Digest": compute_labelled_digest(b"y")}
            ),
            "payload-digest does",
        ),
        (
            make_resource_record(b"x", **{"WARC-Payload-Digest": "none:1"}),
            "cannot be read",
        ),
        (
            replace_in_gzip_member(
                make_resource_record(b"middle"), b"Length: 6", b"Length: 5"
            ),
            "where Content-Length says",
        ),
        (
            replace_in_gzip_member(
                make_resource_record(b"middle"), b"Length: 6", b"Length: 999999999999"
            ),
            "Content-Length",
        ),
        (
            replace_in_gzip_member(
                make_resource_record(b"middle"), b"Length: 6", b"Length: -6"
            ),
            "not a number",
        ),
        (
            replace_in_gzip_member(make_resource_record(b"middle"), b"WARC/", b"HTML/"),
            "WARC version",
        ),
        (gzip.compress(b"WARC/1.1\r\nWARC-Type: resource\r\n"), "does not end"),
        (make_resource_record(b"middle")[:-8] + bytes(8), "incorrect data check"),
        (b"\x1f\x8b\x08 no gzip " * 5000, "Error -3"),
    ],
    ids=range(10),
)
def test_reports_corrupt_record_and_continues_reading(damaged, error):
    first, corrupt, last = read_records(
        io.BytesIO(
            make_resource_record(b"first") + damaged + make_resource_record(b"last")
        )
    )
    assert (first.payload, corrupt.payload, last.payload) == (b"first", None, b"last")
    assert error in corrupt.error


def test_detects_truncation_at_any_byte():
    member = make_resource_record(b"content")
    for size in range(1, len(member)):
        assert [
            bool(r.error) for r in read_records(io.BytesIO(member + member[:size]))
        ] == [0, 1]


def test_edge_case_pages_round_trip_with_revisits_resolved(crowded, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = "\r\n\r\n" * 400_000
    rows = [
        *(
            (page_id, "http://example.org/", large_html)
            for page_id in (None, *range(30), 29)
        ),
        (40, "http://example.org/a b\r\nWARC-Type: revisit", small_html),
        (41, None, small_html),
        (42, "", None),
        (43, "http://example.org/é", ""),
        (44, "http://example.org/long", long_html),
    ]
    archive_dir = tmp_path / "the archives"
    pages_df = with_conflicting_columns(make_pages_df(crowded, rows))
    archives_df = warc.write_archives(pages_df, str(archive_dir), archive_bytes=2000)
    assert archives_df.count() == len(list(archive_dir.iterdir())) > 3
    for file in archive_dir.iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1")

    records_df = warc.read_archives(warc.list_archives(crowded, str(archive_dir)))
    responses = {
        row.page_id: row
        for row in records_df.filter("record_type = 'response'").collect()
    }
    assert {page_id: row.payload.decode() for page_id, row in responses.items()} == {
        29: large_html,
        **{page_id: html or "" for page_id, _, html in rows[-5:]},
    }
    assert responses[40].url == "http://example.org/a%20b%0D%0AWARC-Type:%20revisit"
    assert responses[41].url == "about:blank"
    inventory_df = warc.build_inventory(records_df)[
        "page_id", "payload_bytes", "payload_digest", "refers_to"
    ]
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    assert sort_rows(inventory_df) == sort_rows(
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            None if page_id in responses else 29,
        )
        for page_id, payload in payloads
    )


def test_corrupt_record_raises_only_in_strict_mode(spark, tmp_path: Path):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_resource_record(b"whole") + make_resource_record(b"cut off")[:-3]
    )
    archives_df = warc.list_archives(spark, str(tmp_path))
    df = (
        warc.read_archives(archives_df, strict=False)
        .orderBy("offset")
        .select("payload", "error")
    )
    assert df.collect() == [
        (b"whole", None),
        (None, "the archive ends inside a gzip member"),
    ]
    with pytest.raises(PythonException, match="cut.warc.gz at byte"):
        warc.read_archives(archives_df).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives_df = warc.write_archives(make_pages_df(spark, []), str(tmp_path))
    assert (
        warc.build_inventory(warc.read_archives(archives_df)).collect()
        == list(tmp_path.iterdir())
        == []
    )


def test_query_matches_sql_definition(spark, medium_dir):
    actual_df = queries.page_archives(spark, medium_dir)
    assert_same_rows(actual_df, run_sql_definition("page_archives", medium_dir))

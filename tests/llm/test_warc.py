"""Round-trip tests for WARC archives. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, create_df
from tillroll.llm import queries
from tillroll.llm.warc import archives, records
from tillroll.llm.warc.archives import read_archives, write_archives
from tillroll.llm.warc.records import digest, gzip_record, read_records

RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
VALID_RECORD = gzip_record({"WARC-Type": "resource"}, b"content")


def create_pages_df(spark, *rows):
    return create_df(spark, SCHEMAS["pages"], rows).coalesce(2)


def mutate_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


@pytest.mark.parametrize("read_bytes", [1, 7, 2**16])
def test_reads_records_with_any_buffer_size(monkeypatch, read_bytes):
    monkeypatch.setattr(records, "_READ_BYTES", read_bytes)
    blocks = [
        b"",
        RECORD_LIKE_PAYLOAD.encode(),
        random.Random(1).randbytes(70_000),
        b"x" * 2**22,
    ]
    members = [gzip_record({"WARC-Type": "resource"}, block) for block in blocks]
    content = b"".join(members)
    parsed = list(read_records(io.BytesIO(content)))
    assert [(record.status, record.payload) for record in parsed] == [
        ("ok", b) for b in blocks
    ]
    assert [content[record.offset :][: record.length] for record in parsed] == members


@pytest.mark.parametrize(
    ("status", "member"),
    [
        ("bad_block_digest", mutate_record(b"content", b"changed")),
        (
            "bad_payload_digest",
            gzip_record({"WARC-Payload-Digest": digest(b"other")}, b"content"),
        ),
        ("bad_framing", mutate_record(b"Length: 7", b"Length: 6")),
        ("bad_framing", mutate_record(b"Length: 7", b"Length: 99999999999999")),
        ("bad_framing", mutate_record(b"Length: 7", b"Length: many")),
        ("bad_framing", gzip.compress(b"not a record")),
        ("bad_gzip", VALID_RECORD[:-8] + bytes(8)),
        ("bad_gzip", b"stray \x1f\x8b\x08\xff bytes"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(status, member):
    parsed = list(read_records(io.BytesIO(VALID_RECORD + member + VALID_RECORD)))
    assert [record.status for record in parsed] == ["ok", status, "ok"]
    assert (parsed[1].offset, parsed[1].length) == (len(VALID_RECORD), len(member))


def test_reports_truncation_at_any_offset():
    for end in range(1, len(VALID_RECORD)):
        parsed = read_records(io.BytesIO(VALID_RECORD + VALID_RECORD[:end]))
        assert [record.status for record in parsed] == ["ok", "truncated"]


def test_parses_header_variants_from_other_writers():
    header = (
        "WARC/1.0\r\nwarc-type: resource\r\nNote: folded\r\n\tline\r\ncontent-length:2\r\n"
        f"WARC-Block-Digest: SHA-256:{hashlib.sha256(b'hi').hexdigest()}\r\n\r\n"
    )
    stream = b"".join(
        gzip.compress(f"{header}{text}\r\n\r\n".encode()) for text in ("hi", "ho")
    )
    valid, corrupt = read_records(io.BytesIO(stream))
    assert (valid.status, valid.payload, valid.headers["note"]) == (
        "ok",
        b"hi",
        "folded line",
    )
    assert corrupt.status == "bad_block_digest"


def test_pages_round_trip_with_duplicates_as_revisits_of_min_id(
    spark, as_if_large, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        RECORD_LIKE_PAYLOAD,
        generate_text(1, 3000) * 200,
        *["common"] * 40,
        "x",
    ]
    payloads = [(text or "").encode() for text in texts]
    rows = [
        (page_id, f"https://example.org/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    expected = []
    for page_id, payload in enumerate(payloads):
        first_id = payloads.index(payload)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), sha1, *type_and_ref, "ok"))
    data_dir = write_corpus(tmp_path, pages=rows[::-1])
    output_dir = str(tmp_path / "my 100% archive")
    assert_rows(queries.warc_round_trip(spark, data_dir, output_dir), expected)
    responses = (
        read_archives(spark, output_dir).filter("record_type = 'response'").collect()
    )
    assert all(row.payload == payloads[row.page_id] for row in responses)


def test_writes_edge_case_rows_to_size_limited_standard_gzip_files(spark, tmp_path):
    rows = [
        (1, "http://é.example/a b\r\nX: y", "long"),
        (2, None, "long"),
        (None, "", "long"),
    ]
    rows += [rows[0], (3, "u:3", "ab"), (4, "u:4", "ab")]
    write_archives(
        with_conflicting_columns(create_pages_df(spark, *rows), "payload", "original"),
        str(tmp_path / "out"),
        min_revisit_bytes=3,
        file_bytes=1,
        captured_at=datetime(2024, 3, 1, tzinfo=UTC),
    )
    contents = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.warc.gz")
    ]
    assert [b"WARC-Date: 2024-03-01T00:00:00Z" in content for content in contents] == [
        True
    ] * 6
    assert_rows(
        read_archives(spark, str(tmp_path / "out")).select(
            "page_id", "url", "refers_to"
        ),
        [
            *[(1, "http://%C3%A9.example/a%20b%0D%0AX:%20y", None)] * 2,
            (2, "about:blank", 1),
            (None, "about:blank", None),
            (3, "u:3", None),
            (4, "u:4", None),
        ],
    )


def test_archive_excludes_files_from_lost_task_attempt(spark, tmp_path, monkeypatch):
    def simulate_task_retry(*args):
        *settings, batches = args
        batches = list(batches)
        list(write_files(*settings, iter(batches)))
        return write_files(*settings, iter(batches))

    write_files = archives._write_files
    monkeypatch.setattr(archives, "_write_files", simulate_task_retry)
    write_archives(create_pages_df(spark, (1, "u:1", "a")), str(tmp_path / "out"))
    assert read_archives(spark, str(tmp_path / "out")).count() == 1
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_write_cleans_up_on_failure_and_rejects_existing_directory(spark, tmp_path):
    failing_df = create_pages_df(spark, (None, "u:1", "a")).withColumn(
        "url", raise_error(lit("lost"))
    )
    with pytest.raises(PySparkException):
        write_archives(failing_df, str(tmp_path / "out"))
    assert not list(tmp_path.iterdir())
    with pytest.raises(FileExistsError):
        write_archives(create_pages_df(spark), str(tmp_path))

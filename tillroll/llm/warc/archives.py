"""Spark source and sink for folders of `.warc.gz` files.

Tasks stream the files through Arrow's file systems, so a folder must be on a shared mount, HDFS,
S3 or another store that both Spark and Arrow can access.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.tasks import SLICE_BYTES, prepare_workers, iter_batch_slices
from tillroll.llm.texts import sanitize_text
from tillroll.llm.warc.records import (
    Record,
    digest,
    gzip_record,
    read_records,
    parse_int64,
)
from tillroll.plans.joins import lookup_join
from tillroll.plans.scratch import materialize
from tillroll.storage import files

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "status": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "headers": pa.map_(pa.string(), pa.string()),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**28,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row to a new `folder`, in files of about `file_bytes` each.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest integer id
    becomes a `response`, and the others become `revisit` records that reference it and have no
    payload. Duplicates are found by grouping on digests only. The folder is committed atomically
    and never includes files from failed or duplicate task attempts.

    Null HTML is written as an empty payload. A null or empty URL becomes `about:blank`, and
    characters that are invalid in a URI are percent-encoded. A row with a null id is always a
    response. An exact duplicate row is written again with the same record type. Empty input
    produces a folder with no archives.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    prepare_workers(spark)
    captures = pages.select(
        col(id_col).cast("long"),
        sanitize_text(url_col),
        sanitize_text(html_col).cast("binary"),
    ).toDF("page_id", "url", "payload")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    with files.draft_beside(spark, folder) as staging_dir:
        write_partition = partial(
            _write_files, f"{staging_dir}/attempts", date, file_bytes
        )
        written_files = _with_original_capture(captures, min_revisit_bytes).mapInArrow(
            write_partition, "name string"
        )
        files.write_text(spark, f"{staging_dir}/done/_SUCCESS", "")
        for part_number, (name,) in enumerate(written_files.collect()):
            final_name = f"part-{part_number:05d}.warc.gz"
            files.rename(
                spark,
                f"{staging_dir}/attempts/{name}",
                f"{staging_dir}/done/{final_name}",
            )
        files.rename(spark, f"{staging_dir}/done", folder)


def read_archives(spark: SparkSession, path: str, *, content: bool = True) -> DataFrame:
    """Read the `.warc.gz` files at `path` into one row per record.

    Each file is read sequentially by a single task. The columns are `file`, the `offset` and
    `length` of the record's gzip member, `status` (see `Record`; corrupt data produces a row
    instead of an error), `record_type`, `page_id`, `refers_to`, `url`, `payload_bytes` and
    `payload_digest`. For a revisit, the last two describe the referenced payload. If `content` is
    true, `payload` (null for a revisit) and all `headers` are appended; digests are verified either
    way. Fields missing from a record are null.
    """
    prepare_workers(spark)
    schema = _RECORD_SCHEMA if content else pa.schema(list(_RECORD_SCHEMA)[:-2])
    archive_files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            filesystem, file_path = _resolve_arrow_path(location)
            with filesystem.open_input_file(file_path) as stream:
                for records in _batch_records(read_records(stream)):
                    yield pa.RecordBatch.from_pylist(
                        [_record_to_row(location, r) for r in records], schema
                    )

    return archive_files.select("path").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _with_original_capture(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add `original` (id and URL) to each capture that duplicates the payload of a lower id."""
    hashed_captures = captures.withColumn("key", unhex(sha2("payload", 256)))
    originals = (
        hashed_captures.where(
            col("page_id").isNotNull() & (length("payload") >= min_bytes)
        )
        .groupBy("key")
        .agg(
            F.min(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    original = when(col("original.page_id") < col("page_id"), col("original"))
    return lookup_join(hashed_captures, materialize(originals), ["key"]).select(
        "page_id", "url", "payload", original.alias("original")
    )


def _write_files(
    folder: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to files with names unique to this task attempt, and yield the names."""
    rows = (
        row
        for batch in batches
        for batch_slice in iter_batch_slices(batch)
        for row in batch_slice.to_pylist()
    )
    members = (_serialize_capture(date, **row) for row in rows)
    filesystem, path = _resolve_arrow_path(folder)
    for first_member in members:
        filesystem.create_dir(path)
        name = uuid.uuid4().hex
        with filesystem.open_output_stream(
            f"{path}/{name}", buffer_size=SLICE_BYTES
        ) as file:
            bytes_written = file.write(first_member)
            while bytes_written < file_bytes and (member := next(members, None)):
                bytes_written += file.write(member)
        yield pa.record_batch({"name": [name]})


def _serialize_capture(
    date: str, page_id: int | None, url: str, payload: bytes, original: dict | None
) -> bytes:
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return gzip_record(headers, http_header + payload)
    headers |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return gzip_record(headers, http_header)


def _encode_uri(url: str) -> str:
    return quote(url, safe=_URI_SAFE_CHARS) or "about:blank"


def _record_to_row(location: str, record: Record) -> dict:
    headers, payload = record.headers, record.payload
    content_length = parse_int64(record.http_headers.get("content-length"))
    return {
        "file": location,
        "offset": record.offset,
        "length": record.length,
        "status": record.status,
        "record_type": headers.get("warc-type"),
        "page_id": parse_int64(headers.get("warc-page-id")),
        "refers_to": parse_int64(headers.get("warc-refers-to-page-id")),
        "url": headers.get("warc-target-uri"),
        "payload_bytes": content_length if payload is None else len(payload),
        "payload_digest": headers.get("warc-payload-digest"),
        "payload": payload,
        "headers": headers,
    }


def _batch_records(records: Iterable[Record]) -> Iterator[list[Record]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += record.length + len(record.payload or b"")
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _resolve_arrow_path(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path.

    Unlike a URI, a Hadoop path is not percent-encoded.
    """
    return pyarrow.fs.FileSystem.from_uri(quote(location, safe="/:@"))

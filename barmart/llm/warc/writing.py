"""Write pages as WARC transactions: a request, a response or revisit, and a metadata record."""

import base64
import hashlib
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmart.functions.keys import content_hash
from barmart.llm.batches import slice_by_size
from barmart.llm.frames import shuffles_freed, stage_to_disk, to_utf8_bytes
from barmart.llm.warc.files import gzip_record, resolve_filesystem
from barmart.runtime import create_directory, release_materialized

# Name of the metadata record field that stores the page ID.
PAGE_ID_FIELD = "page-id"

MIN_REVISIT_BYTES = 1000

# Profile URI that the WARC standard defines for revisits with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HOST_PATTERN = re.compile(r"(?:[^:/]+://(?:[^/?#]*@)?([^/?#]*))?")
_RESPONSE_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = 2**28,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> list[str]:
    """Write pages to ``.warc.gz`` files in a new ``output_dir`` and return the file paths.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    ID is written as a response and the rest as revisits. Null HTML becomes an empty payload, a null
    URL becomes ``about:blank``, and a null ID is omitted from the metadata. Record IDs are derived
    from the row, so duplicate rows produce duplicate records. Other columns are ignored.

    Tasks write to hidden temporary files, and only those from successful tasks are renamed, so task
    retries do not duplicate output. ``output_dir`` must be accessible to PyArrow.
    """
    if not create_directory(pages.sparkSession, output_dir):
        raise FileExistsError(output_dir)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    rows = pages.select(
        content_hash(id_column, url_column, html_column).alias("key"),
        F.col(id_column).alias("id"),
        to_utf8_bytes(url_column).alias("url"),
        to_utf8_bytes(html_column).alias("payload"),
    )
    revisits = _find_revisits(rows, min_revisit_bytes)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transactions = (
            _serialize_transaction(date, **page)
            for batch in batches
            for batch_slice in slice_by_size(pc.binary_length(batch["payload"]))
            for page in batch[batch_slice].to_pylist()
        )
        for temp_name in _write_temp_archives(transactions, output_dir, archive_bytes):
            yield pa.record_batch({"draft": [temp_name]})

    with shuffles_freed(pages.sparkSession):
        temp_files = (
            rows.join(revisits, "key", "left")
            .mapInArrow(write_partition, "draft string")
            .collect()
        )
    release_materialized(revisits)

    filesystem, base_path = resolve_filesystem(output_dir)
    final_names = [f"part-{index:05}.warc.gz" for index in range(len(temp_files))]
    for (temp_name,), name in zip(temp_files, final_names):
        filesystem.move(f"{base_path}/{temp_name}", f"{base_path}/{name}")
    return [f"{output_dir}/{name}" for name in final_names]


def _find_revisits(rows: DataFrame, min_bytes: int) -> DataFrame:
    """Map the ``key`` of each revisit to its ``original`` row without shuffling payloads."""
    candidates = stage_to_disk(
        rows.filter(F.length("payload") >= min_bytes).select(
            content_hash("payload").alias("content"), "id", "key", "url"
        )
    )
    payload_groups = candidates.groupBy("content").agg(
        F.max(F.struct("id", "key", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    originals = stage_to_disk(payload_groups.filter("copies > 1"))
    duplicates = candidates.join(originals, "content").filter("key != original.key")
    revisits = stage_to_disk(duplicates.select("key", "original").distinct())
    release_materialized(candidates, originals)
    return revisits


def _write_temp_archives(
    transactions: Iterator[bytes], output_dir: str, archive_bytes: int
) -> Iterator[str]:
    filesystem, base_path = resolve_filesystem(output_dir)
    for first_transaction in transactions:
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(
            f"{base_path}/{temp_name}", buffer_size=2**20
        ) as archive:
            for transaction in chain([first_transaction], transactions):
                archive.write(transaction)
                if archive.tell() >= archive_bytes:
                    break
        yield temp_name


def _serialize_transaction(
    date: str, key: bytes, id: object, url: bytes, payload: bytes, original: dict | None
) -> bytes:
    target_uri = _escape_target_uri(url)
    response_id, request_id, metadata_id = (
        _make_record_id(key, index) for index in range(3)
    )

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        extra_fields: dict,
        block: bytes,
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": target_uri,
            "Content-Type": content_type,
        }
        return gzip_record(fields | extra_fields, block)

    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    response_type = "response"
    response_fields = {"WARC-Payload-Digest": f"sha1:{digest}"}
    body = payload
    if original:
        response_type, body = "revisit", b""
        response_fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original["key"], 0),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }

    request = f"GET {target_uri} HTTP/1.1\r\nHost: {_HOST_PATTERN.match(target_uri)[1] or ''}\r\n\r\n".encode()
    response = b"%b\r\n\r\n%b" % (_RESPONSE_HEADER_TEMPLATE % len(payload), body)
    metadata = b"" if id is None else f"{PAGE_ID_FIELD}: {quote(str(id))}\r\n".encode()
    link_fields = {"WARC-Concurrent-To": response_id}
    return (
        build_record(
            "request",
            request_id,
            "application/http;msgtype=request",
            link_fields,
            request,
        )
        + build_record(
            response_type,
            response_id,
            "application/http;msgtype=response",
            response_fields,
            response,
        )
        + build_record(
            "metadata", metadata_id, "application/warc-fields", link_fields, metadata
        )
    )


def _escape_target_uri(url: bytes) -> str:
    """Percent-encode spaces, control characters and non-ASCII bytes in the URL."""
    return quote(url, safe=string.punctuation) or "about:blank"


def _make_record_id(key: bytes, index: int) -> str:
    return f"<{uuid.UUID(int=int.from_bytes(key) ^ index, version=4).urn}>"

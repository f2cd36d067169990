"""Read WARC archives into a DataFrame of records."""

import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from barmart.llm.batches import SLICE_BYTES
from barmart.llm.warc.files import resolve_filesystem, parse_records

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "content_type": pa.string(),
        "declared_digest": pa.string(),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_sha1": pa.string(),
    }
)

_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n|\Z")
_HEADER_OVERHEAD_BYTES = 512


def read_records(
    spark: SparkSession, path: str, response_payloads: bool = True
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``path`` as :data:`RECORD_SCHEMA` rows.

    For HTTP messages, the payload is the undecoded body; for other records, it is the entire
    content block. The payload size and hex SHA-1 are computed rather than read from headers. If
    ``response_payloads`` is false, responses keep their size and hash but have a null payload.

    Tasks stream their files and buffer about 1 MB of records at a time. A corrupt archive raises an
    error that includes its path. Records without an ID get one from their archive path and index.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path in batch["path"].to_pylist():
                try:
                    yield from _read_record_batches(archive_path, response_payloads)
                except (ValueError, OSError) as error:
                    raise ValueError(f"cannot read {archive_path}: {error}") from error

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return files.select("path").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _read_record_batches(
    archive_path: str, response_payloads: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(archive_path)
    with io.BufferedReader(filesystem.open_input_stream(path), SLICE_BYTES) as stream:
        rows, buffered_bytes = [], 0
        for index, (fields, block) in enumerate(parse_records(stream)):
            rows.append(
                _build_record_row(
                    fields, block, f"<{archive_path}#{index}>", response_payloads
                )
            )
            buffered_bytes += len(block) + _HEADER_OVERHEAD_BYTES
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _build_record_row(
    fields: list[tuple[str, str]],
    block: bytes,
    fallback_id: str,
    response_payloads: bool,
) -> dict:
    header = dict(fields)
    record_type = header.get("warc-type", "").lower()
    http_headers = None
    payload = block
    if header.get("content-type", "").lower().startswith("application/http"):
        blank_line = _END_OF_HEADERS.search(block)
        http_headers = block[: blank_line.start()].decode("latin-1")
        payload = block[blank_line.end() :]
    return {
        "record_id": header.get("warc-record-id") or fallback_id,
        "record_type": record_type,
        "target_uri": header.get("warc-target-uri"),
        "date": header.get("warc-date"),
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "refers_to": header.get("warc-refers-to"),
        "content_type": header.get("content-type"),
        "declared_digest": header.get("warc-payload-digest"),
        "http_headers": http_headers,
        "payload": payload if response_payloads or record_type != "response" else None,
        "payload_bytes": len(payload),
        "payload_sha1": hashlib.sha1(payload).hexdigest(),
    }

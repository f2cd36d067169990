"""Test WARC round trips and capture assembly. All pages are synthetic."""

import gzip
import zlib
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barmart.llm import queries
from barmart.llm.warc.captures import assemble_captures, get_metadata_field
from barmart.llm.warc.reading import RECORD_SCHEMA, read_records
from barmart.llm.warc.writing import PAGE_ID_FIELD, write_archives
from barmart.statements import get_query_sql
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import assert_matches_sql, make_df, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999

ROWS = [
    (1, "http://a.example/1", LARGE),
    (9, "http://a.example/9", LARGE),
    (3, None, LARGE),
    (4, "http://b.example/", SMALL),
    (5, "http://b.example/", SMALL),
    (6, "http://c.example/a b\r\nWARC-Type: forged/ü", None),
    (7, "", ""),
    (8, "[no url", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"),
    (10, "http://d.example/", random_text(1, 300_000)),
]


def make_warc_record(record_type, record_id, *concurrent_to):
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n\t<{other_id}>\r\n" for other_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}"
    return (
        f"{header}Content-Length: {len(record_id)}\r\n\r\n{record_id}\r\n\r\n".encode()
    )


def test_pages_round_trip_as_complete_captures(spark, tmp_path):
    rows = [*ROWS, ROWS[0], ROWS[1], (None, "http://e.example/", "no id")]
    output_dir = str(tmp_path / "the 100% crawl")
    capture_time = datetime(2026, 3, 4, 5, 6, 7, tzinfo=UTC)
    pages = with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    paths = write_archives(pages, output_dir, capture_time, archive_bytes=2000)
    assert sorted(map(str, Path(output_dir).iterdir())) == paths and len(paths) > 3
    first_member = zlib.decompressobj(31).decompress(Path(paths[0]).read_bytes())
    assert (
        first_member.startswith(b"WARC/1.1\r\n")
        and first_member.count(b"WARC-Record-ID") == 1
    )

    # Simulate a partial file left by a failed task.
    Path(output_dir, "_draft-lost").write_bytes(Path(paths[0]).read_bytes()[:50])
    captures = assemble_captures(read_records(spark, output_dir))
    captures = captures.withColumn(
        "page", get_metadata_field(PAGE_ID_FIELD).cast("long")
    ).collect()
    assert Counter(capture.page for capture in captures) == Counter(
        {row[0] for row in rows}
    )
    assert all(
        len(capture.requests) == len(capture.metadata) == 1 for capture in captures
    )

    responses = {capture.page: capture.response for capture in captures}
    for page_id, _, html in rows:
        response = responses[page_id]
        is_revisit = page_id in (1, 3)
        assert response.payload == (b"" if is_revisit else (html or "").encode())
        assert response.refers_to == (responses[9].record_id if is_revisit else None)
        assert response.date == "2026-03-04T05:06:07Z"
    assert responses[1].declared_digest == responses[9].declared_digest
    assert responses[3].target_uri == "about:blank"
    assert (
        responses[6].target_uri
        == "http://c.example/a%20b%0D%0AWARC-Type:%20forged/%C3%BC"
    )


def test_records_are_joined_in_either_direction_and_across_archives(spark, tmp_path):
    first_archive = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("response", "a", "a-request"),
        make_warc_record("metadata", "a-note", "a-request"),
        make_warc_record("request", "b-request", "b"),
        make_warc_record("metadata", "both", "c", "b"),
        make_warc_record("request", "lost-request", "lost"),
        make_warc_record("metadata", "lost-note", "lost"),
    ]
    second_archive = [
        make_warc_record("request", "a-request"),
        make_warc_record("revisit", "b", "b-request"),
        make_warc_record("resource", "c"),
        make_warc_record("request", "alone"),
        first_archive[2],
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_archive))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(second_archive)))
    captures = assemble_captures(
        with_conflicting_columns(read_records(spark, str(tmp_path)))
    )
    payload_columns = ("response.payload", "requests.payload", "metadata.payload")
    assert collect_sorted_rows(captures, "capture_id", *payload_columns) == [
        ("<a>", b"a", [b"a-request"], [b"a-note"]),
        ("<alone>", None, [b"alone"], []),
        ("<b>", b"b", [b"b-request"], [b"both"]),
        ("<c>", b"c", [], []),
        ("<lost>", None, [b"lost-request"], [b"lost-note"]),
    ]


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-8], lambda data: b"junk" + data]
)
def test_corrupt_archive_error_includes_filename(spark, tmp_path, damage):
    # The corruption is synthetic.
    (tmp_path / "broken.warc").write_bytes(
        damage(make_warc_record("response", "some-page"))
    )
    with pytest.raises(Exception, match="cannot read .*broken.warc"):
        read_records(spark, str(tmp_path)).collect()


def test_write_fails_if_output_dir_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, PAGES_SCHEMA, ROWS), str(tmp_path))


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_archived_pages_matches_sql_on_edge_cases(spark, tmp_path, rows):
    pq.write_table(
        make_df(spark, PAGES_SCHEMA, rows).toArrow(), tmp_path / "pages.parquet"
    )
    result = queries.archived_pages(spark, str(tmp_path))
    assert_matches_sql(result, tmp_path, get_query_sql(queries.archived_pages))


def test_archived_pages_matches_sql_on_sample_data(spark, sample_dir):
    result = queries.archived_pages(spark, sample_dir)
    assert_matches_sql(result, sample_dir, get_query_sql(queries.archived_pages))


def test_record_referencing_entire_crawl_is_assigned_to_first_capture(spark):
    response_ids = [f"<page-{i:05}>" for i in range(30_000)]
    records = [
        *(
            {"record_id": record_id, "record_type": "response"}
            for record_id in response_ids
        ),
        {
            "record_id": "<crawl>",
            "record_type": "metadata",
            "concurrent_to": response_ids,
        },
        {"record_id": "<seed>", "record_type": "request", "concurrent_to": ["<crawl>"]},
    ]
    captures = assemble_captures(
        spark.createDataFrame(pa.Table.from_pylist(records, RECORD_SCHEMA))
    )
    actual = collect_sorted_rows(
        captures, "capture_id", "requests.record_id", "metadata.record_id"
    )
    assert actual == [
        (response_ids[0], ["<seed>"], ["<crawl>"]),
        *((record_id, [], []) for record_id in response_ids[1:]),
    ]

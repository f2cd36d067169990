"""Tests for every corpus query on empty tables and on rows that are null except for the id."""

import pyarrow.parquet as pq
import pytest

from barmart.llm import queries
from tests.llm.support import with_conflicting_columns
from tests.support import make_df

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}

EMPTY_SHA1 = "da39a3ee5e6b4b0d3255bfef95601890afd80709"
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

# Expected output of each query for a single row with id 50 and nulls in all other columns.
BLANK_ROW_RESULTS = {
    queries.sentence_piece_ids: [(50, None, None, True)],
    queries.embedding_duplicates: [(50, 0, 50, True)],
    queries.document_languages: [(50, False, "und", 0.0, False)],
    queries.document_shards: [(50, "h", 0, 0)],
    queries.archived_pages: [(50, 0, EMPTY_SHA1, "response", None, 1)],
    queries.repeated_passages: [(50, 0, 0, 0, EMPTY_SHA256)],
    queries.personal_data: [(50, 0, 0, 0, 0, EMPTY_SHA256, "")],
    queries.simhash_groups: [(50, "0" * 16, 50)],
    queries.packed_documents: [(50, 0, 0, 1, 2583214201, 0, 0)],
    queries.nearest_embeddings: [],
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    empty_dir, blank_dir = (
        tmp_path_factory.mktemp(name) for name in ("no rows", "blank")
    )
    for name, schema in TABLE_SCHEMAS.items():
        table = with_conflicting_columns(make_df(spark, schema, [(50,)])).toArrow()
        pq.write_table(table[:0], empty_dir / f"{name}.parquet")
        pq.write_table(table, blank_dir / f"{name}.parquet")
    return str(empty_dir), str(blank_dir)


@pytest.mark.parametrize("query", BLANK_ROW_RESULTS, ids=lambda query: query.__name__)
def test_handles_empty_tables_and_blank_rows(spark, folders, query):
    assert [query(spark, data_dir).collect() for data_dir in folders] == [
        [],
        BLANK_ROW_RESULTS[query],
    ]

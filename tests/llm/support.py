"""Test data builders and brute-force reference helpers. All texts are synthetic."""

import random
import string

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key _key row at id name start length content bucket block root copies rank _fields _found"
).split() + ["a.b", "two words"]


def random_text(seed, num_words, alphabet=string.ascii_lowercase):
    """Generate space-separated random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame of (id, text) rows with extra passthrough columns."""
    return with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))


def make_embeddings_df(spark, rows, element_type="double"):
    """Build a DataFrame of (id, vector, label) rows with extra passthrough columns."""
    schema = f"vec_id long, embedding array<{element_type}>, label int"
    return with_conflicting_columns(make_df(spark, schema, rows))


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    ).coalesce(3)


def collect_and_check_passthrough(df):
    """Collect rows as dictionaries and assert that the passthrough columns are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows


def read_table_rows(data_dir, table_name):
    """Read a Parquet table from a data directory as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def min_id_per_component(ids, edges):
    """Return the minimum non-null id in each node's connected component. Edges are index pairs."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    return [
        min((ids[m] for m in component if ids[m] is not None), default=None)
        for component in components
    ]
